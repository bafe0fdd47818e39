"""Small made documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, seed string, part int, size string"
WORDS = "river stone paper window garden letter market silver winter candle bridge forest music harbour".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(id, text) pairs: prose, copies, near copies, nulls, blanks, repeated rows, one very long text."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randrange(5, 120))) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(40)]  # a hot group of copies
    rows += [(300 + i, prose(random.Random(9), 400) + f" end{i}") for i in range(15)]  # near copies
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one"), (404, "Ünï çødé 🎈 \x85   x"), (405, None)]
    rows += [(406, prose(rng, 30_000)), (407, "a" * 50_000), (408, "9" * 30_000), rows[7], rows[7], (None, rows[8][1]), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like ones that operators use inside."""
    rows = [(i, t, random.Random(i or 0).choice(["en", "de", None, "?"]), "s", "x", 1, "big") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
