import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from indicatorlake.llm.packing import best_fit, pack_documents, token_pieces


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(sizes: list[int], capacity: int) -> int:
    """Sequences that best fit needs if it places rows singly, largest first."""
    gaps: Counter = Counter()
    opened = 0
    for size in sorted(sizes, reverse=True):
        gap = min((g for g, n in gaps.items() if n and g >= size), default=None)
        if gap is None:
            opened, gap = opened + 1, capacity
        else:
            gaps[gap] -= 1
        gaps[gap - size] += 1
    return opened


MIXED = random.Random(4)


@pytest.mark.parametrize("sizes", [
    [MIXED.randrange(1, 101) for _ in range(1_500)],
    [1] * 700,  # the smallest rows, many to a sequence
    [34] * 400 + [100] * 30 + [51] * 50,
    [MIXED.choice([1, 1, 1, 2, 60, 97]) for _ in range(900)],
    [100], [],
])
def test_places_every_row_once_and_wastes_little(spark, sizes):
    table = spark.createDataFrame([(s, i, "x", 5) for i, s in enumerate(sizes)], "length int, id bigint, rank string, offset int")
    rows = best_fit(table, capacity=100).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(sizes)))
    filled: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]] and r["length"] == sizes[r["id"]] and r["rank"] == "x"
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values(), default=0) <= 100
    assert len(filled) <= 1.02 * one_by_one(sizes, 100) + 1


def test_refuses_sizes_that_fit_nowhere(spark):
    for size in (0, 101, None):
        with pytest.raises(ValueError, match="between 1 and 100"):
            best_fit(spark.createDataFrame([(size,), (5,)], "length int"), capacity=100)


def test_pieces_hold_the_ids_of_the_tokenizers_library(docs, texts, spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    special = "a <|endoftext|>\n\n<|endoftext|><|endoftext|> b <|endoftext"  # made up: a text that spells out a special token
    table = docs.select("doc_id", "text", "seed").union(spark.createDataFrame([(900, special, "x")], "doc_id bigint, text string, seed string"))
    found = token_pieces(table, tokenizer_path, end_id=2, most=50).collect()
    want = []
    for i, text in [*texts, (900, special)]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 50 or 50
        cuts = [0, *range(first, len(ids), 50), len(ids)]
        want += [(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_documents_become_sequences(docs, texts, no_docs, tokenizer_path):
    rows = pack_documents(docs, tokenizer_path, end_id=2).collect()
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == Counter(i for i, _ in texts)
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    assert pack_documents(no_docs, tokenizer_path, end_id=2).count() == 0
