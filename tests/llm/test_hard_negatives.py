import random

import numpy as np
from pyspark.sql import functions as F

from indicatorlake.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, low bigint, window int"


def made_rows(n: int, dims: int = 6) -> list[tuple]:
    """Random vectors; a third of the rows share one vector, and some rows are odd."""
    rng = random.Random(3)
    common = [rng.uniform(-1, 1) for _ in range(dims)]
    rows = [(i, common if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(dims)], rng.randrange(4), 1, 1) for i in range(n)]
    rows += [(n, None, 1, 1, 1), (n + 1, [0.1] * dims, None, 1, 1), (n + 2, [0.1, None, *common[2:]], 1, 1, 1)]
    rows += [(n + 3, [float("nan"), *common[1:]], 1, 1, 1), (n + 4, [float("-inf"), *common[1:]], 1, 1, 1)]
    return rows + [(-20, common[:2], 1, 1, 1), (-21, [], 2, 1, 1), (-22, [0.0] * dims, 2, 1, 1), (-23, [900.0] * dims, 2, None, None)]


def expected(rows: list[tuple], dims: int = 6) -> list[tuple]:
    kept = [(i, np.floor(np.pad(np.array(v, np.float32).astype(float), (0, dims - len(v))) * 256).astype(int), label) for i, v, label, *_ in rows
            if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, vector, label in kept:
        if a % 20 == 0:
            ranked = sorted((-int(vector @ v), i, k) for i, v, k in kept if i != a)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
                out += [(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rows = made_rows(3_000)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame(made_rows(1), SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 0"), F.lit(None).cast("boolean")).count() == 0


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    path = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
