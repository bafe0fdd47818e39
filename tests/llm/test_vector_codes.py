import hashlib
import random

import numpy as np
import pytest

from indicatorlake.llm import cover_tree
from indicatorlake.llm.vector_codes import code_errors, encode_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int, points string"


def made_rows(n: int, dims: int = 32) -> list[tuple]:
    """Random vectors with many copies of one of them, and rows with missing pieces."""
    rng = random.Random(8)
    common = [rng.gauss(0, 0.2) for _ in range(dims)]
    rows = [(i, common if i % 3 == 1 else [rng.gauss(0, 0.2) for _ in range(dims)], i % 5 if i % 11 else None, 1, "x") for i in range(n)]
    rows += [(-5, None, 1, 1, "x"), (-4, [None] * dims, 1, 1, "x"), (-3, [float("nan")] * dims, 1, 1, "x"), (-2, [float("inf")] * dims, 1, 1, "x")]
    return rows + [(n + 1, common[:7], 1, 1, "x"), (n + 2, [], None, 1, "x"), rows[4], rows[4], (n + 3, [-300.0] * dims, 9, 1, "x")]


def expected(rows: list[tuple], dims: int = 32) -> list[tuple]:
    kept = sorted((i, np.floor(np.pad(np.array(v, np.float32).astype(float), (0, dims - len(v))) * 256).astype(int).tolist(), label) for i, v, label, *_ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, -1)
    books = points[:64].copy()  # entry, part, component

    def nearest():
        return np.stack([((points[:, p, None] - books[None, :, p]) ** 2).sum(2).argmin(1) for p in range(16)], 1)

    for _ in range(2):
        near = nearest()
        for p in range(16):
            for e in set(near[:, p]):
                books[e, p] = points[near[:, p] == e, p].sum(0) // (near[:, p] == e).sum()
    near = nearest()
    errors = ((points - books[near, np.arange(16)]) ** 2).sum((1, 2)).tolist()
    by_label: dict = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel().tolist())).encode()).hexdigest()
    return [(i, "".join(f"{x:02x}" for x in n), e, by_label[label], digest) for (i, _, label), n, e in zip(kept, near, errors)]


@pytest.mark.parametrize("n", [3_000, 20])
def test_equals_plain_lloyd_rounds(spark, n):
    rows = made_rows(n)
    found = code_errors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_rows(spark):
    table = spark.createDataFrame(made_rows(5)[5:9], SCHEMA)  # nothing usable
    assert code_errors(table).count() == 0
    assert code_errors(table.limit(0)).count() == 0


def test_other_sizes(spark):
    coded, books = encode_vectors(spark.createDataFrame(made_rows(300), SCHEMA), parts=3, entries=10, rounds=1)
    assert books.shape == (3, 10, 11) and {len(r["code"]) for r in coded.collect()} == {6}


@pytest.mark.parametrize("size,copies", [(2_000, 0), (1, 0), (900, 600), (40, 40)])
def test_trees_cover_and_assign_exactly(size, copies):
    points = np.random.default_rng(size).integers(-60, 60, (3, size, 3))
    points[:, :copies] = 7
    entries, flat = points[:, -30:].copy(), points.reshape(-1, 3)
    trees = cover_tree.build(flat, 3)
    assert sorted(trees.order) == list(range(3 * size))
    for start, end, radius in zip(trees.start, trees.end, trees.radius):
        run = flat[trees.order[start:end]]
        assert (((run - run[0]) ** 2).sum(1) <= radius**2 + 1e-6).all()
    nearest = np.full(3 * size, -1)
    for start, end, entry in zip(*cover_tree.assign(trees, flat, entries)):
        assert (nearest[trees.order[start:end]] == -1).all()
        nearest[trees.order[start:end]] = entry
    assert (nearest == ((points[:, :, None] - entries[:, None]) ** 2).sum(3).argmin(2).ravel()).all()
