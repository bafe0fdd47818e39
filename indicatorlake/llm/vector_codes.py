"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's rounds over cover trees. Each group of rows
has its own trees, built once and stored, so a round only walks them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.cover_tree import CoverTrees, assign, build
from indicatorlake.llm.tables import keep
from indicatorlake.llm.vectors import matrix, scale_vectors

#: Rows that share their trees.
GROUP_ROWS = 4096
TREE_COLUMNS = ("order", "tree", "start", "end", "child", "children", "radius")


def store_trees(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """``ids``, ``labels``, ``points`` and one cover tree for each part, for groups of up to ``GROUP_ROWS`` rows."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                group = batch.slice(at, GROUP_ROWS)
                points = matrix(group.column("vector"), width).reshape(group.num_rows, parts, -1).swapaxes(0, 1)
                points = points.reshape(group.num_rows * parts, -1).astype(np.int64)
                trees = build(points, parts)
                stored = [points.astype(np.int32), *(getattr(trees, c).astype("f8" if c == "radius" else "i4") for c in TREE_COLUMNS)]
                ids = pa.array([group.column("id").to_pylist()], pa.list_(pa.int64()))
                labels = pa.array([group.column("label").to_pylist()], pa.list_(pa.string()))
                arrays = [ids, labels, *(pa.array([a.tobytes()], pa.binary()) for a in stored)]
                yield pa.RecordBatch.from_arrays(arrays, ["ids", "labels", "points", *TREE_COLUMNS])

    columns = ", ".join(f"`{c}` binary" for c in ("points", *TREE_COLUMNS))
    return keep(rows.select("id", "label", "vector").mapInArrow(grow, f"ids array<bigint>, labels array<string>, {columns}"), "cover-trees")


def _walk(trees: DataFrame, codebooks: np.ndarray, columns: str, each: Callable) -> DataFrame:
    """Assign all stored points; ``each(row, points, trees, runs)`` makes the rows of one group."""
    size = codebooks.shape[2]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                points = np.frombuffer(row["points"].as_py(), np.int32).reshape(-1, size).astype(np.int64)
                stored = {c: np.frombuffer(row[c].as_py(), "f8" if c == "radius" else "i4") for c in TREE_COLUMNS}
                found = CoverTrees(**stored)
                yield each(row, points, found, assign(found, points, codebooks))

    return trees.mapInArrow(walk, columns)


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, size = codebooks.shape

    def sums(row, points, found, runs):
        start, end, entry = runs
        totals = np.zeros((parts * entries, size + 1), np.int64)
        upto = np.zeros((len(points) + 1, size + 1), np.int64)  # sums of all points before each place
        upto[1:, 0] = np.arange(1, len(points) + 1)
        upto[1:, 1:] = points[found.order].cumsum(0)
        np.add.at(totals, start // (len(points) // parts) * entries + entry, upto[end] - upto[start])
        used = np.flatnonzero(totals[:, 0])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *totals[used].T)], names)

    names = ["entry", "n", *(f"sum{i}" for i in range(size))]
    found = _walk(trees, codebooks, ", ".join(f"{n} bigint" for n in names), sums)
    means = found.groupBy("entry").agg(*(F.sum(n).alias(n) for n in names[1:])).collect()  # one row for each entry
    new = codebooks.reshape(-1, size).copy()
    for row in means:
        new[row["entry"]] = [row[n] // row["n"] for n in names[2:]]
    return new.reshape(codebooks.shape)


def encode_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``label`` (as text), ``code`` and ``error`` of every usable row, and the codebooks (part, entry, component).

    Components become ``floor(scale * x)``, and a vector is cut into ``parts``
    equal parts. Each part has its own codebook of at most 256 ``entries``,
    which starts with the rows of the smallest ids. In each of ``rounds``, every part goes
    to its nearest entry (ties: the lower one), and each entry becomes the
    mean of its parts, rounded down. ``code`` has two hex digits for each
    part; ``error`` is the squared distance between the vector and what its
    code stands for.

    Rows with a null id or vector, or with null or non-finite components, are
    dropped. Shorter vectors count as filled up with zeros. Repeated rows each
    get their code, an empty table gives an empty result, and other columns
    are ignored.
    """
    given = rows.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"),
        F.col(f"`{vector_col}`").alias("vector"),
    )
    usable = scale_vectors(given.where("id is not null"), "vector", scale)
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = [r["vector"] for r in usable.orderBy("id", "vector").limit(entries).collect()]
    start = matrix(pa.array(first, pa.list_(pa.int32())), width).astype(np.int64)
    codebooks = start.reshape(len(first), parts, width // parts).swapaxes(0, 1)
    trees = store_trees(usable, width, parts)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(trees, codebooks)

    def codes(row, points, found, runs):
        begin, end, entry = runs
        n = len(points) // parts
        nearest = np.zeros(len(points), np.int64)
        by_place = np.argsort(begin)
        nearest[found.order] = np.repeat(entry[by_place], (end - begin)[by_place])
        part = np.repeat(np.arange(parts), n)
        error = ((points - codebooks[part, nearest]) ** 2).sum(1).reshape(parts, n).sum(0)
        texts = [row.tobytes().hex() for row in nearest.reshape(parts, n).T.astype(np.uint8)]
        return pa.RecordBatch.from_arrays(
            [row["ids"].values, row["labels"].values, pa.array(texts), pa.array(error)], ["id", "label", "code", "error"]
        )

    return _walk(trees, codebooks, "id bigint, label string, code string, error bigint", codes), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_errors(rows: DataFrame) -> DataFrame:
    """Codes of ``vec_id, embedding, label`` with their errors, also summed over equal labels, and the codebooks' digest.

    Null labels form one group. See :func:`encode_vectors` for odd rows.
    """
    coded, codebooks = encode_vectors(rows)
    coded = keep(coded, "vector-codes")
    totals = keep(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
