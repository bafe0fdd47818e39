"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Rows are laid out along a Hilbert curve and stored as blocks of neighbours,
each with the smallest and largest value of every dimension. From these, interval
arithmetic bounds the scores that an anchor can reach in a block, so an anchor
only meets the blocks that its score windows touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake.llm.tables import keep
from indicatorlake.llm.vectors import inner_products, matrix, scale_vectors

BLOCK_ROWS = 1024
#: Anchors that travel together.
PACK_ROWS = 256
#: Blocks whose bounds are compared with a pack at once.
ZONES = 1024
#: Finds that a task gathers before it hands them on.
HELD_ROWS = 1_000_000
#: Tasks among which one group of blocks' bounds is shared.
SHARES = 32
#: Dimensions of the curve, those of the largest spread, and bits for each.
CURVE_AXES, CURVE_BITS = 12, 5
LOWEST, HIGHEST = -(1 << 62), 1 << 62

BLOCKS = "ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors binary, low array<int>, high array<int>"
ANCHORS = "home bigint, home_row int, id bigint, label bigint, vector binary, low bigint"
PACK = "anchors array<bigint>, homes array<bigint>, home_rows array<int>, labels array<bigint>, vectors binary, lows binary, highs binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of points with non-negative coordinates of ``bits`` bits.

    After J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> bit & 1
    return key


def _spreads(rows: DataFrame, width: int) -> list:
    """Dimensions of the largest spread with their smallest and largest value."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = matrix(batch.column(0), width).astype(float)
                parts = [np.arange(width), np.full(width, len(m)), m.sum(0), (m * m).sum(0), m.min(0), m.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(p.astype(float)) for p in parts], ["axis", "n", "sum", "squares", "low", "high"])

    columns = "axis double, n double, sum double, squares double, low double, high double"
    spread = F.sum("squares") / F.sum("n") - F.pow(F.sum("sum") / F.sum("n"), 2)
    return (
        rows.select("vector").mapInArrow(sums, columns).groupBy("axis")
        .agg(spread.alias("spread"), F.min("low").alias("low"), F.max("high").alias("high"))
        .orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).collect()
    )


def store_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of neighbouring rows, in the order of a Hilbert curve, with the bounds of every dimension."""
    spreads = _spreads(rows, width)
    axes = [int(r["axis"]) for r in spreads]
    low = np.array([r["low"] for r in spreads])
    step = np.array([r["high"] - r["low"] + 1 for r in spreads]) / (1 << CURVE_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros(batch.num_rows, np.int64)
            if axes:
                at = hilbert_keys(((matrix(batch.column("vector"), width)[:, axes] - low) / step).astype(np.int64), CURVE_BITS)
            yield batch.append_column("place", pa.array(at))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                m = matrix(part.column("vector"), width)
                block = {
                    "ids": part.column("id").to_pylist(), "labels": part.column("label").to_pylist(),
                    "anchors": part.column("anchor").to_pylist(), "vectors": m.tobytes(),
                    "low": m.min(0).tolist(), "high": m.max(0).tolist(),
                }
                yield _batch([block], BLOCKS)

    columns = "id bigint, label bigint, anchor boolean, vector array<int>"
    placed = rows.select("id", "label", "anchor", "vector").mapInArrow(place, f"{columns}, place bigint")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return keep(ordered.mapInArrow(pack, BLOCKS).select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_()),
}


def _batch(rows: list[dict], columns: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c.split()[0], _TYPES[c.split()[1]]) for c in columns.split(", ")]))


def _best_of_each(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best entries of each anchor and window: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, window, anchor))
    at, entries = np.arange(len(order)), [c[order] for c in (anchor, window, ids, score)]
    new = np.r_[True, (np.diff(entries[0]) != 0) | (np.diff(entries[1]) != 0)][: len(order)]
    best = at - np.maximum.accumulate(np.where(new, at, 0)) < k
    return [c[best] for c in entries]


def find_anchors(blocks: DataFrame, width: int, positives: int) -> DataFrame:
    """Every anchor with its vector and the lowest score worth looking for.

    That score is the one of its last positive if it only had the rows of its
    own block, where near rows lie.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                mine = np.flatnonzero(row["anchors"])
                m = np.frombuffer(row["vectors"], np.int32).reshape(len(row["ids"]), width)
                labels = np.array(row["labels"])
                scores = inner_products(m[mine], m)
                scores[(labels[mine, None] != labels) | (mine[:, None] == np.arange(len(m)))] = LOWEST
                if len(m) >= positives:
                    low = np.partition(scores, len(m) - positives, axis=1)[:, len(m) - positives]
                else:
                    low = np.full(len(mine), LOWEST)
                yield _batch([
                    {"home": row["block"], "home_row": int(i), "id": row["ids"][i], "label": row["labels"][i],
                     "vector": m[i].tobytes(), "low": int(least)} for i, least in zip(mine, low)
                ], ANCHORS)

    found = blocks.select("block", "ids", "labels", "anchors", "vectors").where(F.exists("anchors", lambda a: a)).mapInArrow(look, ANCHORS)
    return keep(found.select(F.monotonically_increasing_id().alias("anchor"), "*"), "anchors")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor in each of its score windows: ``anchor, window, rank, id, score``.

    ``anchors`` has arrays ``lows`` and ``highs``, closed windows numbered from
    0. Only rows of the anchor's label count with ``same_label``, else only
    those of other labels; never the anchor itself.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACK_ROWS):
                part = batch.slice(start, PACK_ROWS).to_pydict()
                most = max(map(len, part["lows"]))
                ends = {n: [[*w, *[none] * (most - len(w))] for w in part[n]] for n, none in (("lows", HIGHEST), ("highs", LOWEST))}
                yield _batch([{
                    "anchors": part["anchor"], "homes": part["home"], "home_rows": part["home_row"], "labels": part["label"],
                    "vectors": b"".join(part["vector"]),
                    **{n: np.array(v, np.int64).tobytes() for n, v in ends.items()},
                }], PACK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                n = len(row["anchors"])
                a = np.frombuffer(row["vectors"], np.int32).reshape(n, width).astype(float)
                lows, highs = (np.frombuffer(row[c], np.int64).reshape(n, -1) for c in ("lows", "highs"))
                low, high = (np.array([z[c] for z in row["zones"]], float).reshape(-1, width) for c in ("low", "high"))
                up, down = np.maximum(a, 0), np.minimum(a, 0)
                most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                slack = 1e-9 * (np.abs(most) + np.abs(least))  # bounds round outwards
                touched = ((most + slack)[:, :, None] >= lows[:, None]) & ((least - slack)[:, :, None] <= highs[:, None]) & (lows <= highs)[:, None]
                for zone, wanted in zip(row["zones"], touched.any(2).T):
                    w = np.flatnonzero(wanted)
                    if len(w):
                        yield _batch([{
                            "block": zone["block"], "vectors": a[w].astype(np.int32).tobytes(), "lows": lows[w].tobytes(), "highs": highs[w].tobytes(),
                            **{c: [row[c][j] for j in w] for c in ("anchors", "homes", "home_rows", "labels")},
                        }], f"block bigint, {PACK}")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def best() -> list[np.ndarray]:
            return _best_of_each(*(np.concatenate(c) for c in zip(*held)), k)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                a = np.frombuffer(row["vectors"], np.int32).reshape(-1, width)
                m = np.frombuffer(row["block_vectors"], np.int32).reshape(-1, width)
                lows, highs = (np.frombuffer(row[c], np.int64).reshape(len(a), -1) for c in ("lows", "highs"))
                anchors, ids, scores = np.array(row["anchors"], np.int64), np.array(row["ids"], np.int64), inner_products(a, m)
                fits = (np.array(row["labels"])[:, None] == np.array(row["block_labels"])) == same_label
                at_home = np.flatnonzero(np.array(row["homes"]) == row["block"])
                fits[at_home, np.array(row["home_rows"])[at_home]] = False
                for window in range(lows.shape[1]):
                    who, which = np.nonzero(fits & (scores >= lows[:, window, None]) & (scores <= highs[:, window, None]))
                    held.append(_best_of_each(anchors[who], np.full(len(who), window, np.int32), ids[which], scores[who, which], k))
                    size += len(held[-1][0])
                if size > HELD_ROWS:
                    held = [best()]
                    size = len(held[0][0])
                    if size > HELD_ROWS // 2:  # too many anchors for one task's memory: others merge them
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best()], names)

    names = ["anchor", "window", "id", "score"]
    groups = blocks.count() // ZONES + 1
    zones = (
        blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))  # about ZONES entries
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    )
    packs = (
        anchors.select("anchor", "home", "home_row", "label", "vector", "lows", "highs").mapInArrow(pack, PACK)
        .withColumn("share", F.pmod(F.xxhash64(F.col("anchors")[0]), F.lit(SHARES)).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    )
    routed = packs.join(zones, ["group", "share"]).mapInArrow(route, f"block bigint, {PACK}")
    theirs = blocks.select("block", "ids", F.col("labels").alias("block_labels"), F.col("vectors").alias("block_vectors"))
    scored = routed.join(theirs, "block").mapInArrow(score, "anchor bigint, window int, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("anchor", "window", "rank", "id", "score")


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 10, low_pct: int = 30, high_pct: int = 90, scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the hardest rows of other labels: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` says which rows are anchors. Components become ``floor(scale *
    x)``, and a row's score is its inner product with the anchor. Higher scores
    come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label; a positive's negatives are the
    first ``negatives`` rows of other labels that score between ``low_pct`` and
    ``high_pct`` per cent of it, bounds included. A positive without any gives
    no row, nor does one with a negative score.

    Ids and labels are whole numbers. Rows with a null label or id, a null vector, or a null or
    non-finite component take no part. Shorter vectors count as filled up with
    zeros. Repeated rows each count. An empty table gives an empty result, and
    other columns are ignored.
    """
    given = rows.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(f"`{vector_col}`").alias("vector"),
    )
    usable = scale_vectors(given.where("id is not null and label is not null"), "vector", scale)
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = store_blocks(usable, width)
    anchors = find_anchors(blocks, width, positives)
    above = anchors.withColumns({"lows": F.array("low"), "highs": F.array(F.lit(HIGHEST))})
    same = keep(best_in_windows(above, blocks, width, True, positives), "positives")

    near = same.where("score >= 0").select(
        "anchor", F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({low_pct} * score + 99) div 100").alias("low"), F.expr(f"{high_pct} * score div 100").alias("high"),
    )
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("nth", "low", "high"))).alias("w"))  # one for each positive
    below = anchors.drop("low").join(windows, "anchor").withColumns({"lows": F.col("w.low"), "highs": F.col("w.high")})
    other = best_in_windows(below, blocks, width, False, negatives)
    return (
        other.withColumn("nth", F.col("window") + 1).join(near, ["anchor", "nth"])
        .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
