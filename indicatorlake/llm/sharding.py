"""Near-equal, sorted shards of a table by histogram sort: exact splitters first, one exchange after."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake.llm.tables import keep

KEYS = ("text_key", "id_key", "row_key")
#: Candidate boundaries counted in one round, over all ranges that still hold a splitter.
PROBES = 16_384
#: Splitters may miss their exact byte position by this share of a shard.
TOLERANCE = 0.001
#: Rows that one task numbers, on average.
ROWS_PER_TASK = 500_000
#: Tasks that number a shard's rows, at least.
LEAST_TASKS = 16


@dataclass(frozen=True)
class Range:
    """Keys that still hold a splitter: fixed leading keys, then a closed interval of the next one."""

    fixed: tuple[int, ...]
    low: int
    high: int
    below: int  # exact bytes of all rows before this range

    def holds(self) -> Column:
        inside = F.col(KEYS[len(self.fixed)]).between(self.low, self.high)
        for key, value in zip(KEYS, self.fixed):
            inside = inside & (F.col(key) == value)
        return inside

    def probe(self, probes: int) -> Column:
        """Number of the candidate boundary at or below a row's key."""
        step = (self.high - self.low) // probes + 1
        return F.expr(f"({KEYS[len(self.fixed)]} - {self.low}) div {step}")


def find_splitters(sizes: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[tuple[int, ...]]:
    """First key of parts 1, 2, ... of ``parts`` with near-equal bytes.

    ``sizes`` holds ``size`` and the three non-negative key columns; the last
    is unique. Each round counts the exact bytes between candidate boundaries
    in every range that still holds a splitter, then keeps only the piece
    around each. A hot first key is split by the second, then by the third.
    """
    total, low, high = sizes.agg(F.sum("size"), F.min(KEYS[0]), F.max(KEYS[0])).first()
    if not total:
        return []
    slack = int(total / parts * tolerance)
    open_goals = {total * i // parts: Range((), low, high, 0) for i in range(1, parts)}
    found: dict[int, tuple[int, ...]] = {}
    while open_goals:
        ranges = sorted(set(open_goals.values()), key=lambda r: r.below)
        counts = _count_between_probes(sizes, ranges)
        narrower = {}
        for goal, r in open_goals.items():
            at = _look_for(goal, slack, r, counts[r])
            if isinstance(at, Range):
                narrower[goal] = at
            else:
                found[goal] = at
        open_goals = narrower
    return [found[goal] for goal in sorted(found)]


def _count_between_probes(sizes: DataFrame, ranges: list[Range]) -> dict[Range, list]:
    """Bytes and key bounds of the rows between neighbouring probes, in order, for each range."""
    which, probe = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for n, r in enumerate(ranges):
        which = F.when(r.holds(), n).otherwise(which)
        probe = F.when(r.holds(), r.probe(PROBES // len(ranges) + 1)).otherwise(probe)
    bounds = [f(k).alias(f"{name}_{k}") for k in KEYS for name, f in (("min", F.min), ("max", F.max))]
    rows = (
        sizes.select("*", which.alias("range"), probe.alias("probe"))
        .where("range is not null")
        .groupBy("range", "probe")
        .agg(F.sum("size").alias("bytes"), *bounds)
        .collect()  # PROBES rows or so, whatever the input
    )
    rows.sort(key=lambda row: (row["range"], row["probe"]))
    return {r: [row for row in rows if row["range"] == n] for n, r in enumerate(ranges)}


def _look_for(goal: int, slack: int, r: Range, counts: list) -> Range | tuple[int, ...]:
    """The splitter for ``goal`` bytes, or the narrower range around it."""
    at, below = len(r.fixed), r.below
    rest = (0,) * (len(KEYS) - at - 1)
    for row in counts:
        low, high = row[f"min_{KEYS[at]}"], row[f"max_{KEYS[at]}"]
        if below >= goal - slack:
            return (*r.fixed, low, *rest)
        if below + row["bytes"] > goal + slack:
            if low < high:
                return Range(r.fixed, low, high, below)
            if row["min_row_key"] < row["max_row_key"]:
                deeper = KEYS[at + 1]
                return Range((*r.fixed, low), row[f"min_{deeper}"], row[f"max_{deeper}"], below)
            # a single row lies across the goal: cut on its nearer side
            after = below + row["bytes"] - goal < goal - below
            return (row["min_text_key"], row["min_id_key"], row["min_row_key"] + after)
        below += row["bytes"]
    return (*r.fixed, r.high + 1, *rest)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Rows are ordered by hashes of their text, then of their id, and shards are
    ranges of that order with near-equal bytes. Equal texts so share a shard,
    except where their group runs over a boundary. ``size`` is the text's
    UTF-8 bytes plus 1 (null counts as empty). ``slot`` numbers a shard's
    rows from 0 without gaps.

    Repeated rows each get their own slot, null ids are placed like any
    other, an empty table gives an empty result, and other columns are
    ignored.

    Bytes between candidate boundaries are counted where the rows lie. Only
    then are rows exchanged, once, and several tasks number each shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = keep(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("text_key"),
            F.shiftrightunsigned(F.xxhash64(id_col), 1).alias("id_key"),
            F.monotonically_increasing_id().alias("row_key"),
        ),
        "shard-keys",
    )
    own = F.struct(*KEYS)
    shard = F.lit(0)
    for splitter in find_splitters(keyed, shards):
        first = F.struct(*[F.lit(v).cast("bigint").alias(k) for k, v in zip(KEYS, splitter)])
        shard = shard + (own >= first).cast("int")
    tasks = max(LEAST_TASKS, keyed.count() // (shards * ROWS_PER_TASK) + 1)
    placed = keyed.select("*", shard.alias("shard"), F.pmod(F.xxhash64("row_key"), F.lit(tasks)).alias("task"))
    counts = placed.groupBy("shard", "task").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("task")) - F.col("rows")
    starts = counts.select("shard", "task", before.alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "task").orderBy(*KEYS))
    return (
        placed.withColumn("rank", rank)
        .join(F.broadcast(starts), ["shard", "task"])  # one row per numbering task
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    )
