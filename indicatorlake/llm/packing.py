"""Pack documents into training sequences of a fixed length by bulk best fit.

All waiting documents are placed in rounds. In a round, documents and the
gaps of open sequences lie in one order by size, and a sweep gives each gap
the nearest smaller document that no gap before it took. Gaps shrink, and the next
round follows; new sequences open where nothing fits any more.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicatorlake.llm.byte_bpe import SPLIT_PATTERN, encode
from indicatorlake.llm.tables import keep, map_texts

SEQUENCE_TOKENS = 1024


def fast_encoder(tokenizer_json: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """Encoder and special tokens of a byte-level BPE file of the tokenizers library; the ids are the same, found faster."""
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    # such files write each byte as a visible character: its own where it has one, else one from 256 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("json-file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), special


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces of at most ``most``.

    Returns ``id_col, piece, start, length, ids_crc32`` and, with
    ``with_ids``, ``token_ids``. Only documents that are too long are cut; their first piece may
    be shorter, all others are full. Special tokens written out in a text count as
    such, as the tokenizers library has it. Null and empty texts give the closing id alone,
    repeated rows stay, and other columns are dropped.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        encoder, special = fast_encoder(spec.value)
        cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        def ids_of(text: str) -> np.ndarray:
            parts = cut.split(text) if cut else [text]
            found = [np.array([special[p]], "<u4") if i % 2 else encode(encoder, p) for i, p in enumerate(parts)]
            return np.concatenate([*found, np.array([end_id], "<u4")])

        def each(texts):
            made = {name: [] for name in columns}
            for text in texts:
                ids = ids_of(text or "")
                starts = [0, *range((len(ids) - 1) % most + 1, len(ids), most)]
                pieces = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
                made["start"].append(starts)
                made["length"].append([len(p) for p in pieces])
                made["ids_crc32"].append([zlib.crc32(p.tobytes()) for p in pieces])
                if with_ids:
                    made["token_ids"].append([p.astype(np.int32) for p in pieces])
            return {name: pa.array(values, pa.list_(columns[name])) for name, values in made.items()}

        return each

    columns = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()} | ({"token_ids": pa.list_(pa.int32())} if with_ids else {})
    types = ", ".join(f"{name} array<{'array<int>' if name == 'token_ids' else 'bigint'}>" for name in columns)
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = map_texts(own, "text", types, start)
    return found.select(F.col("id").alias(id_col), F.posexplode(F.arrays_zip(*columns)).alias("piece", "of")).select(id_col, "piece", "of.*")


def _in_order(rows: DataFrame, by: str, then: str, label: str) -> DataFrame:
    """Store ``rows`` range-sorted by size; ``place`` holds the task and the position in it."""
    ordered = rows.repartitionByRange(by, then).sortWithinPartitions(by, then)
    return keep(ordered.withColumn("place", F.monotonically_increasing_id()), label)


def _runs(stored: DataFrame, by: str) -> list[tuple[int, int, int, int]]:
    """Size, task, first place and number of rows: one entry for each task, and for each size inside it."""
    runs = stored.groupBy(by, F.shiftright("place", 33).alias("task")).agg(F.min("place"), F.count("*"))
    return sorted(map(tuple, runs.collect()))


def _total(runs: list[tuple[int, int, int, int]]) -> Counter:
    total: Counter = Counter()
    for size, _, _, n in runs:
        total[size] += n
    return total


def _ranked(stored: DataFrame, by: str, runs: list[tuple[int, int, int, int]]) -> DataFrame:
    """Replace ``place`` by ``rank``, counted from 0 among rows of equal size."""
    before: Counter = Counter()
    shifts = []
    for size, task, first, n in runs:
        shifts.append((size, task, before[size] - first))
        before[size] += n
    shift = _small(stored, shifts, "of_size", "of_task", "shift")
    here = (F.col(by) == F.col("of_size")) & (F.shiftright("place", 33) == F.col("of_task"))
    return stored.join(shift, here).withColumn("rank", F.col("place") + F.col("shift")).drop("of_size", "of_task", "shift", "place")


def _small(like: DataFrame, rows: list[tuple], *names: str) -> DataFrame:
    """A broadcast table of whole numbers with a few rows for each size."""
    return F.broadcast(like.sparkSession.createDataFrame(rows, ", ".join(f"{n} bigint" for n in names)))


def _levels(bundles: dict[int, tuple[int, int]], room: Counter) -> tuple[list[tuple], list[tuple]]:
    """Sweep over all sizes: each waiting row goes up one level, each gap down one.

    A gap so meets the last row before it that is still free: both stand on
    the same level. ``bundles`` has, for each size, how many rows travel
    together and how many such bundles there are.
    """
    level, rows_at, gaps_at = 0, [], []
    order = sorted((take * size, 0, size) for size, (take, _) in bundles.items()) + [(gap, 1, gap) for gap in room]
    for _, is_gap, size in sorted(order):
        if is_gap:
            gaps_at.append((size, level))
            level -= room[size]
        else:
            rows_at.append((size, bundles[size][0], level + 1))
            level += bundles[size][1]
    return rows_at, gaps_at


def _sweep(rows: DataFrame, waiting: Counter, gaps: DataFrame, gap_runs: list) -> DataFrame:
    """One round: every gap, with the size, first rank and number of the rows that it takes, if any."""
    room = _total(gap_runs)
    share = waiting.total() // room.total()
    half = sum(gap * n for gap, n in room.items()) // room.total() // 2
    takes = {size: max(1, min(share, half // size, n)) for size, n in waiting.items()}
    rows_at, gaps_at = _levels({size: (takes[size], n // takes[size]) for size, n in waiting.items()}, room)

    bundles = _small(rows, [(size, take, waiting[size] % take, waiting[size], at) for size, take, at in rows_at], "of_size", "take", "rest", "n", "at")
    firsts = (F.col("rank") < F.col("n")) & (F.col("rank") >= F.col("rest")) & ((F.col("rank") - F.col("rest")) % F.col("take") == 0)
    climbing = rows.join(bundles, F.col("size") == F.col("of_size")).where(firsts).select(
        (F.col("at") + F.expr("(rank - rest) div take")).alias("level"), (F.col("size") * F.col("take")).alias("gap"), F.lit(0).alias("is_gap"),
        F.lit(None).cast("bigint").alias("sequence"), "size", "rank", "take",
    )
    falling = _ranked(gaps, "gap", gap_runs).join(_small(rows, gaps_at, "of_gap", "at"), F.col("gap") == F.col("of_gap")).select(
        (F.col("at") - F.col("rank")).alias("level"), "gap", F.lit(1).alias("is_gap"), "sequence",
        *[F.lit(None).cast("bigint").alias(c) for c in ("size", "rank", "take")],
    )
    # a level holds at most two rows for each size
    before = Window.partitionBy("level").orderBy("gap", "is_gap")
    met = climbing.unionByName(falling).select("is_gap", "sequence", "gap", *[F.lag(c).over(before).alias(c) for c in ("size", "rank", "take")])
    return keep(met.where("is_gap = 1").drop("is_gap"), "packing-round")


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, size_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for every row in sequences of ``capacity``.

    Rows of more than half a sequence each open one. The others are placed in
    rounds, each gap taking the largest free row that fits. Where small rows
    outnumber the gaps, several of one size travel together in that round.
    Rows of equal size are told apart by rank, and those placed are always the
    last ranks that wait, so only counts by size reach the driver.

    Sizes run from 1 to ``capacity``, else the job fails. Repeated rows each
    get a place, an empty table gives an empty result, and all columns pass
    through but earlier ones of the two new names.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    given = pieces.select(
        F.coalesce(F.col(f"`{size_col}`").cast("bigint"), F.lit(0)).alias("size"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.monotonically_increasing_id().alias("tie")
    )
    # range-sorting reads its input twice, once for the boundaries, so what leads here is stored first
    stored = _in_order(keep(given, "pieces"), "size", "tie", "pieces-by-size")
    runs = _runs(stored, "size")
    waiting = _total(runs)
    if waiting and (min(waiting) < 1 or max(waiting) > capacity):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    rows = _ranked(stored, "size", runs)
    own = F.shiftleft("size", 40) + F.col("rank")

    def open_sequences(numbers: dict[int, int]) -> DataFrame:
        """New sequences for the last waiting rows of each size."""
        spans = [(size, waiting[size] - n, waiting[size]) for size, n in numbers.items() if size < capacity]
        waiting.subtract(numbers)
        new = rows.join(_small(rows, spans, "of_size", "low", "high"), F.col("size") == F.col("of_size")).where("rank >= low and rank < high")
        return new.select(own.alias("sequence"), (F.lit(capacity) - F.col("size")).alias("gap"))

    gaps = open_sequences({size: n for size, n in waiting.items() if 2 * size > capacity})
    rounds = []
    while waiting := +waiting:
        ordered = _in_order(gaps.where(F.col("gap") >= min(waiting)), "gap", "sequence", "gaps")
        gap_runs = _runs(ordered, "gap")
        if gap_runs:
            met = _sweep(rows, waiting, ordered, gap_runs)
            placed = met.where("size is not null")
            numbers = dict(map(tuple, placed.groupBy("size").agg(F.sum("take")).collect()))
            gaps = met.select("sequence", (F.col("gap") - F.coalesce(F.col("size") * F.col("take"), F.lit(0))).alias("gap"))
            if numbers:
                waiting.subtract(numbers)
                rounds.append(placed)
                continue
        needed = -(-sum(size * n for size, n in waiting.items()) // capacity)
        numbers = {}
        for size in sorted(waiting, reverse=True):
            numbers[size] = min(waiting[size], needed)
            needed -= numbers[size]
        gaps = open_sequences(numbers)

    placed = reduce(DataFrame.unionByName, rounds) if rounds else _small(rows, [], "sequence", "gap", "size", "rank", "take")
    one_by_one = placed.withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("take") - 1))).select(
        (own + F.col("nth")).alias("of"), F.col("sequence").alias("sequence_id"), (F.lit(capacity) - F.col("gap") + F.col("nth") * F.col("size")).alias("offset")
    )
    return rows.join(one_by_one, own == F.col("of"), "left").select(
        "row.*", F.coalesce("sequence_id", own).alias("sequence_id"), F.coalesce("offset", F.lit(0).cast("bigint")).alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their places in sequences: see :func:`token_pieces` and :func:`best_fit`.

    Only sizes and checksums are stored and moved, not the ids themselves.
    """
    return best_fit(token_pieces(docs, tokenizer_path, end_id, capacity, with_ids=False), capacity)
