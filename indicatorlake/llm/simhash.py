"""Near-duplicate groups of documents by SimHash fingerprints and vantage-point partitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.components import connected_components
from indicatorlake.llm.tables import keep, map_texts

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that the partition tree is fitted on, at most. Every fingerprint is then placed by it.
TREE_SAMPLE = 65_536
#: Fingerprints that one partition should hold.
PARTITION_TARGET = 2_000
#: Share of a partition's fingerprints that a split leaves in each half, border copies included.
SPLIT_SHARE = 0.6


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's lower-cased words; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, plus ``fingerprint`` as a signed 64-bit integer."""

    def start():
        return lambda texts: {
            "fingerprint": pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
        }

    return map_texts(docs, text_col, "fingerprint bigint", start, binary=True)


class VantageTree:
    """Splits fingerprints by their Hamming distance to vantage points.

    Inside a node's radius goes left, outside goes right. A fingerprint just
    outside, within ``max_bits`` of the border, also goes left: by the
    triangle bound nothing further out can be that close to a fingerprint
    inside. So any two fingerprints within ``max_bits`` meet in a partition.
    """

    def __init__(self, sample: np.ndarray, depth: int, max_bits: int):
        self.max_bits, self.nodes, self.leaves = max_bits, [], 0
        self.root = self._grow(sample, depth)

    def _grow(self, sample: np.ndarray, depth: int) -> int:
        cut = split(sample, self.max_bits) if depth and len(sample) >= 16 else None
        if cut is None:
            self.leaves += 1
            return -self.leaves
        self.nodes.append(None)
        at = len(self.nodes) - 1
        vantage, radius, near, far = cut
        self.nodes[at] = (vantage, radius, self._grow(near, depth - 1), self._grow(far, depth - 1))
        return at

    def place(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every partition of every fingerprint: ``(leaf numbers, fingerprints)``."""
        todo, leaves, found = [(self.root, prints)], [], []
        while todo:
            at, own = todo.pop()
            if at < 0:
                leaves.append(np.full(len(own), -at, np.int32))
                found.append(own)
            elif len(own):
                vantage, radius, near, far = self.nodes[at]
                away = np.bitwise_count(own ^ vantage)
                todo += [(near, own[away <= radius + self.max_bits]), (far, own[away > radius])]
        return np.concatenate(leaves), np.concatenate(found)


def split(prints: np.ndarray, max_bits: int):
    """Best of a few vantage points: ``(vantage, radius, near with its border, far)``, or None if none divides."""
    best = None
    for vantage in prints[:: max(1, len(prints) // 4)][:4]:
        sizes = np.bincount(np.bitwise_count(prints ^ vantage), minlength=65 + max_bits).cumsum()
        for radius in range(64):
            larger = max(sizes[radius + max_bits], len(prints) - sizes[radius])
            if best is None or larger < best[0]:
                best = (larger, vantage, radius)
    larger, vantage, radius = best
    if larger > 0.9 * len(prints):
        return None
    away = np.bitwise_count(prints ^ vantage)
    return vantage, radius, prints[away <= radius + max_bits], prints[away > radius]


def near_links(prints: np.ndarray, max_bits: int, small: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two fingerprints within ``max_bits``, each to the smallest reachable here.

    At most one link per fingerprint and part, however dense a group is.
    """
    todo, tails, heads = [np.unique(prints)], [], []
    while todo:
        own = todo.pop()
        cut = split(own, max_bits) if len(own) > small else None
        if cut is not None:
            todo += cut[2:]
            continue
        label = np.arange(len(own))
        while True:
            before = label.copy()
            for at in range(0, len(own), 256):
                rows, cols = np.nonzero(np.bitwise_count(own[at : at + 256, None] ^ own[None, :]) <= max_bits)
                if len(rows) > min(256, len(own) - at):
                    low = np.minimum(label[rows + at], label[cols])
                    np.minimum.at(label, rows + at, low)
                    np.minimum.at(label, cols, low)
            label = label[label]
            if (label == before).all():
                break
        linked = label != np.arange(len(own))
        tails.append(own[linked])
        heads.append(own[label[linked]])
    return np.concatenate(tails or [prints[:0]]), np.concatenate(heads or [prints[:0]])


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links of distinct fingerprints; following them reaches all within ``max_bits`` steps."""
    count = distinct.count()
    # a bounded sample in hash order shapes the tree; every fingerprint is placed by it
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect() if count > PARTITION_TARGET else []
    depth = max(0, math.ceil(math.log(max(1, count) / PARTITION_TARGET) / -math.log(SPLIT_SHARE)))
    tree = VantageTree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth, max_bits)

    def place(batches):
        for batch in batches:
            leaves, prints = tree.place(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(prints.view(np.int64))], names=["part", "fingerprint"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = near_links(group.fingerprint.to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = distinct.select("fingerprint").mapInArrow(place, "part int, fingerprint bigint")
    return placed.groupBy("part").applyInPandas(link, "a bigint, b bigint")


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null and empty texts share fingerprint zero
    and link like any other. Repeated rows are returned as often as given; a
    null id belongs to its group but never names one (a group of null ids has
    a null ``component_id``). Other columns are ignored; an empty table gives
    an empty result.

    Equal fingerprints are merged before any comparison, so copies, however
    many, cost one fingerprint. The rest are compared inside vantage-point
    partitions, and groups are joined up by distributed components.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = keep(fingerprints(own, "text", shingle_words), "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; all columns stay.

    Rows that share the kept id (repeated rows) leave one. Rows without an id
    can't be told apart and stay.
    """
    groups = simhash_components(docs.where(F.col(id_col).isNotNull()), id_col, text_col, **options)
    by_id = groups.groupBy(F.col(id_col).alias("found_id")).agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    # stored, so that Spark knows how few these ids are and needn't move the documents to meet them
    apart = keep(by_id.where("rows > 1 or found_id <> first"), "ids-in-groups")
    once = docs.join(apart, docs[id_col] == apart["found_id"], "left_anti")
    repeated = apart.where("found_id = first")
    several = docs.join(repeated, docs[id_col] == repeated["found_id"], "left_semi").dropDuplicates([id_col])
    return once.unionByName(several)
