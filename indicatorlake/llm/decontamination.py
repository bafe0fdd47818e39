"""Benchmark passages inside training documents, found by spaced seeds that tolerate replaced words."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.tables import keep

#: Word positions that a seed reads (1) or ignores (0). Together the two find every 15-word passage with any
#: three words replaced, and longer passages with a fifth of their words replaced.
MASKS = ("11111", "110111")
#: Further seeds for items under ``SHORT_WORDS`` words, where a replaced word or two can hide every longer seed.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
SHORT_WORDS = 12
#: The seed for items of three or four words, which only count word for word.
TINY_MASKS = ("111",)
MIN_OVERLAP = 0.8
#: Words of an excerpt that is long enough to count whatever share of the item it covers.
EXCERPT_WORDS = 15
#: Benchmark words that one pass over the documents broadcasts; a larger benchmark takes several passes.
WORDS_PER_PASS = 500_000
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"
#: Scripts written without spaces. Each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_hashes(text: Column) -> Column:
    """Hash of every lower-cased word of a text, in order; an empty array for null."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    apart = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    words = F.filter(F.split(apart, WORD_BREAK), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(words: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """Seed hashes at every word, mask after mask, so entry ``n * mask + i`` starts at word ``i`` of ``n``.

    Seeds that would reach past the last word hash what is left; they can only
    meet their like, and the overlap check decides.
    """

    def of(number: int, mask: str) -> Column:
        read = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(words, lambda _, i: F.xxhash64(F.lit(number), *[F.get(words, i + k) for k in read]))

    return F.concat(*[of(number, mask) for number, mask in enumerate(masks)])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_overlap: float = MIN_OVERLAP,
    masks: tuple[str, ...] = MASKS,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """One row per document and benchmark item that it holds, whole or as an excerpt.

    Returns ``id_col``, ``item_col``, ``matched_words``, ``item_words`` and
    ``overlap``: the share of the item's words found in place, at the best
    alignment. An alignment counts if that share is ``min_overlap`` or more,
    or if it is so within any ``EXCERPT_WORDS`` successive words of the item;
    ``overlap`` can then be lower. Case and punctuation don't count.

    Chinese, Japanese, Thai and other characters written without spaces
    count as a word each.

    An item of three or four words counts only word for word, and a shorter one only as
    a whole document: within longer texts it is ordinary language. Null and
    empty texts match nothing, and an empty table gives an empty result. Repeated
    documents or items with one id give one row; rows without an id are
    reported under a null id. Other columns are ignored.

    The documents are read and hashed in place and never shuffled; only
    benchmark tables are broadcast, a bounded number of words per pass.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_hashes"))
    items = items.where(F.size("item_hashes") > 0).distinct()
    size = F.size("item_hashes")
    kind = F.when(size < 3, "whole").when(size < 5, "tiny").when(size < SHORT_WORDS, "short").otherwise("long")
    seeds_of = {"tiny": TINY_MASKS, "short": (*masks, *SHORT_MASKS), "long": masks}
    totals = {r["kind"]: r["words"] for r in items.groupBy(kind.alias("kind")).agg(F.sum(size).alias("words")).collect()}
    own = docs.select(F.col(id_col).alias("doc"), word_hashes(F.col(text_col)).alias("words"))
    found = []
    for of, total in (totals or {"long": 0}).items():
        passes = -(-total // words_per_pass) or 1
        for k in range(passes):
            part = items.where((kind == of) & (F.pmod(F.xxhash64("item_hashes"), F.lit(passes)) == k))
            found.append(_whole_documents(own, part) if of == "whole" else _overlaps_of(own, part, seeds_of[of], min_overlap))
    best = reduce(DataFrame.unionAll, found).groupBy("doc", "item").agg(F.max(F.struct("overlap", "matched", "length")).alias("best"))
    return best.select(
        F.col("doc").alias(id_col),
        F.col("item").alias(item_col),
        F.col("best.matched").alias("matched_words"),
        F.col("best.length").alias("item_words"),
        F.col("best.overlap").alias("overlap"),
    )


def _whole_documents(own: DataFrame, items: DataFrame) -> DataFrame:
    same = own.join(F.broadcast(items), F.col("words") == F.col("item_hashes"))
    return same.select("doc", "item", F.size("words").alias("matched"), F.size("words").alias("length"), F.lit(1.0).alias("overlap"))


def _goes_on(masks: tuple[str, ...]) -> Column:
    """True if the seed one word earlier hits too, in the same alignment: that hit speaks for this one."""
    size = F.size("words")
    at, item_at = F.col("at") % size - 1, F.col("item_at") - 1

    def hits(mask: str) -> Column:
        read = [k for k, bit in enumerate(mask) if bit == "1"]
        return reduce(Column.__and__, [F.get("words", at + k) == F.get("item_hashes", item_at + k) for k in read])

    number = F.floor(F.col("at") / size)
    found = reduce(lambda others, n: others.when(number == n, hits(masks[n])), range(1, len(masks)), F.when(number == 0, hits(masks[0])))
    return (at >= 0) & (item_at >= 0) & F.coalesce(found, F.lit(False))


def _overlaps_of(own: DataFrame, items: DataFrame, masks: tuple[str, ...], min_overlap: float) -> DataFrame:
    key = F.xxhash64("item_hashes").alias("text_key")
    planted = (
        items.select(key, F.size("item_hashes").alias("n"), F.posexplode(seeds(F.col("item_hashes"), masks)).alias("at", "seed"))
        .select("text_key", "seed", (F.col("at") % F.col("n")).alias("item_at"))
        .distinct()
    )
    texts = items.select(F.col("item"), key.alias("item_key"), "item_hashes")
    hits = (
        own.select("doc", "words", F.posexplode(seeds(F.col("words"), masks)).alias("at", "seed"))
        .join(F.broadcast(planted), "seed")
        .join(F.broadcast(texts), F.col("text_key") == F.col("item_key"))
        .where(~_goes_on(masks))
    )
    start = F.col("at") % F.size("words") - F.col("item_at")
    places = F.sequence(F.lit(0), F.size("item_hashes") - 1)
    same = F.filter(places, lambda i: F.get(F.col("words"), F.col("start") + i) == F.get(F.col("item_hashes"), i))
    needed = math.ceil(round(min_overlap * EXCERPT_WORDS, 6))

    def counted(found: Column) -> Column:  # matched words of an alignment that counts, else null
        excerpt = F.filter(found, lambda at, k: F.get(found, k + (needed - 1)) - at < EXCERPT_WORDS)
        whole = F.size(found) / F.size("item_hashes") >= min_overlap
        return F.when(whole | ((F.size(found) >= needed) & (F.size(excerpt) > 0)), F.size(found))

    # the array of one makes the matched places a variable, which would else be worked out again for each place
    matched = F.get(F.transform(F.array(same), counted), F.lit(0))
    return (
        hits.withColumn("start", start)
        .select("doc", "item", matched.alias("matched"), F.size("item_hashes").alias("length"))
        .where("matched is not null")
        .withColumn("overlap", F.col("matched") / F.col("length"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item or an excerpt of one; rows without an id stay."""
    found = find_overlaps(docs, benchmark, id_col, **options).select(F.col(id_col).alias("found_id")).distinct()
    found = keep(found, "contaminated-ids")  # Spark then knows how few they are and needn't move the documents
    return docs.join(found, docs[id_col] == found["found_id"], "left_anti")
