import zlib
from collections import Counter

from pyspark.sql import functions as F

from indicatorlake.llm.sharding import assign_shards


def test_shards(docs, texts, no_docs):
    rows = assign_shards(docs, 4).collect()
    texts_by_id = {i: t or "" for i, t in texts if i is not None}
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in texts)
    for r in rows:
        if r["doc_id"] is not None:
            text = texts_by_id[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(no_docs, 4).count() == 0


def test_bytes_are_near_equal_whatever_repeats(spark):
    table = spark.range(6_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"),  # a third of all rows are one row repeated
        F.when(F.col("id") % 3 == 0, "the very same text").otherwise(F.expr("repeat('x', int(id % 50))")).alias("text"),
    )
    rows = assign_shards(table, 16).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    sizes = [r["bytes"] for r in rows]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 2 * 51 + 0.004 * max(sizes)
