"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep
    components intact, and what remains is a star around each smallest node.
    Work per step follows the number of edges, and the number of steps the
    logarithm of the longest path. Each step starts from a stored table.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links, "links"), None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        least = least.select("at", F.least("at", "low").alias("low"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        # a node whose smallest neighbour is larger keeps its own links: low is then the node itself
        links = keep(larger.where("a <> b").distinct(), "links-large")
        low = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        moved = links.join(low, F.col("a") == F.col("at"))
        smaller = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = keep(smaller.union(low.select("at", "low")).distinct(), "links-small")
