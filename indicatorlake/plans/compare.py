"""What changed between two versions of the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("country", "year", "indicator_code", "indicator_label", "source", "database", "collection")
#: Numbers that differ by no more than this share of their size count as equal.
TOLERANCE = 1e-9


def compare_indicator_tables(old: DataFrame, new: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per observation that was ``added``, ``removed`` or ``revised``, with row counts and mean values.

    An observation is all rows that agree in the seven key columns, null
    being equal to null. It is revised if its values, each with its token, are
    not the same on both sides, repeats included. Classifier columns are
    ignored.

    One shuffle brings an observation's rows together, sorted by token and value.
    Going through them, old and new rows must be balanced wherever a run of
    equal values ends. Only observations that differ are then summed, so no
    task holds a table of all observations, or one observation's rows, in memory.
    """

    def side(table: DataFrame, is_new: bool) -> DataFrame:
        return table.select(*KEYS, "value_meta", "value", F.lit(is_new).alias("is_new"))

    observation = Window.partitionBy(*KEYS)
    order = observation.orderBy("value_meta", "value")
    before = F.lag(F.struct("value_meta", "value")).over(order)
    near = F.abs(F.col("value") - before["value"]) <= tolerance * F.greatest(F.abs("value"), F.abs(before["value"]))
    same = F.col("value").eqNullSafe(before["value"]) | F.coalesce(near, F.lit(False))
    starts = ~(F.col("value_meta").eqNullSafe(before["value_meta"]) & same)
    surplus = F.when(F.col("is_new"), 1).otherwise(-1)
    earlier = F.sum(surplus).over(order.rowsBetween(Window.unboundedPreceding, -1))

    rows = side(old, False).unionAll(side(new, True)).withColumns({"starts": starts, "earlier": earlier})
    differs = F.max(F.col("starts") & (F.col("earlier") != 0)).over(observation) | (F.sum(surplus).over(observation) != 0)
    changed = rows.withColumn("differs", differs).where("differs").groupBy(*KEYS).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
        F.avg(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
        F.avg(F.when(F.col("is_new"), F.col("value"))).alias("new_value"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("revised")
    return changed.select(*KEYS, change.alias("change"), "old_rows", "new_rows", "old_value", "new_value")
