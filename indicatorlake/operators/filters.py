"""Row filters: allow-lists, blanks, summary rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.operators.joins import broadcast_if_small

# Longest allow-list written into the plan as an IN predicate (which reaches the scan).
MAX_INLINE_VALUES = 1_000


def filter_allowlist(df: DataFrame, column: str, values: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose column is in the list. Short lists reach the Parquet scan as an IN filter;
    a long list (or a table of values) becomes a left semi join against a checked-size broadcast."""
    if isinstance(values, DataFrame):
        allowed = values.select(F.col(values.columns[0]).alias(column)).distinct()
        return df.join(broadcast_if_small(allowed), column, "left_semi")
    if len(values) <= MAX_INLINE_VALUES:
        return df.where(F.col(column).isin(*values))
    spark = df.sparkSession
    table = spark.createDataFrame([(v,) for v in values], f"`{column}` string")
    return df.join(F.broadcast(table), column, "left_semi")


def drop_summary_rows(df: DataFrame, country: str = "country", year: str = "year",
                      label: str = "Average") -> DataFrame:
    """Drop rows with no country or whose year is a summary label such as ``Average``."""
    return df.where(F.col(country).isNotNull() & ~F.col(year).eqNullSafe(F.lit(label)))
