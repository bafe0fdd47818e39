"""Unpivot and pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name_col: str,
                    value_col: str) -> DataFrame:
    """Turn ``columns`` into ``(name_col, value_col)`` rows, keeping nulls.

    Mixed value types are cast to text first, since the rows share one
    value column. The rows are generated by ``inline`` over an array of
    (name, value) structs: the same result as ``DataFrame.unpivot``, but
    planned as a Generate, which keeps later expressions out of a Spark
    4.1 code-generation fault after Expand.
    """
    types = {df.schema[c].dataType.simpleString() for c in columns}
    cast = "string" if len(types) > 1 else None
    pairs = [
        F.struct(F.lit(c).alias(name_col), (F.col(f"`{c}`").cast(cast) if cast else F.col(f"`{c}`")).alias(value_col))
        for c in columns
    ]
    return df.select(*ids, F.inline(F.array(*pairs)))


def unique_names(values: list[str]) -> list[str]:
    """Column names for pivot values, made unique ignoring case (Spark resolves names that way)."""
    seen: dict[str, int] = {}
    out = []
    for v in values:
        key = v.lower()
        n = seen.get(key, 0) + 1
        seen[key] = n
        out.append(v if n == 1 else f"{v} ({n})")
    return out


def pivot_mean(df: DataFrame, index: list[str], pivot_col: str, value_col: str = "value",
               values: list[str] | None = None) -> DataFrame:
    """Wide panel: one row per ``index``, one column per ``pivot_col`` value, cells averaged.

    Rows with a null index, pivot key or value are dropped first, so null
    never forms a row or column and all-null columns do not appear. The
    distinct pivot values are collected (they are the output's schema: one
    row per indicator, bounded by the number of indicators) and passed
    sorted, which spares Spark its own discovery job. The mean per cell is
    computed by a shuffle on the full key before the pivot.
    """
    base = df.where(F.col(pivot_col).isNotNull() & F.col(value_col).isNotNull())
    for c in index:
        base = base.where(F.col(c).isNotNull())
    cells = base.groupBy(*index, pivot_col).agg(F.avg(value_col).alias("__mean"))
    if values is None:
        # Read from the filtered input's one pivot column, not from the per-cell means, so
        # the mean aggregation runs once (for the pivot itself).
        values = sorted(r[0] for r in base.select(pivot_col).distinct().collect())
    names = unique_names(values)
    wide = cells.groupBy(*index).pivot(pivot_col, values).agg(F.first("__mean"))
    return wide.toDF(*index, *names)
