"""Header normalisation report for workbook sources read by header name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.functions.text import snake_case_column


def source_headers(cells: DataFrame) -> DataFrame:
    """Row-1 header texts of the assessment sheets (index 0 and 1) and the tax-effort Data sheet."""
    wb = F.col("workbook")
    families = [
        (presets.ASSESSMENT_PREFIX, wb.startswith(presets.ASSESSMENT_PREFIX) & F.col("sheet_index").isin(0, 1)),
        (presets.TAX_EFFORT_PREFIX, wb.startswith(presets.TAX_EFFORT_PREFIX) & (F.col("sheet") == "Data")),
    ]
    frames = [
        cells.where(cond & (F.col("row_num") == 1)).select(F.lit(name).alias("family"), F.col("cell_text").alias("header"))
        for name, cond in families
    ]
    return reduce(DataFrame.unionAll, frames).distinct()


def snake_case_headers(cells: DataFrame) -> DataFrame:
    """Each distinct header with its snake-case form, flagged when another header of its family collides."""
    heads = source_headers(cells).withColumn("snake", snake_case_column("header"))
    clashes = heads.groupBy("family", "snake").agg(F.count(F.lit(1)).alias("__n"))
    return heads.join(clashes, ["family", "snake"]).select(
        "family", "header", "snake", (F.col("__n") > 1).alias("collides")
    )

