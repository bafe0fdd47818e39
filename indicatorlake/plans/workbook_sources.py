"""Trade-gap and tax-effort workbooks: country-by-year and country-by-measure sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets, schema
from indicatorlake.functions.text import code_from_brackets, fill_default_country, null_reader_tokens
from indicatorlake.operators.filters import drop_summary_rows
from indicatorlake.operators.joins import broadcast_if_small, resolve_country
from indicatorlake.plans.clean import clean_observations
from indicatorlake.sources.sheets import cell, field, manifest_sheet_table, require_sheets, sheet_rows, sheet_table


def trade_gap_manifest(bounds: DataFrame, prefix: str = presets.TRADE_GAP_PREFIX) -> DataFrame:
    return bounds.where(F.col("workbook").startswith(prefix)).select(
        "workbook", "sheet", "header_row", "indicator_code", "indicator_label"
    )


def ingest_trade_gaps(cells: DataFrame, bounds: DataFrame, aliases: DataFrame,
                      default_country: str | None = None, check: bool = True,
                      prefix: str = presets.TRADE_GAP_PREFIX, raw: bool = False) -> DataFrame:
    """Trade-gap sheets (countries by year) to clean long rows, one indicator per sheet.

    Column 1 holds a row number and column 2 the country name; every later
    column is a year, except the ``Average`` column; a blank header gives a null year. Rows whose
    name does not resolve are dropped, unless ``default_country`` is given,
    in which case they take that code. Blank cells and null tokens drop out
    in cleaning.
    """
    manifest = broadcast_if_small(trade_gap_manifest(bounds, prefix), bound=bounds)
    cells = sheet_rows(cells.where(F.col("workbook").startswith(prefix)))
    if check:
        require_sheets(cells, manifest, "trade-gap ingestion")
    rows = manifest_sheet_table(cells, manifest)
    named = rows.withColumn("country_name", cell(2))
    resolved = resolve_country(named, "country_name", aliases, out_col="country", names=cells.select(cell(2)))
    if default_country is not None:
        resolved = resolved.withColumn("country", fill_default_country("country", default_country))
    entries = resolved.select(
        "workbook", "sheet", "indicator_code", "indicator_label", "by_col", "country",
        F.explode(F.map_filter("cells", lambda k, v: k > 2)).alias("col_num", "text"),
    )
    long = entries.select(
        "workbook", "sheet", "indicator_code", "indicator_label", "country",
        F.try_element_at(F.col("by_col"), F.col("col_num")).alias("year"),
        null_reader_tokens("text").alias("value"),
    )
    out = drop_summary_rows(long).select(
        "country", "year", "value", "indicator_code", "indicator_label",
        F.lit(presets.TRADE_GAP_SOURCE).alias("source"),
        F.col("workbook").alias("database"),
        F.col("sheet").alias("collection"),
    )
    return out if raw else clean_observations(out)


def ingest_tax_effort(cells: DataFrame, aliases: DataFrame, default_country: str | None = None,
                      prefix: str = presets.TAX_EFFORT_PREFIX, sheet: str = "Data",
                      measures: tuple[int, int] = presets.TAX_EFFORT_MEASURE_COLUMNS,
                      raw: bool = False) -> DataFrame:
    """Tax-effort sheets: twenty measure columns, code inside the header, to clean long rows.

    The code is ``USAID.CTD.`` plus the first non-empty bracket of the header;
    the label is the whole header. Unresolved country names stay null unless
    ``default_country`` is given.
    """
    first, last = measures
    book = sheet_rows(cells.where(F.col("workbook").startswith(prefix) & (F.col("sheet") == sheet)))
    rows = sheet_table(book, header_row=1).withColumn("country_name", field("country_name"))
    resolved = resolve_country(rows, "country_name", aliases, out_col="country", names=rows.select("country_name"))
    if default_country is not None:
        resolved = resolved.withColumn("country", fill_default_country("country", default_country))
    entries = resolved.select(
        "country", "by_col",
        field("year").alias("year"),
        F.explode(F.map_filter("cells", lambda k, v: k.between(first, last))).alias("col_num", "text"),
    )
    long = entries.select(
        "country", "year",
        null_reader_tokens("text").alias("value"),
        F.try_element_at(F.col("by_col"), F.col("col_num")).alias("indicator_label"),
    )
    out = long.select(
        "country", "year", "value",
        code_from_brackets("indicator_label", presets.TAX_EFFORT_CODE_PREFIX).alias("indicator_code"),
        "indicator_label",
        F.lit(presets.TAX_EFFORT_SOURCE).alias("source"),
        F.lit(presets.TAX_EFFORT_DATABASE).alias("database"),
        F.lit(presets.TAX_EFFORT_DATABASE).alias("collection"),
    )
    return out if raw else clean_observations(out)
