"""Survey workbooks whose header row carries merged indicator labels over year columns.

Layout per manifest sheet (header row ``h``, end row ``e``): a merged range
that starts on row ``h`` and spans two or more columns is an indicator block;
its label is the text of its first cell and each of its columns takes the
year written one row down. Country names sit in column 1 of rows ``h+2`` to
``e``. Everything is relational: header cells and merges give a small block
table, data rows become cell maps, and one join of rows with block columns
yields the long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake import presets, schema
from indicatorlake.functions.text import null_reader_tokens
from indicatorlake.operators.joins import broadcast_if_small, resolve_country, resolve_country_fallback
from indicatorlake.plans.clean import clean_observations
from indicatorlake.sources.sheets import cell, require_sheets, sheet_rows

SHEET = ["workbook", "sheet"]


def survey_manifest(bounds: DataFrame, prefix: str = presets.SURVEY_PREFIX) -> DataFrame:
    """Manifest rows of survey workbooks: ``workbook, sheet, header_row, end_row``."""
    return bounds.where(F.col("workbook").startswith(prefix)).select(
        "workbook", "sheet", "header_row", "end_row"
    )


def _header_cells(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cells of the label row and the year row of each manifest sheet."""
    return (
        sheet_rows(cells).join(manifest, SHEET)
        .where(F.col("row_num").between(F.col("header_row"), F.col("header_row") + 1))
        .select(*SHEET, "row_num", "header_row", F.explode("cells").alias("col_num", "cell_text"))
    )


def block_columns(cells: DataFrame, merges: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per column of every indicator block.

    Output: ``workbook, sheet, min_col, max_col, col_num, label, year``.
    Blocks are merged ranges starting on the header row and spanning at least
    two columns; single-column or unmerged labels are not blocks.
    """
    heads = _header_cells(cells, manifest)
    blocks = (
        merges.join(manifest, SHEET)
        .where((F.col("min_row") == F.col("header_row")) & (F.col("max_col") > F.col("min_col")))
        .select(*SHEET, "header_row", "min_col", "max_col")
        .distinct()
    )
    labels = heads.select(
        *SHEET, F.col("row_num").alias("header_row"), F.col("col_num").alias("min_col"),
        F.col("cell_text").alias("label"),
    )
    years = heads.select(
        *SHEET, (F.col("row_num") - 1).alias("header_row"), "col_num", F.col("cell_text").alias("year")
    )
    return (
        blocks.join(labels, [*SHEET, "header_row", "min_col"], "left")
        .withColumn("col_num", F.explode(F.sequence("min_col", "max_col")))
        .join(years, [*SHEET, "header_row", "col_num"], "left")
        .select(*SHEET, "min_col", "max_col", "col_num", "label", "year")
    )


def header_blocks(cells: DataFrame, merges: DataFrame, bounds: DataFrame) -> DataFrame:
    """The indicator blocks of every survey sheet with their labels and years in column order."""
    manifest = broadcast_if_small(survey_manifest(bounds), bound=bounds)
    # A manifest sheet with no cells has no header, so no blocks, whatever its merges say.
    present = cells.select(*SHEET).distinct()
    return blocks_with_years(block_columns(cells, merges, manifest)).join(present, SHEET, "left_semi")


def blocks_with_years(cols: DataFrame) -> DataFrame:
    """One row per block: ``workbook, sheet, min_col, max_col, label, years, width``."""
    return (
        cols.groupBy(*SHEET, "min_col", "max_col", "label")
        .agg(F.sort_array(F.collect_list(F.struct("col_num", "year"))).alias("__cols"))
        .select(
            *SHEET,
            F.col("min_col").cast("int").alias("min_col"),
            F.col("max_col").cast("int").alias("max_col"),
            "label",
            F.transform("__cols", lambda c: c["year"]).alias("years"),
            (F.col("max_col") - F.col("min_col") + 1).cast("int").alias("width"),
        )
    )


def unpivot_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per data row and block column: country, year text, value text, block label.

    ``blocks`` holds one row per block with its years in column order (see
    :func:`header_blocks`); each block's columns are generated after the join.
    """
    return (
        rows.join(blocks, SHEET)
        .select("workbook", "sheet", "country", "cells", "min_col", "label",
                F.posexplode("years").alias("offset", "year"))
        .select(
            "workbook",
            "sheet",
            "country",
            F.col("year"),
            null_reader_tokens(F.try_element_at(F.col("cells"), F.col("min_col") + F.col("offset"))).alias("value"),
            F.col("label"),
        )
    )


def data_rows(cells: DataFrame, manifest: DataFrame, blank_rows: bool = True) -> DataFrame:
    """Every data row of each sheet with its cell map, blank rows included unless told otherwise.

    Rows ``h+2`` up to the last row at or above ``e`` that holds a cell.
    Output: ``workbook, sheet, row_num, cells`` (``cells`` null for a blank row).
    """
    rows = (
        sheet_rows(cells).join(manifest, SHEET)
        .where(F.col("row_num").between(F.col("header_row") + 2, F.col("end_row")))
        .select(*SHEET, "row_num", "cells")
    )
    if not blank_rows:
        return rows
    last = rows.groupBy(*SHEET).agg(F.max("row_num").alias("last_row"))
    grid = (
        manifest.join(last, SHEET)
        .select(*SHEET, F.explode(F.sequence(F.col("header_row") + 2, F.col("last_row"))).alias("row_num"))
    )
    return grid.join(rows, [*SHEET, "row_num"], "left")


def ingest_survey_blocks(cells: DataFrame, merges: DataFrame, bounds: DataFrame, aliases: DataFrame,
                         prefix: str = presets.SURVEY_PREFIX, check: bool = True,
                         blank_rows: bool = True) -> DataFrame:
    """Long rows (all text) of every survey sheet: one per data row and block column.

    Country names in column 1 are resolved through the alias table, then
    through a short table of exact fallback names. Values that are blank or
    a reader null token are null; nothing is deduplicated. Where only values
    count, ``blank_rows=False`` leaves out the rows that have none.
    """
    manifest = broadcast_if_small(survey_manifest(bounds, prefix), bound=bounds)
    cells = sheet_rows(cells.where(F.col("workbook").startswith(prefix)))
    if check:
        require_sheets(cells, manifest, "survey ingestion")
    # One row per block, so at most one per merged range: broadcast on the merge table's
    # proven row count, and data rows are never shuffled by sheet.
    blocks = blocks_with_years(block_columns(cells, merges.where(F.col("workbook").startswith(prefix)), manifest))
    named = data_rows(cells, manifest, blank_rows).withColumn("country_name", cell(1))
    # Every column-1 text of the survey sheets: a cheap superset of the country names.
    resolved = resolve_country(named, "country_name", aliases, out_col="__code", names=cells.select(cell(1)))
    rows = resolved.withColumn("country", resolve_country_fallback("__code", "country_name"))
    long = unpivot_blocks(rows, broadcast_if_small(blocks, bound=merges))
    return schema.as_long(
        long.select(
            "country",
            "year",
            "value",
            F.col("label").alias("indicator_code"),
            F.col("label").alias("indicator_label"),
            F.lit(presets.SURVEY_SOURCE).alias("source"),
            F.col("workbook").alias("database"),
            F.col("sheet").alias("collection"),
        )
    )


def survey_observations(cells: DataFrame, merges: DataFrame, bounds: DataFrame, aliases: DataFrame,
                        check: bool = True) -> DataFrame:
    """Cleaned survey rows."""
    return clean_observations(ingest_survey_blocks(cells, merges, bounds, aliases, check=check, blank_rows=False))


def survey_sheet_report(cells: DataFrame, merges: DataFrame, bounds: DataFrame,
                        prefix: str = presets.SURVEY_PREFIX) -> DataFrame:
    """Per manifest sheet: presence, blocks, data rows, long rows, and skipped header cells."""
    manifest = broadcast_if_small(survey_manifest(bounds, prefix), bound=bounds)
    cells = cells.where(F.col("workbook").startswith(prefix))
    present = cells.select(*SHEET).distinct().withColumn("present", F.lit(True))
    cols = block_columns(cells, merges.where(F.col("workbook").startswith(prefix)), manifest)
    per_sheet = cols.groupBy(*SHEET).agg(
        F.count_distinct("min_col").alias("blocks"), F.count(F.lit(1)).alias("block_cols")
    )
    body = (
        cells.join(manifest, SHEET)
        .where(F.col("row_num").between(F.col("header_row") + 2, F.col("end_row")))
        .groupBy(*SHEET, "header_row")
        .agg(F.max("row_num").alias("last_row"))
        .select(*SHEET, (F.col("last_row") - F.col("header_row") - 1).alias("data_rows"))
    )
    header_cells = (
        cells.join(manifest, SHEET)
        .where((F.col("row_num") == F.col("header_row")) & (F.col("col_num") > 1))
        .select(*SHEET, "col_num")
    )
    skipped = (
        header_cells.join(cols.select(*SHEET, "col_num"), [*SHEET, "col_num"], "left_anti")
        .groupBy(*SHEET)
        .agg(F.count(F.lit(1)).alias("skipped_headers"))
    )
    out = (
        manifest.select(*SHEET)
        .join(present, SHEET, "left")
        .join(per_sheet, SHEET, "left")
        .join(body, SHEET, "left")
        .join(skipped, SHEET, "left")
    )
    is_present = F.coalesce(F.col("present"), F.lit(False))

    def zero_if_absent(c: str):
        return F.when(is_present, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))

    return out.select(
        *SHEET,
        is_present.alias("present"),
        zero_if_absent("blocks").cast("int").alias("blocks"),
        zero_if_absent("data_rows").cast("int").alias("data_rows"),
        (zero_if_absent("data_rows") * zero_if_absent("block_cols")).cast("bigint").alias("long_rows"),
        zero_if_absent("skipped_headers").cast("int").alias("skipped_headers"),
    )


# Equivalent SQL (DuckDB, raw tables as views) for the survey block and sheet reports.
SURVEY_HEADER_BLOCKS_SQL = """
WITH man AS (
  SELECT workbook, sheet, header_row FROM sheet_bounds WHERE starts_with(workbook, 'revenue survey')
), present AS (
  SELECT DISTINCT workbook, sheet FROM sheet_cells
), blocks AS (
  SELECT DISTINCT g.workbook, g.sheet, m.header_row, g.min_col, g.max_col
  FROM sheet_merges g JOIN man m USING (workbook, sheet) JOIN present p USING (workbook, sheet)
  WHERE g.min_row = m.header_row AND g.max_col > g.min_col
), cols AS (
  SELECT b.*, unnest(generate_series(b.min_col, b.max_col)) AS col FROM blocks b
), yrs AS (
  SELECT c.workbook, c.sheet, c.header_row, c.min_col, c.max_col, c.col, y.cell_text AS year
  FROM cols c LEFT JOIN sheet_cells y
    ON y.workbook = c.workbook AND y.sheet = c.sheet AND y.row_num = c.header_row + 1 AND y.col_num = c.col
)
SELECT y.workbook, y.sheet, y.min_col, y.max_col, l.cell_text AS label, list(y.year ORDER BY y.col) AS years,
       y.max_col - y.min_col + 1 AS width
FROM yrs y LEFT JOIN sheet_cells l
  ON l.workbook = y.workbook AND l.sheet = y.sheet AND l.row_num = y.header_row AND l.col_num = y.min_col
GROUP BY y.workbook, y.sheet, y.min_col, y.max_col, l.cell_text
"""

SURVEY_SHEET_REPORT_SQL = """
WITH man AS (
  SELECT workbook, sheet, header_row, end_row FROM sheet_bounds WHERE starts_with(workbook, 'revenue survey')
), present AS (
  SELECT DISTINCT workbook, sheet FROM sheet_cells
), blocks AS (
  SELECT DISTINCT g.workbook, g.sheet, g.min_col, g.max_col
  FROM sheet_merges g JOIN man m USING (workbook, sheet)
  WHERE g.min_row = m.header_row AND g.max_col > g.min_col
), bstats AS (
  SELECT workbook, sheet, count(*) AS blocks, sum(max_col - min_col + 1) AS block_cols FROM blocks GROUP BY ALL
), body AS (
  SELECT c.workbook, c.sheet, max(c.row_num) - max(m.header_row) - 1 AS data_rows
  FROM sheet_cells c JOIN man m USING (workbook, sheet)
  WHERE c.row_num BETWEEN m.header_row + 2 AND m.end_row GROUP BY ALL
), skipped AS (
  SELECT c.workbook, c.sheet, count(*) AS skipped
  FROM sheet_cells c JOIN man m USING (workbook, sheet)
  WHERE c.row_num = m.header_row AND c.col_num > 1 AND NOT EXISTS (
    SELECT 1 FROM blocks b WHERE b.workbook = c.workbook AND b.sheet = c.sheet
      AND c.col_num BETWEEN b.min_col AND b.max_col)
  GROUP BY ALL
)
SELECT m.workbook, m.sheet, p.workbook IS NOT NULL AS present,
       CASE WHEN p.workbook IS NULL THEN 0 ELSE coalesce(bs.blocks, 0) END AS blocks,
       CASE WHEN p.workbook IS NULL THEN 0 ELSE coalesce(bd.data_rows, 0) END AS data_rows,
       CASE WHEN p.workbook IS NULL THEN 0 ELSE coalesce(bd.data_rows, 0) * coalesce(bs.block_cols, 0) END AS long_rows,
       CASE WHEN p.workbook IS NULL THEN 0 ELSE coalesce(sk.skipped, 0) END AS skipped_headers
FROM man m
LEFT JOIN present p USING (workbook, sheet)
LEFT JOIN bstats bs USING (workbook, sheet)
LEFT JOIN body bd USING (workbook, sheet)
LEFT JOIN skipped sk USING (workbook, sheet)
"""
