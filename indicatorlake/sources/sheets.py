"""Tables out of decoded spreadsheet cells.

A workbook arrives as a cell table ``(workbook, sheet, sheet_index, row_num,
col_num, cell_text, cell_type)`` holding non-blank cells only, plus a table of
merged ranges. These helpers turn cells into rows and headers with ordinary
joins and aggregations, so many workbooks are read by one distributed job.

Rows are assembled by grouping a row's cells into a ``map<int, string>`` of
column to text: one shuffle keyed by (workbook, sheet, row), after which a
column is a map lookup. A build assembles them once (:func:`sheet_rows`) and
stores them; every adapter takes such rows in place of cells. Header rows are
rows like others, turned into a lookup in both directions (column to text and
text to column). There is one per sheet, so they are broadcast after a size
check: rows never shuffle by sheet, and one huge sheet never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicatorlake.operators.joins import broadcast_if_small

SHEET_KEY = ("workbook", "sheet", "sheet_index")


def sheet_rows(cells: DataFrame) -> DataFrame:
    """One row per sheet row holding a cell: ``workbook, sheet, sheet_index, row_num, cells``.

    ``cells`` maps column number to text. Exact repeated cells are collapsed;
    the cell table promises at most one text per position. Rows that are
    assembled already are returned as they are.
    """
    if "cells" in cells.columns:
        return cells
    entry = F.struct(F.col("col_num").alias("key"), F.col("cell_text").alias("value"))
    return cells.groupBy(*SHEET_KEY, "row_num").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(entry))).alias("cells")
    )


def header_maps(header_rows: DataFrame, keys: tuple[str, ...] = SHEET_KEY) -> DataFrame:
    """Per sheet, ``by_col`` (column -> header text) and ``by_name`` (text -> first column)."""
    names = F.array_distinct(F.map_values("cells"))
    first = F.transform(names, lambda n: F.array_min(F.map_keys(F.map_filter("cells", lambda _, text: text == n))))
    return header_rows.select(*keys, F.col("cells").alias("by_col"), F.map_from_arrays(names, first).alias("by_name"))


def field(name: str, cells: str = "cells", by_name: str = "by_name") -> Column:
    """Text of the row's cell under header ``name``; null if the header or cell is absent."""
    return F.try_element_at(F.col(cells), F.try_element_at(F.col(by_name), F.lit(name)))


def cell(col_num: int | Column, cells: str = "cells") -> Column:
    """Text of the row's cell in a 1-based column; null when blank."""
    c = F.lit(col_num) if isinstance(col_num, int) else col_num
    return F.try_element_at(F.col(cells), c)


def sheet_table(cells: DataFrame, header_row: int, keys: tuple[str, ...] = SHEET_KEY) -> DataFrame:
    """Rows below a fixed header row, each with its cell map and its sheet's header maps.

    Output: ``workbook, sheet, sheet_index, row_num, cells, by_col, by_name``.
    """
    rows = sheet_rows(cells)
    headers = broadcast_if_small(header_maps(rows.where(F.col("row_num") == header_row), keys))
    return rows.where(F.col("row_num") > header_row).join(headers, list(keys), "left")


def manifest_sheet_table(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Like :func:`sheet_table` but each sheet's header row comes from a manifest.

    ``manifest`` holds ``workbook, sheet, header_row`` and any other columns,
    which are carried onto every row. Output adds ``row_num, cells, by_col,
    by_name``.
    """
    rows = sheet_rows(cells).join(manifest, ["workbook", "sheet"])
    # One header row per manifest sheet: the manifest's proven count bounds it.
    headers = broadcast_if_small(header_maps(rows.where(F.col("row_num") == F.col("header_row"))), bound=manifest)
    return rows.where(F.col("row_num") > F.col("header_row")).join(headers, list(SHEET_KEY), "left")


def missing_sheets(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest rows (workbook, sheet) with no cell in the cell table."""
    present = cells.select("workbook", "sheet").distinct()
    return manifest.select("workbook", "sheet").join(present, ["workbook", "sheet"], "left_anti")


def require_sheets(cells: DataFrame, manifest: DataFrame, what: str) -> None:
    """Fail, naming every workbook and sheet, if a manifest sheet has no cells."""
    absent = missing_sheets(cells, manifest).collect()
    if absent:
        names = "; ".join(f"{r['workbook']!r} / {r['sheet']!r}" for r in absent)
        raise ValueError(f"{what}: manifest sheet(s) missing from the workbooks: {names}")
