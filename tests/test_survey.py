"""Merged-header survey sheets: a hand-made sheet and a brute-force check on real tables."""

from __future__ import annotations

import pandas as pd

from indicatorlake.plans import survey
from indicatorlake.plans.clean import clean_observations
from indicatorlake.sources.tables import Tables
from tests.conftest import rows_of, same_rows

CELLS = "workbook string, sheet string, sheet_index int, row_num int, col_num int, cell_text string, cell_type string"
MERGES = "workbook string, sheet string, sheet_index int, min_row int, max_row int, min_col int, max_col int"
BOUNDS = "workbook string, sheet string, header_row int, end_row int, indicator_code string, indicator_label string"
ALIASES = "alias string, iso3 string"


def small_sheet(spark):
    # Made-up survey sheet: two merged blocks, a note column and a footnote row.
    wb, sh = "revenue survey test.xlsx", "Sheet A "
    grid = {
        (1, 1): "Title", (6, 1): "Country", (6, 2): "Staff", (6, 4): "Online filing", (6, 6): "Note",
        (7, 2): "2018", (7, 3): "2019", (7, 4): "2018", (7, 5): "2019", (7, 6): "2019",
        (8, 1): "Kenya", (8, 2): "1,200", (8, 3): "D", (8, 4): "Yes", (8, 5): "No", (8, 6): "5",
        (9, 1): "Cook Islands", (9, 2): "30", (9, 4): "No", (9, 5): "Yes", (9, 6): "6",
        (10, 1): "Footnote",
    }
    cells = spark.createDataFrame([(wb, sh, 0, r, c, t, "s") for (r, c), t in grid.items()], CELLS)
    merges = spark.createDataFrame(
        [(wb, sh, 0, 1, 1, 1, 6), (wb, sh, 0, 6, 7, 1, 1), (wb, sh, 0, 6, 6, 2, 3), (wb, sh, 0, 6, 6, 4, 5)], MERGES
    )
    bounds = spark.createDataFrame([(wb, sh, 6, 9, None, None)], BOUNDS)
    aliases = spark.createDataFrame([("Kenya", "KEN")], ALIASES)
    return cells, merges, bounds, aliases


def test_small_sheet_blocks_and_rows(spark):
    cells, merges, bounds, aliases = small_sheet(spark)
    blocks = survey.header_blocks(cells, merges, bounds).orderBy("min_col").collect()
    assert [(b["label"], b["years"], b["width"]) for b in blocks] == [
        ("Staff", ["2018", "2019"], 2), ("Online filing", ["2018", "2019"], 2)
    ]
    long = survey.ingest_survey_blocks(cells, merges, bounds, aliases)
    rows = long.collect()
    assert len(rows) == 8
    assert {r["country"] for r in rows} == {"KEN", "COK"}
    assert {r["collection"] for r in rows} == {"Sheet A "}
    clean = clean_observations(long).collect()
    assert len(clean) == 7
    assert sum(r["value"] is not None for r in clean) == 6
    assert sum(r["value_meta"] is not None for r in clean) == 5


def test_missing_manifest_sheet_fails(spark):
    cells, merges, bounds, aliases = small_sheet(spark)
    extra = bounds.unionByName(spark.createDataFrame([("revenue survey test.xlsx", "Gone", 6, 9, None, None)], BOUNDS))
    try:
        survey.ingest_survey_blocks(cells, merges, extra, aliases).collect()
    except ValueError as exc:
        assert "Gone" in str(exc)
    else:
        raise AssertionError("a missing manifest sheet must fail")


def test_sheet_report_counts(spark):
    cells, merges, bounds, _ = small_sheet(spark)
    r = survey.survey_sheet_report(cells, merges, bounds).first()
    assert (r["present"], r["blocks"], r["data_rows"], r["long_rows"], r["skipped_headers"]) == (True, 2, 2, 8, 1)


def brute_force_blocks(t: Tables, fold) -> list[tuple]:
    """Plain pandas reading of every survey sheet, cell by cell."""
    cells = t.sheet_cells.toPandas()
    merges = t.sheet_merges.toPandas()
    bounds = t.sheet_bounds.toPandas()
    aliases = t.country_aliases.toPandas()
    codes: dict[str, set] = {}
    for a, i in zip(aliases["alias"], aliases["iso3"]):
        codes.setdefault(fold(a), set()).add(i)
    fallback = {"Cook Islands": "COK", "Montserrat": "MSR", "Republika Srpska": "BIH",
                "São Tomé and Príncipe": "STP", "Taiwan": "TWN", "Vietnam": "VNM"}
    na = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
          "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    out = []
    for b in bounds.itertuples():
        if not b.workbook.startswith("revenue survey"):
            continue
        sc = cells[(cells.workbook == b.workbook) & (cells.sheet == b.sheet)]
        grid = {(r, c): x for r, c, x in zip(sc.row_num, sc.col_num, sc.cell_text)}
        sm = merges[(merges.workbook == b.workbook) & (merges.sheet == b.sheet)]
        blocks = [m for m in sm.itertuples() if m.min_row == b.header_row and m.max_col > m.min_col]
        data = [r for r in range(b.header_row + 2, b.end_row + 1) if any(rr == r for rr, _ in grid)]
        last = max(data) if data else b.header_row + 1
        for r in range(b.header_row + 2, last + 1):
            name = grid.get((r, 1))
            code = None
            if name is not None:
                found = codes.get(fold(name), set())
                code = next(iter(found)) if len(found) == 1 else None
                code = code or fallback.get(name)
            for m in blocks:
                label = grid.get((b.header_row, m.min_col))
                for c in range(m.min_col, m.max_col + 1):
                    v = grid.get((r, c))
                    out.append((code, grid.get((b.header_row + 1, c)), None if v in na else v, label, label,
                                "ISORA", b.workbook, b.sheet))
    return out


def test_survey_blocks_match_brute_force(spark, sf001):
    from indicatorlake.functions.country import fold_name

    t = Tables(spark, sf001)
    got = rows_of(survey.ingest_survey_blocks(t.sheet_cells, t.sheet_merges, t.sheet_bounds, t.country_aliases))
    want = brute_force_blocks(t, fold_name)
    assert len(got) == len(want)
    assert same_rows(got, want)
    assert isinstance(pd.__version__, str)


def test_sheet_without_cells_has_no_blocks(spark):
    cells, merges, bounds, _ = small_sheet(spark)
    # Made-up manifest sheet that has merged ranges but no cells.
    ghost_merges = merges.unionByName(spark.createDataFrame([("revenue survey test.xlsx", "Ghost", 1, 6, 6, 2, 3)],
                                                            MERGES))
    ghost_bounds = bounds.unionByName(spark.createDataFrame([("revenue survey test.xlsx", "Ghost", 6, 9, None, None)],
                                                            BOUNDS))
    blocks = survey.header_blocks(cells, ghost_merges, ghost_bounds).collect()
    assert {b["sheet"] for b in blocks} == {"Sheet A "}
    report = {r["sheet"]: r for r in survey.survey_sheet_report(cells, ghost_merges, ghost_bounds).collect()}
    ghost = report["Ghost"]
    assert (ghost["present"], ghost["blocks"], ghost["data_rows"], ghost["long_rows"]) == (False, 0, 0, 0)


def brute_sheet_report(t: Tables) -> list[tuple]:
    cells = t.sheet_cells.toPandas()
    merges = t.sheet_merges.toPandas()
    out = []
    for b in t.sheet_bounds.toPandas().itertuples():
        if not b.workbook.startswith("revenue survey"):
            continue
        sc = cells[(cells.workbook == b.workbook) & (cells.sheet == b.sheet)]
        if sc.empty:
            out.append((b.workbook, b.sheet, False, 0, 0, 0, 0))
            continue
        sm = merges[(merges.workbook == b.workbook) & (merges.sheet == b.sheet)]
        blocks = [m for m in sm.itertuples() if m.min_row == b.header_row and m.max_col > m.min_col]
        in_block = {c for m in blocks for c in range(m.min_col, m.max_col + 1)}
        rows = [r for r in sc.row_num if b.header_row + 2 <= r <= b.end_row]
        data_rows = (max(rows) - b.header_row - 1) if rows else 0
        heads = [c for r, c in zip(sc.row_num, sc.col_num) if r == b.header_row and c > 1]
        skipped = sum(c not in in_block for c in heads)
        out.append((b.workbook, b.sheet, True, len(blocks), data_rows, data_rows * len(in_block), skipped))
    return out


def test_sheet_report_matches_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    got = rows_of(survey.survey_sheet_report(t.sheet_cells, t.sheet_merges, t.sheet_bounds))
    assert same_rows(got, brute_sheet_report(t))


def test_header_blocks_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    cells = t.sheet_cells.toPandas()
    merges = t.sheet_merges.toPandas()
    want = []
    for b in t.sheet_bounds.toPandas().itertuples():
        if not b.workbook.startswith("revenue survey"):
            continue
        sc = cells[(cells.workbook == b.workbook) & (cells.sheet == b.sheet)]
        if sc.empty:
            continue
        grid = {(r, c): x for r, c, x in zip(sc.row_num, sc.col_num, sc.cell_text)}
        for m in merges[(merges.workbook == b.workbook) & (merges.sheet == b.sheet)].itertuples():
            if m.min_row == b.header_row and m.max_col > m.min_col:
                years = [grid.get((b.header_row + 1, c)) for c in range(m.min_col, m.max_col + 1)]
                want.append((b.workbook, b.sheet, m.min_col, m.max_col, grid.get((b.header_row, m.min_col)), years,
                             m.max_col - m.min_col + 1))
    got = rows_of(survey.header_blocks(t.sheet_cells, t.sheet_merges, t.sheet_bounds))
    assert len(got) == len(want)
    assert same_rows(got, want)
