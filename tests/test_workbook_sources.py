"""Trade-gap and tax-effort sheets against a cell-by-cell pandas reading."""

from __future__ import annotations

import re

import pytest

from indicatorlake.functions.country import fold_name
from indicatorlake.plans import workbook_sources
from indicatorlake.sources.tables import Tables
from tests.conftest import rows_of, same_rows

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
MISSING = {"D", "N/A", "..", "N/D", "-", "", "o", "n"}
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def resolver(t: Tables):
    aliases = t.country_aliases.toPandas()
    codes: dict = {}
    for a, i in zip(aliases["alias"], aliases["iso3"]):
        codes.setdefault(fold_name(a), set()).add(i)

    def resolve(name):
        if name is None:
            return None
        found = codes.get(fold_name(name), set())
        return next(iter(found)) if len(found) == 1 else None
    return resolve


def clean(value):
    t = value.strip().replace(",", "")
    if t in MISSING:
        num = None
    elif t == "Yes":
        num = 1.0
    elif t == "No":
        num = 0.0
    else:
        assert DECIMAL.fullmatch(t), t
        num = float(t)
    return num, (None if DECIMAL.fullmatch(t) else t)


def brute_trade_gaps(t: Tables, default=None):
    resolve = resolver(t)
    cells = t.sheet_cells.toPandas()
    out = []
    for b in t.sheet_bounds.toPandas().itertuples():
        if not b.workbook.startswith("trade gap estimates"):
            continue
        sc = cells[(cells.workbook == b.workbook) & (cells.sheet == b.sheet)]
        grid = {(r, c): x for r, c, x in zip(sc.row_num, sc.col_num, sc.cell_text)}
        header = {c: x for (r, c), x in grid.items() if r == b.header_row and c > 2}
        for (r, c), x in grid.items():
            if r <= b.header_row or c <= 2 or c not in header or header[c] == "Average" or x in NA:
                continue
            country = resolve(grid.get((r, 2))) or default
            if country is None:
                continue
            value, meta = clean(x)
            out.append((country, int(float(header[c])), value, meta, b.indicator_code, b.indicator_label, "GFI",
                        b.workbook, b.sheet))
    return out


def brute_tax_effort(t: Tables, default=None):
    resolve = resolver(t)
    cells = t.sheet_cells.toPandas()
    sc = cells[cells.workbook.str.startswith("tax effort and buoyancy") & (cells.sheet == "Data")]
    out = []
    for book, part in sc.groupby("workbook"):
        grid = {(r, c): x for r, c, x in zip(part.row_num, part.col_num, part.cell_text)}
        header = {c: x for (r, c), x in grid.items() if r == 1}
        by_name = {}
        for c in sorted(header):
            by_name.setdefault(header[c], c)
        for (r, c), x in grid.items():
            if r <= 1 or not 4 <= c <= 23 or x in NA:
                continue
            label = header.get(c)
            m = re.search(r"\[([^\]]+)\]", label or "")
            year = grid.get((r, by_name["year"]))
            value, meta = clean(x)
            out.append((resolve(grid.get((r, by_name["country_name"]))) or default,
                        None if year is None else int(float(year)), value, meta,
                        "USAID.CTD." + m.group(1) if m else None, label, "USAID",
                        "Collecting Taxes Database (CTD)", "Collecting Taxes Database (CTD)"))
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("default", [None, "VNM"])
def test_trade_gaps(spark, request, folder_fixture, default):
    t = Tables(spark, request.getfixturevalue(folder_fixture))
    got = rows_of(workbook_sources.ingest_trade_gaps(t.sheet_cells, t.sheet_bounds, t.country_aliases,
                                                     default_country=default))
    want = brute_trade_gaps(t, default)
    assert len(got) == len(want)
    assert same_rows(got, want)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("default", [None, "VNM"])
def test_tax_effort(spark, request, folder_fixture, default):
    t = Tables(spark, request.getfixturevalue(folder_fixture))
    got = rows_of(workbook_sources.ingest_tax_effort(t.sheet_cells, t.country_aliases, default_country=default))
    want = brute_tax_effort(t, default)
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_trade_gap_cells_under_a_blank_header_stay(spark):
    from indicatorlake.plans.workbook_sources import ingest_trade_gaps

    # A sheet made up for this test: column 4 has no header.
    book, sheet = "trade gap estimates 1", "Table A"
    texts = [(5, 3, "2009"), (5, 5, "Average"), (6, 1, "1"), (6, 2, "Kenya"), (6, 3, "7"), (6, 4, "8"), (6, 5, "9")]
    cells = spark.createDataFrame([(book, sheet, 0, r, c, t, "s") for r, c, t in texts],
                                  "workbook string, sheet string, sheet_index int, row_num int, col_num int, "
                                  "cell_text string, cell_type string")
    bounds = spark.createDataFrame([(book, sheet, 5, 6, "G", "gap")],
                                   "workbook string, sheet string, header_row int, end_row int, indicator_code string, "
                                   "indicator_label string")
    aliases = spark.createDataFrame([("Kenya", "KEN")], "alias string, iso3 string")
    made = ingest_trade_gaps(cells, bounds, aliases).select("country", "year", "value").collect()
    assert sorted(map(tuple, made), key=str) == [("KEN", 2009, 7.0), ("KEN", None, 8.0)]


def test_stream_batch_without_a_header_row_fails(spark):
    import pytest

    from indicatorlake.streaming.survey import require_header_rows

    bounds = spark.createDataFrame([("w1", "s", 3, None), ("w2", "s", 3, None)],
                                   "workbook string, sheet string, header_row int, indicator_code string")
    cells = spark.createDataFrame([("w1", "s", 3), ("w1", "s", 4), ("w2", "s", 4)], "workbook string, sheet string, row_num int")
    require_header_rows(cells.where("workbook = 'w1'"), bounds)
    with pytest.raises(ValueError, match="'w2' / 's'"):
        require_header_rows(cells, bounds)
