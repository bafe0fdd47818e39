"""Yearly series and nearest prices against plain Python over the same rows."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from indicatorlake import jobs
from indicatorlake.functions.country import fold_country_name
from indicatorlake.operators.joins import alias_index
from indicatorlake.plans import seizures, series
from indicatorlake.sources.tables import Tables
from tests.conftest import rows_of, same_rows


@pytest.fixture(scope="module")
def table(spark, sf001):
    return jobs.build_indicator_table(spark, sf001)


@pytest.fixture(scope="module")
def yearly(table):
    """Values by (country, code, label), then year."""
    values = defaultdict(lambda: defaultdict(list))
    for r in table.select("country", "indicator_code", "indicator_label", "year", "value", "source").collect():
        if None not in (r[0], r[1], r[3], r[4]):
            values[r[0], r[1], None if r[5] == "TJN" else r[2]][r[3]].append((r[4], r[5]))
    return {k: {y: sum(v for v, _ in vs) / (1 if vs[0][1] == "UNODC" else len(vs)) for y, vs in sorted(of.items())} for k, of in values.items()}


def test_gaps(table, yearly):
    want = []
    for key, of in yearly.items():
        years = list(of)
        want += [(*key, y, v, False) for y, v in of.items()]
        for a, b in zip(years, years[1:]):
            if b - a <= 6:
                want += [(*key, y, of[a] + (of[b] - of[a]) * (y - a) / (b - a), True) for y in range(a + 1, b)]
    assert any(r[-1] for r in want) and same_rows(rows_of(series.fill_gaps(table)), want)


def test_spikes(table, yearly):
    want = []
    for key, of in yearly.items():
        for (_, a), (year, v), (_, b) in zip(list(of.items()), list(of.items())[1:], list(of.items())[2:]):
            if min(a, v, b) > 0 and (v >= 5 * max(a, b) * (1 - 1e-9) or 5 * v <= min(a, b) * (1 + 1e-9)):
                want.append((*key, year, v, a, b, v / max(a, b) if v > a else v / min(a, b)))
    assert want and same_rows(rows_of(series.value_spikes(table)), want)


def test_scorecard(spark, sf001, table, yearly):
    groups = {r["iso3"]: r for r in Tables(spark, sf001).country_groups.collect()}
    latest = {k: list(of.items())[-1] for k, of in yearly.items() if k[0] in groups}
    peers = defaultdict(list)
    placed = [(k, kind, groups[k[0]][column]) for k in latest for kind, column in (("region", "region_name"), ("income_group", "income_group"))]
    placed = [p for p in placed if p[1] == "region" or p[2] is not None]
    for (c, code, label), kind, name in placed:
        peers[code, label, kind, name].append(latest[c, code, label][1])
    want = []
    for key, kind, name in placed:
        year, v = latest[key]
        others = peers[key[1], key[2], kind, name]
        above = sum(o > v and o - v > 1e-9 * max(abs(o), abs(v)) for o in others)
        want.append((*key, kind, name, year, v, above + 1, len(others), statistics.median(others)))
    assert same_rows(rows_of(series.country_scorecard(table)), want)


def test_tax_effort(table):
    rows = series.tax_effort_estimates(table).collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r["year"]].append(r)
    assert rows
    for of in by_year.values():
        y = np.array([r["tax_pct_gdp"] for r in of])
        x = np.array([[1, np.log(r["gdp_usd"]) - 25, r["corruption_control"]] for r in of])
        fitted = x @ np.linalg.pinv(x, rcond=1e-10) @ y
        assert np.allclose([r["expected_tax_pct"] for r in of], fitted, rtol=1e-6)


def test_tax_effort_of_years_with_few_or_equal_rows(spark):
    codes = (series.TAX_CODE, series.GDP_CODE, series.CORRUPTION_CODE)
    data = {("A", 1): (10, 1e9, 0.5), ("A", 2): (10, 1e9, 0.5), ("B", 2): (20, 1e9, 0.5), ("A", 3): (10, 1e9, 0.5), ("B", 3): (-30, 2e9, 0.7), ("C", 3): (5, 0, 1)}
    rows = [(c, c, y, code, float(v)) for (c, y), vs in data.items() for code, v in zip(codes, vs)]
    got = series.tax_effort_estimates(spark.createDataFrame(rows, "country string, iso3 string, year bigint, indicator_code string, value double"))
    found = {(r["country"], r["year"]): (round(r["expected_tax_pct"], 9), r["effort"] and round(r["effort"], 9)) for r in got.collect()}
    assert found == {("A", 1): (10, 1), ("A", 2): (15, round(10 / 15, 9)), ("B", 2): (15, round(20 / 15, 9)), ("A", 3): (10, 1), ("B", 3): (-30, None)}


def test_shared_measures(table):
    values = defaultdict(list)
    for r in table.select("country", "year", "indicator_code", "indicator_label", "value").collect():
        if None not in (r[0], r[1], r[4]) and (not (r[2] or "").startswith("TXG.") or (r[3] or "").endswith(" - % of GDP - value")):
            values[r[0], r[1], r[2]].append(r[4])
    means = {k: sum(v) / len(v) for k, v in values.items()}
    places = {k[:2] for k in means}
    want = [
        (m, c, y, a, b, means[c, y, a], means[c, y, b], means[c, y, b] - means[c, y, a])
        for m, codes in series.SHARED_MEASURES.items() for i, a in enumerate(codes) for b in codes[i + 1 :] for c, y in places
        if (c, y, a) in means and (c, y, b) in means
    ]
    got = rows_of(series.shared_measures(table))
    assert want and same_rows([r[:-1] for r in got], [r[:-1] for r in want])
    assert all(abs(r[-1] - (r[6] - r[5])) <= 1e-9 * max(abs(r[5]), abs(r[6])) for r in got)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_nearest_prices(spark, request, where):
    folder = request.getfixturevalue(where)
    t = Tables(spark, folder)
    codes = {r["folded"]: r["iso3"] for r in alias_index(t.country_aliases).collect()}
    names = t.drug_prices.selectExpr("country_territory as n").union(t.drug_seizures.selectExpr("country as n")).distinct()
    code = {r[0]: codes.get(r[1]) for r in names.select("n", fold_country_name(names["n"])).collect()}
    prices = defaultdict(lambda: defaultdict(list))
    for p in t.drug_prices.collect():
        factor = {"Grams": 1000, "Kilograms": 1}.get(p["unit"])
        if factor and None not in (p["typical_usd"], p["year"], p["drug"]):
            for level, at in (("country", code[p["country_territory"]]), ("sub_region", p["sub_region"]), ("region", p["region"]), ("world", "")):
                prices[level, at, p["drug"]][p["year"]].append(p["typical_usd"] * factor)
    medians, out = {}, defaultdict(lambda: [0, 0.0, None])
    for s in {r["case_id"]: r for r in t.drug_seizures.collect()}.values():
        if s["kilograms"] is None or s["reference_year"] is None:
            continue
        levels = [("country", code[s["country"]]), ("sub_region", s["sub_region"]), ("region", s["region"]), ("world", "")]
        level, at = next(((l, a) for l, a in levels if a is not None and (l, a, s["drug_name"]) in prices), ("none", None))
        entry = out[code[s["country"]], s["reference_year"], level]
        entry[0] += 1
        entry[1] += s["kilograms"]
        if level != "none":
            key = (level, at, s["drug_name"], s["reference_year"])
            if key not in medians:
                of = prices[key[:3]]
                gap = min(abs(y - key[3]) for y in of)
                medians[key] = statistics.median([v for y, vs in of.items() if abs(y - key[3]) == gap for v in vs])
            entry[2] = (entry[2] or 0.0) + s["kilograms"] * medians[key]
    assert same_rows(rows_of(jobs.seizure_value_nearest_price(spark, folder)), [(*k, *v) for k, v in out.items()])


def test_nearest_years_and_empty_fields(spark):
    prices = spark.createDataFrame(
        [("Aland", "R", "S", "x", "Kilograms", 2000, 10.0), ("Aland", "R", "S", "x", "Kilograms", 2004, 20.0), ("Aland", "R", "S", "x", "Grams", 2004, 0.06),
         ("Aland", "R", "S", "x", "Kilograms", 2007, 70.0), (None, "R", None, "y", "Kilograms", 2000, 5.0), ("Aland", "R", "S", None, "Kilograms", 2000, 9.0),
         ("Aland", "R", "S", "z", "Tablets", 2000, 9.0), ("Aland", "R", "S", "z", "Kilograms", None, 9.0)],
        "country_territory string, region string, sub_region string, drug string, unit string, year bigint, typical_usd double")
    cases = spark.createDataFrame(
        [("1", "Aland", "R", "S", "x", 2002, 1.0), ("1", "Aland", "R", "S", "x", 2002, 1.0), ("2", "Aland", "R", "S", "x", 2001, 1.0),
         ("3", "Aland", "R", "S", "x", 2005, 1.0), ("4", "Aland", "R", "S", "x", 1990, 1.0), ("5", None, None, None, "x", 2030, 2.0),
         ("6", "Aland", "R", "S", "y", 1990, 1.0), ("7", "Aland", "R", "S", None, 1990, 1.0), ("8", "Aland", "R", "S", "z", 1990, 1.0),
         ("9", "Aland", "R", "S", "x", None, 1.0), ("10", "Aland", "R", "S", "x", 1990, None)],
        "case_id string, country string, region string, sub_region string, drug_name string, reference_year bigint, kilograms double")
    aliases = spark.createDataFrame([("Aland", "ALA")], "alias string, iso3 string")
    valued = seizures.value_at_nearest_price(prices, cases, aliases)
    assert same_rows(rows_of(valued), [
        ("ALA", 2002, "country", 1, 1.0, 20.0), ("ALA", 2001, "country", 1, 1.0, 10.0), ("ALA", 2005, "country", 1, 1.0, 40.0),
        ("ALA", 1990, "country", 1, 1.0, 10.0), (None, 2030, "world", 1, 2.0, 140.0), ("ALA", 1990, "region", 1, 1.0, 5.0),
        ("ALA", 1990, "none", 2, 2.0, None),
    ])


def test_nearest_prices_share_one_shuffle_of_the_cases(spark, sf001):
    plan = jobs.seizure_value_nearest_price(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"FileScan parquet \[(case_id[^]]*)]", re.sub(r"#\d+L?", "", plan))
    assert read and len(set(read)) == 1  # Spark shuffles anew for each set of columns
