"""Seizure valuation: hand-made price cases and a pairwise brute force on real tables."""

from __future__ import annotations

import pandas as pd
import pytest

from indicatorlake.plans import seizures
from indicatorlake.sources.tables import Tables
from tests.conftest import rows_of, same_rows

PRICES = "region string, sub_region string, drug_group string, country_territory string, drug string, " \
         "unit string, year bigint, typical_usd double, minimum_usd double, maximum_usd double"
SEIZURES = "case_id bigint, country string, drug_name string, reference_year bigint, kilograms double"


def frames(spark, prices, kilos):
    # Made-up prices and seizures for one country and year.
    p = spark.createDataFrame([("R", "S", "G", "Land", d, u, 2020, price, None, None) for d, u, price in prices],
                              PRICES)
    s = spark.createDataFrame([(i, "Land", d, 2020, k) for i, (d, k) in enumerate(kilos)], SEIZURES)
    return p, s


def value(p, s, scope="row"):
    out = seizures.seizure_losses(seizures.seizure_totals(s), seizures.price_totals(p, scope)).collect()
    return [r["value"] for r in out]


BASE = [("X", "Grams", 2.0), ("Y", "Kilograms", 500.0), ("Z", "Tablets", 3.0)]
KILOS = [("X", 4.0), ("Y", 2.0), ("Z", 1.0), ("W", 9.0)]


@pytest.mark.parametrize(
    "prices,scope,expected",
    [
        (BASE, "table", 1_011_000.0),
        (BASE, "row", 9_000.0),
        (BASE + [("X", "Grams", 1.0)], "row", 13_000.0),
        ([("X", "Grams", None), ("Y", "Kilograms", None)], "row", 0.0),
    ],
)
def test_price_cases(spark, prices, scope, expected):
    p, s = frames(spark, prices, KILOS)
    assert value(p, s, scope) == [pytest.approx(expected)]


def brute_force(prices: pd.DataFrame, seized: pd.DataFrame) -> list[tuple]:
    p = prices[prices.unit.isin(["Grams", "Kilograms"])].copy()
    p["price"] = p.typical_usd.where(p.unit != "Grams", p.typical_usd * 1000)
    pairs = seized.merge(p, left_on=["country", "drug_name", "reference_year"],
                         right_on=["country_territory", "drug", "year"])
    pairs = pairs[pairs.country.notna() & pairs.reference_year.notna()]
    pairs["sale"] = pairs.kilograms * pairs.price
    g = pairs.groupby(["country", "reference_year"], dropna=True)["sale"].sum(min_count=0)
    return [(c, int(y), float(v)) for (c, y), v in g.items()]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_valuation_matches_pairwise_brute_force(spark, request, folder_fixture):
    t = Tables(spark, request.getfixturevalue(folder_fixture))
    got = rows_of(
        seizures.seizure_losses(seizures.seizure_totals(t.drug_seizures), seizures.price_totals(t.drug_prices))
    )
    want = brute_force(t.drug_prices.toPandas(), t.drug_seizures.toPandas())
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_table_scope_scales_every_unit(spark):
    p, s = frames(spark, [("Z", "Tablets", 3.0), ("X", "Grams", 2.0)], [("Z", 1.0)])
    assert value(p, s, "table") == [pytest.approx(3000.0)]
    p2, s2 = frames(spark, [("Z", "Tablets", 3.0)], [("Z", 1.0)])
    assert value(p2, s2, "table") == [pytest.approx(3.0)]


def test_by_drug_sums_to_country_year(spark, sf001):
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    by_drug = seizures.seizure_value_by_drug(t.drug_prices, t.drug_seizures, t.country_aliases)
    summed = rows_of(by_drug.groupBy("country_name", "year").agg(F.sum("value")))
    total = rows_of(seizures.seizure_losses(seizures.seizure_totals(t.drug_seizures),
                                            seizures.price_totals(t.drug_prices)))
    assert same_rows(summed, total)


def test_hot_country_is_pre_aggregated(spark):
    # Made-up skew: one country holds a third of 3,000 seizures, the rest are a long tail.
    rows = [(i, "Hotland" if i % 3 == 0 else f"Tail{i % 97}", "X", 2020, 1.0 + (i % 5)) for i in range(3000)]
    s = spark.createDataFrame(rows, SEIZURES)
    prices = [("R", "S", "G", c, "X", "Kilograms", 2020, 10.0, None, None) for c in ["Hotland"] + [f"Tail{k}" for k in range(97)]]
    p = spark.createDataFrame(prices + prices[:1], PRICES)
    out = seizures.seizure_losses(seizures.seizure_totals(s), seizures.price_totals(p))
    got = {r["country_name"]: r["value"] for r in out.collect()}
    hot_kg = sum(r[4] for r in rows if r[1] == "Hotland")
    assert got["Hotland"] == pytest.approx(hot_kg * 20.0)
    spread = seizures.seizure_losses(seizures.seizure_totals(s.repartition(16)), seizures.price_totals(p))
    assert same_rows(rows_of(spread), rows_of(out))
    totals = seizures.seizure_totals(s)
    totals.collect()
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(kilograms" in plan and "partial_count(1)" in plan


def test_reporting_lag(spark):
    from indicatorlake.plans.seizures import reporting_lag

    rows = [(1, 2019, "2019-12-31 23:59:59"), (1, 2019, "2019-12-31 23:59:59"), (2, 2019, "2021-01-01 00:00:00"),
            (3, 2019, "2021-05-01 00:00:00"), (4, None, "2020-01-01 00:00:00"), (5, 2020, "2019-06-01 00:00:00")]
    table = spark.createDataFrame(rows, "case_id long, reference_year int, reported_at string")
    made = reporting_lag(table.selectExpr("case_id", "reference_year", "cast(reported_at as timestamp_ntz) as reported_at")).collect()
    assert {tuple(r) for r in made} == {
        (2019, 2019, 0, 1, 1 / 3), (2019, 2021, 2, 2, 1.0), (None, 2020, None, 1, 1.0), (2020, 2019, -1, 1, 1.0)}


def test_statistics_by_label(spark):
    from indicatorlake.plans.explore import describe

    rows = [("KEN", 2000 + i, "C", "gap", float(v)) for i, v in enumerate([1, 2, 3, 10])]
    rows += [("KEN", 2000, "C", "capacity", 5.0), ("KEN", 2000, None, "capacity", 7.0), ("KEN", 2001, "C", None, 9.0)]
    table = spark.createDataFrame(rows, "country string, year int, indicator_code string, indicator_label string, value double")
    made = {r[0]: tuple(r)[1:] for r in describe(table, by="indicator_label").collect()}
    assert made["capacity"] == (1, 6.0, None, 6.0, 6.0, 6.0, 6.0, 6.0)
    assert made["gap"][:2] == (4, 4.0) and made["gap"][4:7] == (1.75, 2.5, 4.75) and len(made) == 2
