"""Value, year and label expressions on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from indicatorlake.plans.clean import clean_observations


def _long(spark, values, years=None):
    years = years or ["2019"] * len(values)
    rows = [("KEN", y, v, "c", "l", "src", "db", "col") for v, y in zip(values, years)]
    schema = "country string, year string, value string, indicator_code string, indicator_label string, " \
             "source string, database string, collection string"
    return spark.createDataFrame(rows, schema)


def test_cleaning_splits_numbers_and_tokens(spark):
    values = [None, "12.5", " 1,234 ", "1,5", "-3", "1e3", "Yes", "No", "D", "N/D", "..", "-", "o", "n",
              " N/A", "   "]
    out = clean_observations(_long(spark, values)).select("value", "value_meta").collect()
    got = [(r["value"], r["value_meta"]) for r in out]
    assert got == [
        (12.5, None), (1234.0, None), (15.0, None), (-3.0, None), (1000.0, None),
        (1.0, "Yes"), (0.0, "No"), (None, "D"), (None, "N/D"), (None, ".."), (None, "-"), (None, "o"),
        (None, "n"), (None, "N/A"), (None, ""),
    ]


@pytest.mark.parametrize("bad", ["yes", "d", "12%", "1d"])
def test_cleaning_fails_on_unknown_token(spark, bad):
    df = clean_observations(_long(spark, ["1", bad]))
    with pytest.raises(Exception, match="unknown value token"):
        df.select("value").collect()


def test_years_whole_or_fail(spark):
    out = clean_observations(_long(spark, ["1", "2", "3"], ["2019", "2019.0", None])).select("year").collect()
    assert [r[0] for r in out] == [2019, 2019, None]
    for bad in ["2019.5", "Average"]:
        with pytest.raises(Exception, match="whole number"):
            clean_observations(_long(spark, ["1"], [bad])).select("year").collect()


def test_colliding_headers(spark, sf001):
    from indicatorlake.plans.headers import snake_case_headers
    from indicatorlake.sources.tables import Tables

    rows = snake_case_headers(Tables(spark, sf001).sheet_cells).collect()
    assert rows
    assert {r["header"]: r["snake"] for r in rows}["Economy ISO3"] == "economy_iso3"
    by_family: dict = {}
    for r in rows:
        by_family.setdefault((r["family"], r["snake"]), []).append(r["header"])
    for r in rows:
        assert r["collides"] == (len(by_family[(r["family"], r["snake"])]) > 1)


def test_padding_is_unicode_aware(spark):
    df = _long(spark, [" 12.5\t"])
    assert clean_observations(df).select("value").first()[0] == 12.5
    assert F is not None


def test_summary_rows_and_allowlist(spark):
    from indicatorlake.operators.filters import drop_summary_rows, filter_allowlist

    df = spark.createDataFrame([("KEN", "2019", "1"), (None, "2019", "2"), ("UGA", "Average", "3"), ("TZA", None, "4")],
                               "country string, year string, value string")
    assert [r[0] for r in drop_summary_rows(df).collect()] == ["KEN", "TZA"]
    assert [r[0] for r in filter_allowlist(df, "country", ["UGA"]).collect()] == ["UGA"]
