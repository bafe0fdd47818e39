"""Invariants that hold for any input, checked on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indicatorlake.operators.reshape import pivot_mean, unpivot_columns
from indicatorlake.plans.clean import clean_observations

TOKENS = ["D", "N/A", "..", "N/D", "-", "", "o", "n", "Yes", "No", " 12.5 ", "1,234", "-3", "1e3", "0", ".5"]
LONG = "country string, year string, value string, indicator_code string, indicator_label string, " \
       "source string, database string, collection string"

values = st.lists(st.one_of(st.none(), st.sampled_from(TOKENS),
                            st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str)),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_cleaning_keeps_value_or_token(spark, vals):
    rows = [("KEN", "2019", v, "c", "l", "s", "d", "x") for v in vals]
    out = clean_observations(spark.createDataFrame(rows, LONG)).collect()
    assert len(out) == sum(v is not None for v in vals)
    for r in out:
        assert r["value"] is not None or r["value_meta"] is not None
        if r["value_meta"] is None:
            assert r["value"] is not None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(2000, 2003),
                          st.sampled_from(["x", "y", "z"]), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1], r[2])))
def test_pivot_inverts_unpivot_on_unique_data(spark, rows):
    df = spark.createDataFrame(rows, "country string, year int, indicator_code string, value double")
    wide = pivot_mean(df, ["country", "year"], "indicator_code")
    codes = [c for c in wide.columns if c not in ("country", "year")]
    back = unpivot_columns(wide, ["country", "year"], codes, "indicator_code", "value").where("value is not null")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_cleaning_independent_of_partitioning(spark):
    rows = [("KEN", str(2000 + i % 20), TOKENS[i % len(TOKENS)], "c", "l", "s", "d", "x") for i in range(500)]
    df = spark.createDataFrame(rows, LONG)
    one = sorted(map(tuple, clean_observations(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, clean_observations(df.repartition(7)).collect()), key=repr)
    assert one == many
