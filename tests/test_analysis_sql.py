"""Analyses over the stored indicator table agree with their SQL statements."""

from __future__ import annotations

import glob

import duckdb
import pytest

from indicatorlake import jobs
from indicatorlake.plans import build
from indicatorlake.plans.explore import ANALYSIS_SQL
from indicatorlake.session import workspace_dir
from tests.conftest import rows_of, same_rows


@pytest.fixture(scope="module")
def stored(spark, sf001):
    jobs.build_indicator_table(spark, sf001)
    path = build.stored_table_path(spark, sf001, f"{workspace_dir(spark)}/indicator_tables")
    con = duckdb.connect()
    files = sorted(glob.glob(f"{path.replace('file:', '')}/version=*/**/*.parquet", recursive=True))
    con.execute(
        f"CREATE VIEW indicator_table AS SELECT * REPLACE (CASE WHEN source = '__HIVE_DEFAULT_PARTITION__' "
        f"THEN NULL ELSE source END AS source) FROM read_parquet({files!r}, hive_partitioning = true)"
    )
    return con


@pytest.mark.parametrize("name", sorted(ANALYSIS_SQL))
def test_analysis_matches_sql(spark, sf001, stored, name):
    got = rows_of(getattr(jobs, name)(spark, sf001))
    want = [tuple(r) for r in stored.execute(ANALYSIS_SQL[name]).fetchall()]
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_profile_counts(spark, sf001, stored):
    prof = {r["column_name"]: r for r in jobs.profile_columns(spark, sf001).collect()}
    total = stored.execute("SELECT count(*) FROM indicator_table").fetchone()[0]
    for name, r in prof.items():
        assert r["rows"] == total
        assert r["non_null"] == stored.execute(f'SELECT count("{name}") FROM indicator_table').fetchone()[0]
    assert [r["column_name"] for r in sorted(prof.values(), key=lambda r: r["position"])][:3] == [
        "country", "year", "value"]
