"""Refreshing the stored table rebuilds only the sources whose raw files changed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from indicatorlake import presets
from indicatorlake.plans import build
from indicatorlake.plans.refresh import read_refreshed_table, refresh_indicator_table
from indicatorlake.sources import store
from indicatorlake.sources.tables import Tables, table_path
from tests.conftest import rows_of, same_rows


def test_late_seizures_refresh_one_source(spark, sf001, tmp_path):
    raw, stored = str(tmp_path / "raw"), str(tmp_path / "stored")
    os.mkdir(raw)
    for name in build.BUILD_INPUTS:
        if name != "drug_seizures":
            os.symlink(table_path(sf001, name), table_path(raw, name))
    seizures = Tables(spark, sf001).drug_seizures
    late = F.year("reported_at") == seizures.agg(F.max(F.year("reported_at"))).first()[0]
    seizures.where(~late).write.parquet(table_path(raw, "drug_seizures"))
    with pytest.raises(FileNotFoundError):
        read_refreshed_table(spark, stored)
    assert len(refresh_indicator_table(spark, raw, stored)) == 6
    assert refresh_indicator_table(spark, raw, stored) == []
    before = store.manifest(spark, stored)["parts"]

    seizures.where(late).write.mode("append").parquet(table_path(raw, "drug_seizures"))
    assert refresh_indicator_table(spark, raw, stored) == ["seizure_value"]
    after = store.manifest(spark, stored)["parts"]
    assert {part for part in after if after[part] != before[part]} == {"source=UNODC"}
    whole = build.indicator_table(Tables(spark, sf001))
    assert same_rows(rows_of(read_refreshed_table(spark, stored).select(whole.columns)), rows_of(whole))


def test_a_failed_refresh_leaves_the_previous_table(spark, sf001, tmp_path):
    raw, stored = str(tmp_path / "raw"), str(tmp_path / "stored")
    os.mkdir(raw)
    changed = ("governance_scores", "secrecy_scores")
    for name in build.BUILD_INPUTS:
        if name not in changed:
            os.symlink(table_path(sf001, name), table_path(raw, name))
    tables = Tables(spark, sf001)
    for name in changed:
        getattr(tables, name).limit(50).coalesce(1).write.parquet(table_path(raw, name))
    refresh_indicator_table(spark, raw, stored)
    old = rows_of(read_refreshed_table(spark, stored))
    # Made-up deliveries: one good, one with a value that no source knows.
    tables.governance_scores.limit(80).write.mode("append").parquet(table_path(raw, "governance_scores"))
    tables.secrecy_scores.limit(1).withColumn("rank20", F.lit("12%")).write.mode("append").parquet(table_path(raw, "secrecy_scores"))
    with pytest.raises(build.SourceFailures, match="12%"):
        refresh_indicator_table(spark, raw, stored)
    assert same_rows(rows_of(read_refreshed_table(spark, stored)), old)
    plain = spark.read.parquet(stored)
    assert same_rows(rows_of(plain.select(read_refreshed_table(spark, stored).columns)), old)


def test_only_workbooks_of_the_named_sources_are_assembled(spark, sf001, tmp_path, monkeypatch):
    books, stage = [], store.stage_table

    def noted(df, path, *rest):
        if path.endswith("_sheet_rows"):
            books.append({r[0] for r in df.select("workbook").distinct().collect()})
        return stage(df, path, *rest)

    monkeypatch.setattr(store, "stage_table", noted)
    build.stage_sources(Tables(spark, sf001), f"{tmp_path}/t", build.BuildMode(), ("seizure_value",))
    assert books == []
    build.stage_sources(Tables(spark, sf001), f"{tmp_path}/t", build.BuildMode(), ("publisher_bundle",))
    assert len(books) == 1 and books[0] and all(b.startswith(presets.ASSESSMENT_PREFIX) for b in books[0])
