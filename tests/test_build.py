"""The build: classifier join, failures, versioned storage and the analyses over it."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from indicatorlake import jobs
from indicatorlake.operators.joins import attach_classifiers
from indicatorlake.operators.reshape import pivot_mean
from indicatorlake.plans import build, explore
from indicatorlake.sources import store
from indicatorlake.sources.tables import Tables
from tests.conftest import rows_of

CLEAN = "country string, year bigint, value double, value_meta string, indicator_code string, " \
        "indicator_label string, source string, database string, collection string"


def facts(spark, rows):
    return spark.createDataFrame(rows, CLEAN)


def test_classifier_join_keeps_rows_and_rate(spark):
    f = facts(spark, [("KEN", 2019, 1.0, None, "a", "a", "s", "d", "c"),
                      ("XXX", 2019, 2.0, None, "a", "a", "s", "d", "c"),
                      (None, 2019, 3.0, None, "a", "a", "s", "d", "c")])
    groups = spark.createDataFrame([("KEN", "Kenya")], "iso3 string, country_or_area string")
    joined = attach_classifiers(f, groups)
    assert joined.count() == 3
    r = build.country_match_rate(joined).first()
    assert (r["matched"], r["total"], r["pct"]) == (1, 3, 33.3)
    assert "country" not in attach_classifiers(f, groups, keep_country=False).columns


@pytest.mark.parametrize("dims", [[("KEN",), ("KEN",)], [("KEN",), (None,)]])
def test_bad_classifier_keys_fail(spark, dims):
    f = facts(spark, [("KEN", 2019, 1.0, None, "a", "a", "s", "d", "c")])
    groups = spark.createDataFrame(dims, "iso3 string")
    with pytest.raises(ValueError, match="iso3"):
        attach_classifiers(f, groups)


def test_describe_quartiles(spark):
    f = facts(spark, [(c, 2019, v, None, "i", "i", "s", "d", "c") for c, v in
                      [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 10.0), ("D", 10.0)]])
    r = explore.describe(f).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.0825, abs=1e-4)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    one = explore.describe(f.where("country = 'A'")).first()
    assert one["std"] is None


def test_pivot_averages_and_drops_empty_columns(spark):
    f = facts(spark, [("A", 2019, 1.0, None, "x", "x", "s", "d", "c"), ("A", 2019, 3.0, None, "x", "x", "s", "d", "c"),
                      ("A", 2019, None, "D", "y", "y", "s", "d", "c"), (None, 2019, 5.0, None, "x", "x", "s", "d", "c")])
    wide = pivot_mean(f, ["country", "year"], "indicator_code")
    assert wide.columns == ["country", "year", "x"]
    assert [tuple(r) for r in wide.collect()] == [("A", 2019, 2.0)]


def test_catalog_counts_add_up(spark, sf001):
    table = build.indicator_table(Tables(spark, sf001))
    cat = explore.catalog_indicators(table)
    total = cat.agg(F.sum("count")).first()[0]
    keyed = table.where(" and ".join(f"{c} is not null" for c in ("source", "database", "collection",
                                                                      "indicator_code"))).count()
    assert total == keyed
    rows = rows_of(cat)
    assert rows == sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4]))


def test_build_writes_versions_and_failure_keeps_previous(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "indicators")
    report = build.build_indicator_table(spark, sf001, path)
    first = store.committed_versions(spark, path)
    assert len(first) == 1
    assert report.total == sum(report.rows_by_source.values())
    assert report.match_pct is not None
    stored = store.read_table_version(spark, path)
    assert stored.count() == report.total
    with pytest.raises(Exception):
        build.build_indicator_table(spark, os.path.join(sf001, "no-such-folder"), path)
    assert store.committed_versions(spark, path) == first


def test_source_failures_are_listed_together(spark, sf001, tmp_path):
    # Made-up input folder where two sources have no table at all.
    for name in os.listdir(sf001):
        if name not in ("secrecy_scores.parquet", "governance_scores.parquet"):
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    with pytest.raises(build.SourceFailures) as err:
        build.construct_sources(Tables(spark, str(tmp_path)))
    assert set(err.value.failures) == {"publisher_bundle", "secrecy_index"}
    report = {r["source"]: r for r in build.source_report(spark, str(tmp_path)).collect()}
    assert report["trade_gaps"]["status"] == "ok"
    assert report["secrecy_index"]["status"] == "error" and report["secrecy_index"]["rows"] is None
    assert report["survey"]["status"] == "ok"


def test_store_and_reload_keeps_column_order(spark, sf001):
    table = build.indicator_table(Tables(spark, sf001))
    path = os.path.join(tempfile.mkdtemp(prefix="by-source-"), "t")
    back = jobs.store_and_reload_indicator_table(spark, sf001, path)
    assert back.columns == table.columns
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert back.count() == table.count()


def test_slices_add_up(spark, sf001):
    table = build.indicator_table(Tables(spark, sf001)).cache()
    total = table.count()
    sources = [r[0] for r in table.select("source").distinct().collect()]
    assert sum(explore.slice_by_source(table, s).count() for s in sources) == total
    groups = [r[0] for r in table.select("income_group").distinct().collect() if r[0] is not None]
    in_groups = sum(explore.slice_by_country_group(table, "income_group", g).count() for g in groups)
    assert in_groups + table.where("income_group is null").count() == total
    table.unpersist()


def test_bad_token_fails_build_listing_tokens(spark, sf001, tmp_path):
    # Made-up corruption: two survey cells get tokens that strict cleaning rejects.
    for name in os.listdir(sf001):
        if name != "sheet_cells.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    # A made-up bad header year as well: the trade-gap sheets' 2009 becomes 20x9.
    cells = spark.read.parquet(os.path.join(sf001, "sheet_cells.parquet"))
    gap_header = F.col("workbook").startswith("trade gap") & (F.col("row_num") == 5) & (F.col("cell_text") == "2009")
    cells = cells.withColumn("cell_text", F.when(gap_header, "20x9").otherwise(F.col("cell_text")))
    bounds = spark.read.parquet(os.path.join(sf001, "sheet_bounds.parquet"))
    target = (
        cells.join(bounds.where(F.col("workbook").startswith("revenue survey")), ["workbook", "sheet"])
        .where((F.col("row_num") == F.col("header_row") + 2) & (F.col("col_num") == 2))
        .select("workbook", "sheet", "row_num", "col_num").limit(2).collect()
    )
    assert len(target) == 2
    bad = {(r["workbook"], r["sheet"], r["row_num"], r["col_num"]): tok for r, tok in zip(target, ["12%", "yes"])}
    cond = F.lit(None).cast("string")
    for (wb, sh, rn, cn), tok in bad.items():
        hit = (F.col("workbook") == wb) & (F.col("sheet") == sh) & (F.col("row_num") == rn) & (F.col("col_num") == cn)
        cond = F.when(hit, F.lit(tok)).otherwise(cond)
    cells.withColumn("cell_text", F.coalesce(cond, F.col("cell_text"))).write.parquet(
        str(tmp_path / "sheet_cells.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="bad-"), "t")
    with pytest.raises(ValueError) as err:
        build.build_indicator_table(spark, str(tmp_path), path)
    assert "2 value text(s)" in str(err.value) and "4 year text(s) such as '20x9'" in str(err.value)
    listed = spark.read.parquet(str(err.value).rpartition(" ")[2]).collect()
    assert {(r["field"], r["token"]) for r in listed} == {("value", "12%"), ("value", "yes"), ("year", "20x9")}
    assert store.committed_versions(spark, path) == [] and not [n for n in os.listdir(path) if "staged" in n]
    tokens = {r["token"] for r in build.invalid_value_tokens(Tables(spark, str(tmp_path))).collect()}
    assert tokens == {"12%", "yes"}
    report = {r["source"]: r for r in build.source_report(spark, str(tmp_path)).collect()}
    assert report["trade_gaps"]["status"] == "error" and "20x9" in report["trade_gaps"]["message"]
    report = {r["source"]: r for r in build.source_report(spark, str(tmp_path)).collect()}
    assert report["survey"]["status"] == "error" and "unknown value token" in report["survey"]["message"]
    assert all(report[s]["status"] == "ok" for s in report if s not in ("survey", "trade_gaps"))


def test_faults_of_every_kind_are_named_at_once(spark, sf001, tmp_path):
    # Made-up faults: a manifest sheet that no workbook has, a bad secrecy score, a repeated classifier key.
    changed = ("sheet_bounds.parquet", "secrecy_scores.parquet", "country_groups.parquet")
    for name in os.listdir(sf001):
        if name not in changed:
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    bounds, scores, groups = (spark.read.parquet(os.path.join(sf001, name)) for name in changed)
    ghost = spark.createDataFrame([("trade gap estimates ghost.xlsx", "Table Z", 5, 9, "Z", "z")], bounds.schema)
    bounds.unionByName(ghost).write.parquet(str(tmp_path / changed[0]))
    scores.withColumn("rank20", F.lit("12%")).write.parquet(str(tmp_path / changed[1]))
    groups.unionByName(groups.where("iso3 = 'KEN'")).write.parquet(str(tmp_path / changed[2]))
    path = os.path.join(tempfile.mkdtemp(prefix="faulty-"), "t")
    with pytest.raises(build.SourceFailures) as err:
        build.build_indicator_table(spark, str(tmp_path), path)
    assert set(err.value.failures) == {"trade_gaps", "TJN", "country classifiers"}
    assert "Table Z" in str(err.value) and "'12%'" in str(err.value) and "'KEN'" in str(err.value)
    assert store.committed_versions(spark, path) == []


def test_a_build_reads_the_cells_once(spark, sf001, monkeypatch):
    plans, stage = [], store.stage_table
    monkeypatch.setattr(store, "stage_table", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df, *a))
    build.build_indicator_table(spark, sf001, os.path.join(tempfile.mkdtemp(prefix="once-"), "t"))
    assert sum(line.count("sheet_cells.parquet") for plan in plans for line in plan.splitlines() if "FileScan" in line) == 1


def test_missing_manifest_sheets_fail_both_sources(spark, sf001, tmp_path):
    # Made-up manifest rows naming sheets that no workbook has.
    for name in os.listdir(sf001):
        if name != "sheet_bounds.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    bounds = spark.read.parquet(os.path.join(sf001, "sheet_bounds.parquet"))
    extra = spark.createDataFrame(
        [("revenue survey ghost.xlsx", "Nowhere", 5, 9, None, None),
         ("trade gap estimates ghost.xlsx", "Table Z", 5, 9, "Z", "z")], bounds.schema)
    bounds.unionByName(extra).write.parquet(str(tmp_path / "sheet_bounds.parquet"))
    with pytest.raises(build.SourceFailures) as err:
        build.construct_sources(Tables(spark, str(tmp_path)))
    assert set(err.value.failures) == {"survey", "trade_gaps"}
    assert "Nowhere" in err.value.failures["survey"] and "Table Z" in err.value.failures["trade_gaps"]
