"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

from indicatorlake import jobs
from indicatorlake.plans import build
from indicatorlake.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_allow_list_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.ingest_indicator_dump(spark, sf001))
    assert "PushedFilters: [In(indicator_code" in text or "PushedFilters: [IsNotNull(indicator_code), In(indicator_code" in text


def test_seizure_scan_is_pruned(spark, sf001):
    text = plan_text(jobs.ingest_seizure_value(spark, sf001))
    assert "ReadSchema: struct<country:string,drug_name:string,reference_year:bigint,kilograms:double>" in text
    assert "BatchEvalPython" not in text


def test_slice_by_source_prunes_partitions(spark, sf001):
    text = plan_text(jobs.slice_by_source(spark, sf001))
    assert "PartitionFilters: [isnotnull(source" in text


def test_classifiers_and_blocks_are_broadcast(spark, sf001):
    text = plan_text(build.indicator_table(Tables(spark, sf001)))
    assert "BroadcastHashJoin" in text
    # The whole build, country folding included, runs in the JVM.
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text


def test_catalog_reads_only_its_columns(spark, sf001):
    text = plan_text(jobs.catalog_indicators(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("value" not in s and "iso3" not in s for s in schemas)
