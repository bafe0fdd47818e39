"""Queries with a plain SQL statement of their result agree with it on real tables."""

from __future__ import annotations

import pytest

from indicatorlake import jobs
from indicatorlake.operators.joins import CLASSIFIER_KEY_VIOLATIONS_SQL
from indicatorlake.plans.publisher import (
    ALL_INDICATOR_DUMP_ROWS_SQL,
    ASSESSMENT_ROWS_SQL,
    GOVERNANCE_PANEL_SQL,
    GOVERNANCE_ROWS_SQL,
    ASSESSMENT_SUMMARY_SQL,
    INDICATOR_DUMP_ROWS_SQL,
    PUBLISHER_BUNDLE_SQL,
    TAX_GAP_ROWS_SQL,
)
from indicatorlake.plans.secrecy import SECRECY_INDEX_ROWS_SQL
from indicatorlake.plans.survey import SURVEY_HEADER_BLOCKS_SQL, SURVEY_SHEET_REPORT_SQL
from indicatorlake.plans.seizures import PRICE_DUPLICATES_SQL, UNMATCHED_SEIZURES_SQL
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (jobs.ingest_assessments, ASSESSMENT_ROWS_SQL),
    (jobs.ingest_indicator_dump, INDICATOR_DUMP_ROWS_SQL),
    (jobs.unpivot_indicator_dump_all, ALL_INDICATOR_DUMP_ROWS_SQL),
    (jobs.ingest_tax_gap, TAX_GAP_ROWS_SQL),
    (jobs.ingest_governance, GOVERNANCE_ROWS_SQL),
    (jobs.pivot_governance_by_code, GOVERNANCE_PANEL_SQL),
    (jobs.ingest_publisher_bundle, PUBLISHER_BUNDLE_SQL),
    (jobs.describe_assessments, ASSESSMENT_SUMMARY_SQL),
    (jobs.survey_header_blocks, SURVEY_HEADER_BLOCKS_SQL),
    (jobs.survey_sheet_report, SURVEY_SHEET_REPORT_SQL),
    (jobs.ingest_secrecy_index, SECRECY_INDEX_ROWS_SQL),
    (jobs.price_duplicates, PRICE_DUPLICATES_SQL),
    (jobs.unmatched_seizures, UNMATCHED_SEIZURES_SQL),
    (jobs.classifier_key_violations, CLASSIFIER_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = rows_of(job(spark, folder))
    want = duck(folder, sql)
    assert len(got) == len(want)
    assert same_rows(got, want)
