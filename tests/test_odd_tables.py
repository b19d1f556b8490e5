"""Jobs over the odd tables (nulls, repeated rows, repeated keys) match their expected-result SQL."""

import os

import pytest

from ledgerlake.plans import audit, documents, ingest, lists, statements, timeline
from tests.helpers import assert_same

CASES = [
    (audit.restated_frames, lambda: audit.RESTATED_FRAMES_SQL),
    (audit.duplicate_raw_rows, lambda: audit.DUPLICATE_RAW_ROWS_SQL),
    (lists.ticker_map_conflicts, lambda: lists.TICKER_MAP_CONFLICTS_SQL),
    (lists.company_universe, lambda: lists.COMPANY_UNIVERSE_SQL),
    (documents.parse_company_facts, lambda: documents.PARSE_COMPANY_FACTS_SQL),
    (documents.well_formed_series, lambda: documents.WELL_FORMED_SERIES_SQL),
    (timeline.revenue_timeline, lambda: timeline.REVENUE_TIMELINE_SQL),
    (ingest.load_status, lambda: ingest.LOAD_STATUS_SQL),
    (ingest.merge_dropped_facts, lambda: ingest.MERGE_DROPPED_FACTS_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_job_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql())


@pytest.mark.parametrize("job", [ statements.income_dashboard])
def test_reconciled_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
