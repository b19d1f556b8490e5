import pytest

from ledgerlake.plans import audit
from tests.helpers import assert_same, duck_rows

AUDIT_CONST_SQL = ["restated_frames", "duplicate_raw_rows", "filing_summary", "sort_facts"]


@pytest.mark.parametrize("name", AUDIT_CONST_SQL)
def test_audit_job_matches_constant_sql(spark, sf001, name):
    assert_same(getattr(audit, name)(spark, sf001), sf001, getattr(audit, f"{name.upper()}_SQL"))


def test_coverage_estimate_within_five_percent(spark, sf001):
    got = {(r.concept, r.frame_year): (r.tickers_est, r.rows)
           for r in audit.concept_coverage_approx(spark, sf001).collect()}
    _, exact = duck_rows(sf001, audit.CONCEPT_COVERAGE_EXACT_SQL)
    assert len(got) == len(exact)
    for concept, year, tickers, rows in exact:
        est, n = got[(concept, year)]
        assert n == rows
        assert abs(est - tickers) <= 0.05 * tickers
