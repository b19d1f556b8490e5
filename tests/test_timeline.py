import pytest

from ledgerlake.plans import timeline
from tests.helpers import assert_same

JOBS = ["revenue_timeline", "revenue_wide_by_year", "timeline_revenue_series", "quarter_duration_outliers"]


@pytest.mark.parametrize("name", JOBS)
def test_timeline_job_matches_sql(spark, sf001, name):
    assert_same(getattr(timeline, name)(spark, sf001), sf001, getattr(timeline, f"{name.upper()}_SQL"))


def test_sample_tickers_are_timeline_tickers_and_stable(spark, sf001):
    first = sorted(r.ticker for r in timeline.sample_tickers(spark, sf001).collect())
    again = sorted(r.ticker for r in timeline.sample_tickers(spark, sf001).collect())
    assert first == again
    assert 1 <= len(first) <= 5
    tickers = {r.ticker for r in timeline.revenue_timeline(spark, sf001).select("ticker").distinct().collect()}
    assert set(first) <= tickers
