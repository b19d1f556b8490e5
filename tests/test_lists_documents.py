import pytest

from ledgerlake.plans import documents, lists
from tests.helpers import assert_same

LIST_JOBS = ["read_ticker_map", "read_company_list", "resolve_watchlist", "company_universe",
             "company_facts_urls", "ticker_map_conflicts"]
DOC_JOBS = ["latest_documents", "flatten_facts", "parse_company_facts", "list_company_tags", "tag_usage",
            "well_formed_series", "search_unframed_facts", "summarize_unframed_tags", "orphan_documents"]


@pytest.mark.parametrize("name", LIST_JOBS)
def test_list_job_matches_sql(spark, sf001, name):
    assert_same(getattr(lists, name)(spark, sf001), sf001, getattr(lists, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", DOC_JOBS)
def test_document_job_matches_sql(spark, sf001, name):
    assert_same(getattr(documents, name)(spark, sf001), sf001, getattr(documents, f"{name.upper()}_SQL"))
