"""Tests that each query matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.comparing import run_comparisons_concurrently
from tillhouse.cli import find_queries

QUERIES = find_queries()

# Approximate, ML and iterative queries. Their own test modules check them by brute force or holdout accuracy.
QUERIES_WITHOUT_SQL = {
    "active_users_approx",
    "identity_similar_pairs_approx",
    "identity_trust_stitch",
    "lakehouse_trusted_identity_run",
    "risk_distinct_ips_approx",
    "risk_model_score",
    "risk_model_train",
    "risk_monthly_refit_run",
    "risk_weights_fit",
}


@pytest.fixture(scope="module")
def comparisons(request):
    yield from run_comparisons_concurrently(request, QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
