"""Test that every exact query returns the same rows as its reference SQL."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tapehouse.queries.catalog import QUERIES
from tests.support import assert_matches_sql

APPROXIMATE_QUERIES = {
    "approx_distinct_filers",
    "approx_return_quantiles",
    "bar_anomaly_scores",
    "correlated_peers",
    "next_report_forecast",
    "return_factors",
    "ticker_quality_clusters",
    "volatility_forecast",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]

# Together, these cover every join that changes strategy when its smaller side is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "symbol_changes",
    "ticker_crosswalk",
    "price_ingest",
    "filing_index_file_report",
    "filing_ingest",
    "stored_filing_audit",
    "filing_backlog",
    "latest_report_asof",
    "momentum_ranks",
    "issuer_lineage",
    "unmapped_filer_matches",
]


def check(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, awkward) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since small Spark jobs leave most cores idle."""
    folders = dict(sample=sample, awkward=awkward)
    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, dataset): pool.submit(check, spark, name, folders[dataset])
            for name, dataset in cases
        }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_without_broadcast_joins(spark, awkward, no_broadcasts, name):
    check(spark, name, awkward)
