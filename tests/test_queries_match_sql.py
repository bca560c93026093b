"""Queries with reference SQL match DuckDB on typical, edge-case, minimal and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lakeproducts.queries import report, report_sql
from lakeproducts.queries.index import find_queries
from tests.comparing import assert_matches_sql

QUERIES = find_queries()

# A query's reference SQL is the constant with its uppercased name in the sibling `*_sql` module.
SQL = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL[name]]


@pytest.fixture(
    scope="module", params=["small_data", "odd_data", "bare_data", "empty_data"]
)
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, data):
    """Submit all comparisons for a dataset to a thread pool, since each barely uses one core."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data), data, SQL[name])

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in QUERIES_WITH_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_findings_match_reference_sql_excluding_headline(spark, data):
    findings_df = (
        report.headline_findings(spark, data).filter("headline != ''").drop("headline")
    )
    assert_matches_sql(findings_df, data, report_sql.FINDING_FIGURES)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL[name]])
def test_query_without_sql_handles_empty_tables(spark, empty_data, name):
    grand_total_rows = 1 if name == "approx_facilities" else 0
    assert len(QUERIES[name](spark, empty_data).collect()) == grand_total_rows


def test_every_query_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "products.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []
