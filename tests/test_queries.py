"""Tests for catalog queries on sample, edge-case and empty tables, compared with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demandlens.queries.catalog import all_queries
from demandlens.queries.plain_sql import plain_sql
from tests.support.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently because one small query leaves cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        plain_sql(QUERIES[name]),
        request.getfixturevalue(tables),
        name,
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_estimates_are_empty_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
