"""Test every catalog query that has reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.plans.catalog import all_queries, get_reference_sql
from tests.comparing import assert_same_table, run_duckdb_query, get_physical_plan

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return get_physical_plan(df), df.toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, data_dir, name):
    plan, actual = runs[name].result()
    assert_same_table(
        actual, run_duckdb_query(data_dir, get_reference_sql(QUERIES[name]))
    )
    assert [operator for operator in UNWANTED_OPERATORS if operator in plan] == []
