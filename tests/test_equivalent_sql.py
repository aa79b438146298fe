"""Check that each query with equivalent DuckDB SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetframe.plans import get_all_queries, load_equivalent_sql
from tests.comparison import assert_same_result, get_physical_plan, run_in_duckdb

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if load_equivalent_sql(query)
}


def compare(spark, query, data_dir):
    result = query(spark, data_dir)
    assert_same_result(result, run_in_duckdb(load_equivalent_sql(query), data_dir))

    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since each one uses only a single core."""
    data_dirs = {"ordinary": str(data_root / "sf0.001"), "awkward": awkward_dir}
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["fleet"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, fleet): pool.submit(
            compare, spark, QUERIES_WITH_SQL[name], data_dirs[fleet]
        )
        for name, fleet in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name, fleet):
    comparisons[name, fleet].result()
