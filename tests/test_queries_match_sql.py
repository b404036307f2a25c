"""Check that every query expressible in plain SQL returns the same rows as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from starlens.registry import QUERIES
from tests.comparison import assert_matches_sql
from tests.tables import NO_BROADCAST_CONF, settings

# Approximate queries and models are tested separately.
QUERIES_WITHOUT_SQL = [
    name
    for name, query in QUERIES.items()
    if name.startswith("approx_") or query.__module__ == "starlens.models.queries"
]
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Maps each scenario to its data directory fixture and Spark config overrides.
SCENARIOS = {
    "awkward_rows": ("awkward_dir", {}),
    "empty_tables": ("empty_dir", {}),
    "plans_for_large_tables": ("small_dir", NO_BROADCAST_CONF),
}


def compare(spark, name, data_dir):
    query = QUERIES[name]
    sql_module = import_module(query.__module__.removesuffix("queries") + "sql")
    assert_matches_sql(
        query(spark, data_dir), getattr(sql_module, name.upper()), data_dir
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request) -> dict[str, Future]:
    """Run the selected comparisons concurrently, as scheduling overhead dominates small queries."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_queries_and_models_handle_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == (5 if name == "movie_rating_regression" else 0)
