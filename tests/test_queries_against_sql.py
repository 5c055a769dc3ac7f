"""Compare every query that has a SQL equivalent against that SQL, run on a separate engine."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from tripmosaic.queries.catalogue import all_queries
from tripmosaic.sources.small import create_small_df

SQL = {
    name: sql
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str):
        result_df = all_queries()[name](spark, any_dir)
        return create_small_df(spark, result_df.collect(), result_df.schema.toDDL())

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, any_dir, name):
    assert_matches_sql(results[name].result(), any_dir, SQL[name])
