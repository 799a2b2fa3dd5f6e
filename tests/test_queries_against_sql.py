"""Check that each query with reference SQL matches that SQL's result on dirty and random data."""

import inspect

import pytest

from tests.helpers import assert_matches_sql, run_cases_concurrently
from tillhouse.queries import find_queries

QUERIES = find_queries()
SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    return run_cases_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["dirty_folder", "random_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
