"""Compare every query expressible in SQL with its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.catalog import get_named_queries
from hirelake.operators import balance
from hirelake.statements import statement_names
from tests.helpers import SMALL_GROUP_ROWS, assert_matches_reference_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if name in statement_names()
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since one small query leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        assert_matches_reference_sql(
            QUERIES_WITH_REFERENCE_SQL[name](spark, input_dir), input_dir, name
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_dir":
            patch.setattr(balance, "HEAVY_GROUP_ROWS", SMALL_GROUP_ROWS)
        return {name: pool.submit(compare, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
