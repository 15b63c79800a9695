"""Test that every query with a reference SQL statement returns the same result as that SQL.

Also check that no query plan contains a cross join or a row-at-a-time Python UDF.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlake.registry import all_queries
from chartlake.statements import get_query_sql
from tests.support import assert_results_equal, get_query_plan, run_duckdb_sql

QUERIES = all_queries()
QUERY_NAMES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

QUERIES_REQUIRING_DATES = [
    "daily_run_end_to_end",
    "daily_run_on_existing_lake",
    "gold_run_report",
    "processing_dates_plan",
    "silver_to_gold_first_load",
    "silver_to_gold_incremental",
]

CASES = [
    *[
        (name, folder)
        for folder in ("ordinary_dir", "awkward_dir")
        for name in QUERY_NAMES_WITH_SQL
    ],
    *[
        (name, "empty_dir")
        for name in QUERY_NAMES_WITH_SQL
        if name not in QUERIES_REQUIRING_DATES
    ],
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for the selected tests' queries, run concurrently to avoid idle cores."""

    def run_query(name: str, data_dir: str):
        result = QUERIES[name](spark, data_dir)
        return result, result.toArrow()

    test_items = request.session.items
    selected_params = [
        item.callspec.params for item in test_items if item.parent is request.node
    ]
    cases = [
        (params["name"], params.get("folder", "empty_dir"))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, folder", CASES)
def test_query_matches_reference_sql(request, runs, name, folder):
    result, actual = runs[name, folder].result()
    assert_results_equal(
        actual,
        run_duckdb_sql(get_query_sql(QUERIES[name]), request.getfixturevalue(folder)),
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_DATES)
def test_load_raises_on_empty_tables(runs, name):
    assert "no row with an ingestion_date" in str(runs[name, "empty_dir"].exception())
