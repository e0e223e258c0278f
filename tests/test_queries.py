"""Compare each query with its reference SQL, where available, using sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.queries import all_queries, get_reference_sql
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
SQL_CASES = [
    *(
        (name, tables)
        for name in QUERIES_WITH_SQL
        for tables in ("sample_dir", "awkward_dir")
    ),
]


@pytest.fixture(scope="module")
def answers(request, spark):
    """Yield a result future per selected case. Planning dominates small queries, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), SQL_CASES)
def test_query_matches_reference_sql(request, answers, name, tables):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert_same_table(answers[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_is_empty_iff_input_is_empty(answers, name, tables):
    assert (answers[name, tables].result().num_rows > 0) == (tables == "awkward_dir")
