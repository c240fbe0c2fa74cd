"""Tests comparing each named query with its reference SQL."""

import inspect

import pytest

from habitline.cli import get_named_queries
from tests.comparing import assert_matches_sql, run_parallel_subtests, rows

QUERIES = get_named_queries()
SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_queries_match_reference_sql(spark, request, subtests, folder):
    data_dir = request.getfixturevalue(folder)

    def check_query(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])

    run_parallel_subtests(
        subtests, check_query, [name for name in QUERIES if SQL[name]]
    )


def test_queries_without_reference_sql_accept_empty_tables(spark, subtests, empty_dir):
    def check_query(name):
        expected = [(0, 0)] if name == "approx_total_users" else []
        assert rows(QUERIES[name](spark, empty_dir)) == expected

    run_parallel_subtests(
        subtests, check_query, [name for name in QUERIES if not SQL[name]]
    )
