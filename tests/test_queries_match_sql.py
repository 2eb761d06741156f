"""Check that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from clickrank.queries.catalog import QUERIES
from tests.helpers import assert_same_rows, run_sql


def sql_query_params(session_fixture, data_fixture):
    return [
        pytest.param(
            query.sql,
            id=name,
            marks=pytest.mark.query(name, session_fixture, data_fixture),
        )
        for name, query in QUERIES.items()
        if query.sql
    ]


@pytest.mark.parametrize("sql", sql_query_params("spark", "small_dir"))
def test_matches_sql_on_realistic_log(result, sql, small_dir):
    assert_same_rows(result, run_sql(sql, small_dir))


@pytest.mark.parametrize("sql", sql_query_params("touchy_spark", "awkward_dir"))
def test_matches_sql_on_edge_cases_and_hot_keys(result, sql, awkward_dir):
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(sql, awkward_dir))
