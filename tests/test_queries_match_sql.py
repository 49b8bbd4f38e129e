"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from pergola.cli import discover_queries
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    query: sql
    for name, query in discover_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(query, result, data_dir):
    assert_same_table(result, run_sql(data_dir, SQL_BY_QUERY[query]))
