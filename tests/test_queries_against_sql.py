"""Test that each query with reference SQL returns the same schema and rows as that SQL."""

import importlib

import pytest

from fitloom.queries.catalog import all_queries
from tests.support.compare import assert_matches_sql


def queries_with_sql():
    for name, query in all_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
