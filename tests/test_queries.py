"""Check that every query with a SQL equivalent matches the DuckDB result."""

import importlib
import inspect

import pytest

from tests.support import assert_matches_sql

QUERY_MODULES = (
    "loading",
    "store",
    "indicators",
    "screens",
    "strategy",
    "accounting",
    "streams",
)


def iter_query_sql_pairs():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"chandlery.queries.{module_name}")
        sql_module = importlib.import_module(f"chandlery.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            is_query = (
                query.__module__ == query_module.__name__ and not name.startswith("_")
            )
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


parametrize_queries = pytest.mark.parametrize(
    "query, sql", list(iter_query_sql_pairs())
)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_chunked_edge_case_tables(
    spark, awkward_dir, as_if_huge, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
