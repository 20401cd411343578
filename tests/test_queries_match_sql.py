"""Check that every query with a SQL equivalent returns exactly the same rows as DuckDB."""

import pytest

from masthead.queries import QUERIES
from masthead.sqlspec import has_sql, load_sql
from tests.support import assert_same_rows, run_sql

exact_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_sql(name)]
)


def check(spark, name, location):
    assert_same_rows(
        QUERIES[name](spark, location).toArrow(), run_sql(load_sql(name), location)
    )


@exact_queries
def test_matches_sql_on_sample_tables(spark, sample, name):
    check(spark, name, sample)


@exact_queries
def test_matches_sql_on_edge_case_tables_without_broadcast(
    spark, awkward, no_broadcast, name
):
    check(spark, name, awkward)


@exact_queries
def test_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, name, empty)
