"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_table, run_sql
from touchledger.catalog import all_queries
from touchledger.definitions import has_definition, sql_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


def assert_query_matches_sql(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, str(data_dir)), run_sql(sql_definition(name), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_query_matches_sql(spark, name, sample_data / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys_sliced(
    spark, awkward_data, tiny_slices, name
):
    assert_query_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_query_matches_sql(spark, name, empty_data)
