"""Tests that each Spark query with an equivalent DuckDB statement returns the same results."""

from collections.abc import Iterator

import duckdb
import pyarrow as pa
import pytest

from spindlewatch.queries import named_queries
from spindlewatch.queries.sql import build_statements
from spindlewatch.schemas import TABLE_SCHEMAS
from spindlewatch.sources.tables import table_path
from tests.support.frames import assert_same_rows

SORT_COLUMNS_BY_QUERY = {
    "class_distribution": ["label"],
    "condition_profile": ["label"],
    "energy_change": ["file_id", "window_index"],
    "fault_share_by_file": ["fault_pct"],
    "high_energy_normal_windows": ["window_id"],
    "load_health": ["load_status"],
    "window_preview": ["filename", "window_index"],
}
LOOKUP_QUERIES = (
    "catalog_relabel_windows",
    "high_energy_normal_windows",
    "incremental_work_list",
    "per_file_energy_outliers",
    "staged_window_validation",
)


@pytest.fixture(scope="module")
def database(tables) -> Iterator:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(tables, name)}'"
        )
    yield connection
    connection.close()


def assert_query_results_match(spark, tables, database, query_name):
    actual = named_queries()[query_name](spark, tables).toArrow()
    expected = pa.table(database.sql(build_statements()[query_name]))
    assert actual.num_rows
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    for column in SORT_COLUMNS_BY_QUERY.get(query_name, []):
        assert actual[column].to_pylist() == expected[column].to_pylist()


@pytest.mark.parametrize("name", build_statements())
def test_query_matches_duckdb(spark, tables, database, name):
    assert_query_results_match(spark, tables, database, name)


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_duckdb_without_broadcast_joins(
    spark, tables, database, without_broadcasts, name
):
    assert_query_results_match(spark, tables, database, name)
