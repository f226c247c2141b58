"""Compare the exact corpus queries with their reference SQL on the sample tables."""

import duckdb
import pytest

from spindlewatch.llm import queries, sql
from spindlewatch.sources.tables import table_path
from tests.support.frames import assert_same_rows

STATEMENTS = {
    queries.nearest_vectors: sql.NEAREST_VECTORS,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.line_dedup: sql.LINE_DEDUP,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(table_path(tables, name)).create_view(name)
    expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    actual = query(spark, tables).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
