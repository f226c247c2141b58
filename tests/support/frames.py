"""Build small DataFrames and compare results."""

import math
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spindlewatch.schemas import TABLE_SCHEMAS
from spindlewatch.sources.files import TableFiles
from spindlewatch.sources.tables import table_path


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[table_name]).coalesce(2)


def make_file_table(
    spark: SparkSession, contents: Mapping[str, bytes | None]
) -> TableFiles:
    rows = [{"path": path, "content": content} for path, content in contents.items()]
    return TableFiles(make_dataframe(spark, "raw_files", rows))


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: dict) -> list[str]:
    """Build a sort key from exactly comparable values, with rounded floats as tie-breakers."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values + [
        f"{value:.3e}" for value in values if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
