"""Read Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spindlewatch.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES = 16 << 30


def table_path(base_dir: str, table_name: str) -> str:
    return f"{base_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``<base_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(base_dir, table_name)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return spark.range(0).to(StructType.fromDDL(schema)).limit(0)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_bytes_per_batch: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir`` using the table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(input_dir)
