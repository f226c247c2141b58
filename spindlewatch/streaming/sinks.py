"""Idempotent streaming sinks that write each result exactly once, even if a batch is retried."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spindlewatch.storage import Location


def append_to(df: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Build a job that appends a stream to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint: str
) -> DataStreamWriter:
    """Build a job that passes each micro-batch to ``handler``, which must be idempotent."""
    return df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)


def publish_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Atomically write ``<folder>/batch=<id>``, unless an earlier attempt already wrote it."""
    target = Location(df.sparkSession, folder) / f"batch={batch_id:012d}"
    if target.exists():
        # Stateful operators commit their state only when the batch is consumed.
        df.write.format("noop").mode("append").save()
    else:
        target.create_table(df)


def read_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest batch that ``publish_batch`` has written to ``folder``."""
    latest_batch = Location(spark, folder).last_match("batch=*")
    if latest_batch is None:
        raise FileNotFoundError(f"no batch has been published to {folder}")
    return spark.read.parquet(latest_batch.uri)
