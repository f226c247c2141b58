"""Replay a stored table through a streaming job for backfills or restart testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from spindlewatch.sources.tables import (
    MAX_BATCH_BYTES,
    read_table,
    stream_table,
    table_path,
)
from spindlewatch.storage import Location, estimated_bytes

REPLAY_BATCHES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    partition_keys: Sequence[str],
    build_job: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
) -> None:
    """Stream all rows of a table, unchanged, through a job in micro-batches of bounded size.

    A table with at least ``REPLAY_BATCHES`` files is streamed in place. Otherwise it is
    hash-partitioned by ``partition_keys`` into batches under ``work_dir`` in a single scan, and
    the job is restarted from its checkpoint for each batch.
    """
    df = read_table(spark, tables_dir, name)
    if len(df.inputFiles()) >= REPLAY_BATCHES:
        max_bytes = min(estimated_bytes(df) // REPLAY_BATCHES, MAX_BATCH_BYTES)
        run_available_now(
            build_job(
                stream_table(spark, table_path(tables_dir, name), name, max_bytes)
            )
        )
        return

    staging_dir, input_dir = (
        Location(spark, work_dir) / subdir for subdir in ("outbox", "inbox")
    )
    partition_id = pmod(xxhash64(*partition_keys), lit(REPLAY_BATCHES))
    df.withColumn("delivery", partition_id).write.partitionBy("delivery").parquet(
        staging_dir.uri
    )
    # Write an empty file so the job gets a first batch even if the table has no rows.
    df.limit(0).write.parquet(input_dir.uri)
    for partition in (f"delivery={index}" for index in range(REPLAY_BATCHES)):
        if (staging_dir / partition).exists():
            (staging_dir / partition).move_to(input_dir / partition)
        run_available_now(build_job(stream_table(spark, input_dir.uri, name)))
