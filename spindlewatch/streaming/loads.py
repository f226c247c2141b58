"""Streaming ingestion jobs that keep the store up to date.

Each micro-batch is one commit to the store, and both merges are idempotent, so the stream's
checkpoint is all that is needed to recover after a restart.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spindlewatch.operators.validation import find_entry_violations
from spindlewatch.plans.ingest import DEFAULT_OPTIONS, LoadOptions, ingest_arrivals
from spindlewatch.plans.inventory import filter_recordings
from spindlewatch.plans.upkeep import merge_status_reports
from spindlewatch.sources.files import FolderFiles, TableFiles
from spindlewatch.storage import Location, materialize, working_scope
from spindlewatch.store import Store
from spindlewatch.streaming.sinks import for_each_batch, publish_batch


def watch_folder(
    root: str, store: Store, checkpoint: str, options: LoadOptions = DEFAULT_OPTIONS
) -> DataStreamWriter:
    """Build a job that ingests unprocessed recordings under ``root`` on every trigger.

    Spark's file source skips empty files and names that start with ``_`` or ``.``, so the stream
    acts only as a timer and the executors list the directory as in a batch load. A file is
    reprocessed when its size or modification time changes, so partially copied files are retried.
    """
    spark = store.create().spark
    processed_dir = Location(store.spark, checkpoint) / "seen"

    @working_scope()
    def ingest_new_files(*_) -> None:
        files = filter_recordings(FolderFiles.scan(spark, root))
        if processed_dir.exists():
            processed_df = spark.read.schema(files.rows.schema).parquet(
                processed_dir.uri
            )
            files = replace(files, rows=materialize(files.rows.subtract(processed_df)))
        if not files.rows.isEmpty():
            ingest_arrivals(files, store, options)
            files.rows.write.mode("append").parquet(processed_dir.uri)

    ticks = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(ticks.load(), ingest_new_files, f"{checkpoint}/ticks")


def load_continuously(
    files: DataFrame,
    store: Store,
    checkpoint: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Build a job that ingests a stream of ``path`` and ``content`` rows into the store."""
    store.create()

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_arrivals(TableFiles(batch_df), store, options)

    return for_each_batch(files, ingest_batch, checkpoint)


def stream_status_reports(
    updates: DataFrame, store: Store, rejects_folder: str, checkpoint: str
) -> DataStreamWriter:
    """Build a job that upserts status reports into the ledger and quarantines invalid ones."""
    store.create()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(
            find_entry_violations(batch_df, "update_id"), rejects_folder, batch_id
        )
        merge_status_reports(batch_df, store)

    return for_each_batch(updates, upsert_batch, checkpoint)
