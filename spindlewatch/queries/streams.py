"""Queries that replay a table through a streaming job and return the job's final output.

Rows arrive in several micro-batches with no ordering guarantee; see ``streaming.replay``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spindlewatch.plans.ingest import LoadOptions
from spindlewatch.queries.inputs import (
    RUN_TIME,
    copy_store,
    deployed_detector,
    create_empty_store,
)
from spindlewatch.queries.loads import ledger_with_totals, ledger_with_filename_first
from spindlewatch.storage import new_folder_path
from spindlewatch.streaming.loads import stream_status_reports, load_continuously
from spindlewatch.streaming.replay import replay
from spindlewatch.streaming.reports import live_energy_change, publish_condition_profile
from spindlewatch.streaming.signals import live_alerts, live_window_features
from spindlewatch.streaming.sinks import append_to, read_latest_batch

# Grouping keys per table. Each group (a file, a packet or a single row) is delivered as a unit.
REPLAY_GROUP_KEYS = {
    "raw_files": ["path"],
    "signal_samples": ["filename", "sent_at"],
    "signal_windows": ["window_id"],
    "ledger_updates": ["update_id"],
}


def stream_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of files into an empty store and return the resulting ledger."""
    store = create_empty_store(spark)
    options = LoadOptions(run_time=RUN_TIME)

    def build_writer(files_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        return load_continuously(files_df, store, checkpoint_path, options)

    _replay_table(spark, sf_dir, "raw_files", build_writer)
    return ledger_with_totals(store.snapshot()).drop(
        "sampling_rate_hz", "n_skipped", "created_at", "loaded_at"
    )


def stream_ledger_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger after upserting status reports that may be late, duplicated or invalid."""
    store = copy_store(spark, sf_dir)
    rejects_path = new_folder_path(spark, "rejected-reports")

    def build_writer(updates_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        return stream_status_reports(updates_df, store, rejects_path, checkpoint_path)

    _replay_table(spark, sf_dir, "ledger_updates", build_writer)
    return ledger_with_filename_first(store.snapshot())


def stream_condition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published profile comparing healthy and faulty windows."""
    profiles_path = new_folder_path(spark, "profiles")

    def build_writer(windows_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        return publish_condition_profile(windows_df, profiles_path, checkpoint_path)

    _replay_table(spark, sf_dir, "signal_windows", build_writer)
    return read_latest_batch(spark, profiles_path).orderBy("label")


def stream_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each window's features once all of its samples have arrived from the data logger."""
    return _replay_to_parquet(spark, sf_dir, "signal_samples", live_window_features)


def stream_anomaly_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each window with the deployed detector as it completes and emit anomaly alerts."""
    detector = deployed_detector(spark, sf_dir)
    return _replay_to_parquet(
        spark,
        sf_dir,
        "signal_samples",
        lambda stream_df: live_alerts(stream_df, detector),
    )


def stream_energy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit the energy change between adjacent windows once both have arrived."""
    return _replay_to_parquet(spark, sf_dir, "signal_windows", live_energy_change)


def _replay_table(
    spark: SparkSession,
    sf_dir: str,
    table_name: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    work_dir = new_folder_path(spark, "stream")
    checkpoint_path = f"{work_dir}/checkpoint"
    replay(
        spark,
        sf_dir,
        table_name,
        REPLAY_GROUP_KEYS[table_name],
        lambda stream_df: build_writer(stream_df, checkpoint_path),
        work_dir,
    )


def _replay_to_parquet(
    spark: SparkSession,
    sf_dir: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    output_path = new_folder_path(spark, "stream-output")

    def build_writer(stream_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        return append_to(transform(stream_df), output_path, checkpoint_path)

    _replay_table(spark, sf_dir, table_name, build_writer)
    return spark.read.parquet(output_path)
