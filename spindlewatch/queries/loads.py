"""Queries that create, load, update, validate or export a store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spindlewatch import cli
from spindlewatch.operators import validation
from spindlewatch.operators.joins import lookup_join
from spindlewatch.plans import upkeep
from spindlewatch.plans.ingest import LoadOptions, State, ingest, stage_load
from spindlewatch.plans.reports import write_standard_reports
from spindlewatch.queries.inputs import (
    RUN_TIME,
    catalog,
    copy_store,
    create_empty_store,
    ledger,
    raw_files,
    windows,
)
from spindlewatch.schemas import FEATURES
from spindlewatch.sources.database import Database
from spindlewatch.sources.sqlite import new_database_url, open_database
from spindlewatch.sources.tables import read_table, table_path
from spindlewatch.storage import materialize, new_folder_path
from spindlewatch.store import Store

log = logging.getLogger(__name__)

OPTIONS = LoadOptions(run_time=RUN_TIME)
DATABASE_SETTING = "spark.spindlewatch.database.url"


def store_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a store, register the catalog, rerun ``create`` and return the ledger."""
    store = create_empty_store(spark)
    upkeep.register_recordings(catalog(spark, sf_dir), store, RUN_TIME)
    return ledger_with_filename_first(store.create().snapshot())


def ingest_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all recordings into an empty store and return the stored windows."""
    state = ingest(raw_files(spark, sf_dir), create_empty_store(spark), OPTIONS)
    return windows_with_file_info(state).drop("load_status")


def ingest_with_catalog_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an initial load with catalog labels and return the ledger.

    The catalog identifies faults that cannot be inferred from numeric filenames.
    """
    options = LoadOptions(run_time=RUN_TIME, catalog=catalog(spark, sf_dir))
    return ledger_with_totals(
        ingest(raw_files(spark, sf_dir), create_empty_store(spark), options)
    )


def ingest_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only new, pending or failed recordings and return the ledger."""
    state = ingest(raw_files(spark, sf_dir), copy_store(spark, sf_dir), OPTIONS)
    return ledger_with_totals(state)


def ingest_full_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload all recordings and return the ledger. Files that fail keep their existing windows."""
    state = ingest(
        raw_files(spark, sf_dir), copy_store(spark, sf_dir), OPTIONS, full_reload=True
    )
    return ledger_with_totals(state)


def store_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full reload, compact the store to cluster windows by file, and return all windows."""
    store = copy_store(spark, sf_dir)
    ingest(raw_files(spark, sf_dir), store, OPTIONS, full_reload=True)
    return windows_with_file_info(store.compact())


def ingest_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a load interrupted before the ledger write, restart it and return all windows."""
    interrupted_store = copy_store(spark, sf_dir)
    stage_load(raw_files(spark, sf_dir), interrupted_store, OPTIONS)
    reopened_store = Store(spark, interrupted_store.root)
    return windows_with_file_info(
        ingest(raw_files(spark, sf_dir), reopened_store, OPTIONS)
    )


def ingest_entry_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full reload through the CLI with 1024-sample windows at 48 kHz; return the totals."""
    location_args = ["--data-table", table_path(sf_dir, "raw_files")]
    location_args += ["--store", copy_store(spark, sf_dir).root]
    load_args = [
        "--window-size=1024",
        "--stride=256",
        "--sampling-rate=48000",
        "--full-reload",
    ]
    return cli.run(
        spark,
        ["ingest", *location_args, *load_args, "--run-time", RUN_TIME.isoformat()],
    )


def ingest_and_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load incrementally, write the five standard reports and return the condition profile."""
    state = ingest(raw_files(spark, sf_dir), copy_store(spark, sf_dir), OPTIONS)
    reports = write_standard_reports(
        state.windows(), state.ledger(), new_folder_path(spark, "reports")
    )
    return reports["condition_profile"].orderBy("label")


def ledger_update_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status update values that violate ledger constraints."""
    return validation.find_entry_violations(
        read_table(spark, sf_dir, "ledger_updates"), "update_id"
    )


def ledger_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the valid status updates and return the resulting ledger."""
    updates = read_table(spark, sf_dir, "ledger_updates")
    rejects_dir = new_folder_path(spark, "rejected-reports")
    return ledger_with_filename_first(
        upkeep.merge_status_reports(updates, copy_store(spark, sf_dir), rejects_dir)
    )


def staged_window_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all store constraint violations in the staged windows."""
    staged = read_table(spark, sf_dir, "staged_windows")
    return validation.find_staged_violations(staged, ledger(spark, sf_dir))


def replace_file_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each file's windows with its latest valid batch and return all windows."""
    store = copy_store(spark, sf_dir)
    staged = read_table(spark, sf_dir, "staged_windows")
    applied_batches = upkeep.replace_windows(
        staged, store, new_folder_path(spark, "rejected-batches"), RUN_TIME
    )
    return lookup_join(
        store.snapshot().windows(), applied_batches, "file_id", "window_index", "left"
    ).select("file_id", "window_index", "window_id", *FEATURES, "label", "batch_id")


def ledger_window_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the ledger with the stored windows to detect interrupted loads and stale data."""
    return upkeep.reconcile(ledger(spark, sf_dir), windows(spark, sf_dir))


def store_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report violating rows per constraint in a restored copy before it is used as a store."""
    restored_tables = (
        read_table(spark, sf_dir, name)
        for name in ("restored_files", "restored_windows")
    )
    return validation.audit_integrity(*restored_tables)


def ingest_to_database(
    spark: SparkSession, sf_dir: str, url: str | None = None
) -> DataFrame:
    """Export the store to a relational database, load incrementally and return its ledger."""
    database = _populate_database(spark, sf_dir, url)
    location_args = [
        "--data-table",
        table_path(sf_dir, "raw_files"),
        "--db-url",
        database.url,
    ]
    totals = cli.run(
        spark, ["ingest", *location_args, "--run-time", RUN_TIME.isoformat()]
    )
    log.info("Totals of the load: %s", totals.first())
    return ledger_with_totals(database)


def database_export(
    spark: SparkSession, sf_dir: str, url: str | None = None
) -> DataFrame:
    """Export the store to a relational database and read back the windows with their filenames.

    Connects to ``url``, falling back to ``spark.spindlewatch.database.url``. If neither is set,
    creates a SQLite file in the cluster's shared directory.
    """
    database = _populate_database(spark, sf_dir, url)
    filenames = materialize(database.ledger().select("file_id", "filename"))
    return lookup_join(
        database.windows(), filenames, "file_id", "window_index", "left"
    ).select(
        "window_id",
        "file_id",
        "filename",
        "window_index",
        *FEATURES,
        "label",
        "created_at"
    )


def ledger_with_filename_first(state: State) -> DataFrame:
    """Return the ledger with ``filename`` as the first column."""
    entries = state.ledger()
    return entries.select("filename", *entries.drop("filename").columns)


def ledger_with_totals(state: State) -> DataFrame:
    return upkeep.with_stored_totals(ledger_with_filename_first(state), state.windows())


def windows_with_file_info(state: State) -> DataFrame:
    """Return the windows joined with their filename and load status."""
    file_info = state.ledger().select("file_id", "filename", "load_status")
    return lookup_join(
        state.windows(), file_info, "file_id", "window_index", "left"
    ).select(
        "filename",
        "window_index",
        "window_id",
        "file_id",
        "load_status",
        *FEATURES,
        "label"
    )


def _populate_database(spark: SparkSession, sf_dir: str, url: str | None) -> Database:
    url = url or spark.conf.get(DATABASE_SETTING, None) or new_database_url(spark)
    database = open_database(spark, url)
    database.export_store(ledger(spark, sf_dir), windows(spark, sf_dir))
    return database
