"""Store maintenance: updates made outside of ingestion, and consistency checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from spindlewatch.operators.joins import lookup_join
from spindlewatch.operators.ledger import resolve_status_updates
from spindlewatch.operators.validation import (
    validate_window_batches,
    find_entry_violations,
)
from spindlewatch.schemas import LOADED
from spindlewatch.storage import materialize
from spindlewatch.store import Snapshot, Store


def register_recordings(
    catalog: DataFrame, store: Store, run_time: datetime | None = None
) -> Snapshot:
    """Insert catalog recordings missing from the ledger as pending entries with default values."""
    ledger = store.create().publish().ledger()
    new_entries = catalog.select("filename", "machine_condition").join(
        ledger, "filename", "left_anti"
    )
    return store.commit(entries=new_entries, run_time=run_time)


def merge_status_reports(
    updates: DataFrame, store: Store, rejects_dir: str | None = None
) -> Snapshot:
    """Upsert valid status updates into the ledger; write violations to ``rejects_dir`` if set."""
    if rejects_dir:
        find_entry_violations(updates, "update_id").write.parquet(rejects_dir)
    return store.commit(
        entries=resolve_status_updates(updates, store.publish().entries())
    )


def replace_windows(
    staged: DataFrame, store: Store, rejects_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Replace each file's windows with its latest valid batch; return ``file_id`` and ``batch_id``.

    One invalid row rejects the whole batch. Rejected batches are written to ``rejects_dir`` with
    the rules they violate. The ledger is not modified.
    """
    batches = materialize(
        validate_window_batches(staged, store.publish().ledger(), batch="batch_id")
    )
    is_valid = array_size("broken_rules") == 0
    batches.where(~is_valid).write.parquet(rejects_dir)
    latest_batches = (
        batches.where(is_valid)
        .groupBy("filename", "file_id")
        .agg(F.max("batch_id").alias("batch_id"))
    )
    join_keys = ["filename", "batch_id"]
    windows = lookup_join(
        staged, latest_batches.select(*join_keys), join_keys, "row_id", "left_semi"
    )
    store.commit(windows=windows, run_time=run_time)
    return latest_batches.select("file_id", "batch_id")


def with_stored_totals(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each file's ``stored_windows`` count and total ``stored_energy`` to the ledger."""
    totals = windows.groupBy("file_id").agg(
        count("*").alias("stored_windows"),
        F.sum("spectral_energy").alias("stored_energy"),
    )
    return (
        ledger.join(totals, "file_id", "left")
        .fillna({"stored_windows": 0})
        .select(*ledger.columns, "stored_windows", "stored_energy")
    )


def reconcile(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare each ledger entry with its stored windows and report the first failed check."""
    label_stats = windows.groupBy("file_id", "label").agg(
        count("*").alias("n"),
        F.min("window_index").alias("lowest"),
        F.max("window_index").alias("highest"),
    )
    stored_count = coalesce(F.sum("n"), lit(0))
    mislabelled_count = when(
        col("label") != col("machine_condition"), col("n")
    ).otherwise(0)
    is_loaded = col("load_status") == LOADED
    finding = (
        when(~is_loaded & (stored_count > 0), "stale_windows")
        .when(is_loaded & (stored_count == 0), "no_windows")
        .when(stored_count != col("n_windows"), "count_differs")
        .when(
            (F.min("lowest") != 0) | (F.max("highest") != stored_count - 1),
            "index_gaps",
        )
        .otherwise("ok")
    )
    return (
        ledger.join(label_stats, "file_id", "left")
        .groupBy("file_id", "filename", "load_status", "n_windows")
        .agg(
            stored_count.alias("stored_windows"),
            F.sum(mislabelled_count).alias("other_label_windows"),
            finding.alias("finding"),
        )
    )
