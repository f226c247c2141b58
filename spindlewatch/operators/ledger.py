"""Ledger upsert logic for file loads and status reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spindlewatch.operators.joins import match_by_filename
from spindlewatch.operators.sequences import generate_surrogate_key
from spindlewatch.operators.validation import is_valid_entry
from spindlewatch.schemas import LEDGER_SCHEMA, LEDGER_DEFAULTS, LOADED, STATUS_COLUMNS

# Stored entries also track provenance: the source path of the load and status report metadata.
# This is enough state to merge late-arriving data correctly.
PROVENANCE_SCHEMA = (
    "source_path string, last_report struct<reported_at: timestamp_ntz, update_id: bigint>, "
    "reported_loaded_at timestamp_ntz, opened_by_report boolean"
)
ENTRY_SCHEMA = f"{LEDGER_SCHEMA}, {PROVENANCE_SCHEMA}"


def with_defaults(entries: DataFrame) -> DataFrame:
    """Conform entries to ``ENTRY_SCHEMA``. Defaults fill missing columns but don't replace nulls."""
    missing_cols = LEDGER_DEFAULTS.keys() - set(entries.columns)
    filled = entries.withColumns(
        {name: lit(LEDGER_DEFAULTS[name]) for name in missing_cols}
    )
    return filled.to(StructType.fromDDL(ENTRY_SCHEMA))


def prepare_upsert(
    entries: DataFrame, ledger: DataFrame, last_file_id: int, now: Column
) -> DataFrame:
    """Prepare ``entries`` for an upsert into the current ledger.

    An existing filename keeps its ``file_id``, and its ``created_at`` and ``loaded_at`` unless the
    incoming entry sets them. A new filename is assigned an id greater than ``last_file_id``.
    """
    existing = ledger.select(
        "filename", struct("file_id", "created_at", "loaded_at").alias("old")
    )
    new_id = generate_surrogate_key(
        last_file_id, spread=["filename"], order=["filename"]
    )
    return (
        with_defaults(entries)
        .join(existing, "filename", "left")
        .withColumns(
            {
                "file_id": coalesce("old.file_id", new_id),
                "created_at": coalesce("created_at", "old.created_at", now),
                "loaded_at": coalesce("loaded_at", "old.loaded_at"),
            }
        )
        .drop("old")
    )


def resolve_status_updates(updates: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Resolve valid status reports into ledger entries, unaffected by batching or duplicates.

    The latest report by ``reported_at``, then ``update_id``, determines a file's status. Older
    reports still contribute to ``loaded_at`` and, if a report created the entry, to ``created_at``.
    """
    reported_at = col("reported_at")
    ordering_key = struct(reported_at, "update_id")
    incoming = (
        updates.where(is_valid_entry())
        .groupBy("filename")
        .agg(
            F.max(struct(ordering_key.alias("last_report"), *STATUS_COLUMNS)).alias(
                "new"
            ),
            F.min(reported_at).alias("first_heard"),
            F.max(when(col("load_status") == LOADED, reported_at)).alias(
                "last_success"
            ),
        )
    )
    existing = stored_entries.select(
        "filename",
        struct("last_report", *STATUS_COLUMNS).alias("old"),
        "created_at",
        "source_path",
        "reported_loaded_at",
        "opened_by_report",
    )
    is_late = col("old.last_report") > col("new.last_report")
    created_by_report = isnull("old") | col("opened_by_report")
    last_loaded_at = greatest("reported_loaded_at", "last_success")
    return (
        incoming.join(existing, "filename", "left")
        .withColumn("status", when(is_late, col("old")).otherwise(col("new")))
        .select(
            "filename",
            "status.*",
            when(created_by_report, least("created_at", "first_heard")).alias(
                "created_at"
            ),
            last_loaded_at.alias("loaded_at"),
            "source_path",
            last_loaded_at.alias("reported_loaded_at"),
            created_by_report.alias("opened_by_report"),
        )
    )


def plan_incremental_load(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign each path an incremental load action: ``new``, ``retry`` or ``skip``."""
    status = col("load_status")
    action = (
        when(status.isNull(), "new").when(status == LOADED, "skip").otherwise("retry")
    )
    return match_by_filename(
        paths, ledger.select("filename", "file_id", status)
    ).select("path", "filename", action.alias("action"), "file_id")
