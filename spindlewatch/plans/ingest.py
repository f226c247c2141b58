"""Load recordings into the store, or into a relational database with the same two tables.

The store keys files by filename only. When several paths share a filename, the result is the same
as processing them sequentially in path order, although they are decoded in parallel.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from spindlewatch.functions.columns import time_literal
from spindlewatch.functions.labels import label_from_name
from spindlewatch.functions.paths import get_filename
from spindlewatch.operators.decoding import describe_files, with_outcome
from spindlewatch.operators.joins import merge_totals
from spindlewatch.operators.ledger import plan_incremental_load
from spindlewatch.plans.inventory import filter_recordings
from spindlewatch.schemas import FAILED, FEATURES, LOADED
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.database import Database
from spindlewatch.sources.files import FileSet
from spindlewatch.storage import materialize, working_scope
from spindlewatch.store import Snapshot, Store

Target = Store | Database
State = Snapshot | Database


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. A file's condition in ``catalog`` overrides its filename-derived label."""

    spec: WindowSpec = DEFAULT_SPEC
    run_time: datetime | None = None
    catalog: DataFrame | None = None


DEFAULT_OPTIONS = LoadOptions()


def ingest(
    files: FileSet,
    store: Target,
    options: LoadOptions = DEFAULT_OPTIONS,
    full_reload: bool = False,
) -> State:
    """Load new, pending and failed recordings (all with ``full_reload``) and return the new state.

    A file that fails to load is marked as failed and keeps the windows from its last successful
    load. Ledger entries for files no longer in the source directory are left unchanged.
    """
    stage_load(files, store, options, full_reload)
    return store.publish()


@working_scope()
def stage_load(
    files: FileSet,
    store: Target,
    options: LoadOptions = DEFAULT_OPTIONS,
    full_reload: bool = False,
) -> None:
    """Run the staging phase of ``ingest``: write the windows without updating the ledger.

    If an earlier run stopped after staging, its data is published first and not reprocessed.
    """
    ledger = store.create().publish().ledger()
    to_load = filter_recordings(files)
    if not full_reload and not ledger.where(col("load_status") == LOADED).isEmpty():
        to_load = to_load.among(
            plan_incremental_load(to_load.listing(), ledger).where(
                col("action") != "skip"
            )
        )
    decoded = _decode_recordings(to_load, options.spec)
    _stage_load(
        store, decoded, _resolve_file_outcomes(decoded, last_wins=full_reload), options
    )


@working_scope()
def ingest_arrivals(
    files: FileSet, store: Store, options: LoadOptions = DEFAULT_OPTIONS
) -> Snapshot:
    """Load one batch of files. The load is idempotent and independent of batch order.

    Each filename resolves to its lowest path that loads successfully, or its highest path if all
    fail, exactly as if all batches had been loaded at once.
    """
    entries = store.create().publish().entries()
    existing = entries.select(
        "filename",
        (col("load_status") == LOADED).alias("settled"),
        col("source_path").alias("holder"),
    )
    path = col("source_path")
    existing_path = col("holder")
    is_loaded = col("load_status") == LOADED
    should_upsert = when(col("settled"), is_loaded & (path < existing_path)).otherwise(
        is_loaded | existing_path.isNull() | (path > existing_path)
    )
    decoded = _decode_recordings(filter_recordings(files), options.spec)
    outcomes = _resolve_file_outcomes(decoded, last_wins=False).join(
        existing, "filename", "left"
    )
    _stage_load(store, decoded, outcomes.where(should_upsert), options)
    return store.publish()


def run_totals(files: FileSet, previous_max_id: int, state: State) -> DataFrame:
    """Return a one-row summary of the recordings found, store totals and windows added by a run."""
    status = col("load_status")
    is_new = col("window_id") > previous_max_id
    return merge_totals(
        filter_recordings(files).listing().agg(count("*").alias("files_found")),
        state.ledger().agg(
            count_if(status == LOADED).alias("files_loaded"),
            count_if(status == FAILED).alias("files_failed"),
        ),
        state.windows().agg(
            count("*").alias("total_windows"),
            count_if(is_new).alias("new_windows"),
            avg(when(is_new, col("peak_freq"))).alias("new_avg_peak_freq"),
            avg(when(is_new, col("spectral_energy"))).alias("new_avg_energy"),
        ),
    )


def _decode_recordings(recordings: FileSet, spec: WindowSpec) -> DataFrame:
    """Decode each file exactly once, into a row with its outcome and its packed features."""
    return materialize(with_outcome(describe_files(recordings, spec), spec))


def _resolve_file_outcomes(decoded: DataFrame, last_wins: bool) -> DataFrame:
    """Resolve each filename's ledger outcome and the source path of its windows (``supplier``)."""
    outcome = struct(
        col("path").alias("source_path"), "load_status", "load_error", "n_windows"
    )
    loaded_outcome = when(col("load_status") == LOADED, outcome)
    window_source = F.max(loaded_outcome) if last_wins else F.min(loaded_outcome)
    ledger_outcome = (
        F.max(outcome) if last_wins else coalesce(window_source, F.max(outcome))
    )
    return (
        decoded.groupBy(get_filename("path").alias("filename"))
        .agg(
            ledger_outcome.alias("recorded"),
            window_source["source_path"].alias("supplier"),
        )
        .select("filename", "recorded.*", "supplier")
    )


def _stage_load(
    store: Target, decoded: DataFrame, outcomes: DataFrame, options: LoadOptions
) -> None:
    run_time = options.run_time or datetime.now(UTC)
    condition = label_from_name("filename")
    if options.catalog is not None:
        catalog_labels = options.catalog.select(
            "filename", col("machine_condition").alias("listed_as")
        )
        outcomes = outcomes.join(catalog_labels, "filename", "left")
        condition = coalesce("listed_as", condition)
    entries = materialize(
        outcomes.withColumns(
            {
                "machine_condition": condition,
                "sampling_rate_hz": lit(options.spec.rate_hz),
                "loaded_at": when(isnotnull("supplier"), time_literal(run_time)),
            }
        )
    )
    window_sources = entries.select(
        col("supplier").alias("path"),
        "filename",
        col("machine_condition").alias("label"),
    )
    windows = (
        decoded.select("path", *FEATURES).join(window_sources, "path").drop("path")
    )
    store.stage(entries, windows, run_time)
