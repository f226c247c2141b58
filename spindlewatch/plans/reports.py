"""Reports on machine condition and load health.

Where possible, windows are aggregated per file before joining to the ledger. This avoids join skew
when one file accounts for a large share of all windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    isnotnull,
    min_by,
    struct,
    when,
)

from spindlewatch.functions.columns import percentage
from spindlewatch.operators.joins import merge_totals
from spindlewatch.operators.percentiles import estimated_percentiles, exact_percentiles
from spindlewatch.plans.energy import energy_change, high_energy_normal_windows
from spindlewatch.schemas import (
    EMPTY_ERROR,
    FAILED,
    FAULT,
    FEATURES,
    LOADED,
    TOO_SHORT_ERROR,
)
from spindlewatch.storage import save_all

BASELINE_FRACTIONS = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def write_standard_reports(
    windows: DataFrame, ledger: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the five standard reports under ``output_dir`` and return the saved DataFrames."""
    reports = {
        "condition_profile": condition_profile(windows),
        "fault_share_by_file": fault_share_by_file(windows, ledger),
        "high_energy_normal_windows": high_energy_normal_windows(windows, ledger),
        "energy_change": energy_change(windows),
        "load_health": load_health(ledger),
    }
    return save_all(reports, output_dir)


def condition_profile(windows: DataFrame) -> DataFrame:
    """Return the window count and mean kurtosis, crest factor and spectral energy per label."""
    return (
        windows.groupBy("label")
        .agg(
            count("*").alias("n_windows"),
            F.round(avg("kurtosis"), 3).alias("avg_kurtosis"),
            F.round(avg("crest_factor"), 3).alias("avg_crest_factor"),
            F.round(avg("spectral_energy"), 1).alias("avg_spectral_energy"),
        )
        .orderBy("label")
    )


def class_distribution(windows: DataFrame) -> DataFrame:
    """Return the window count per label, in descending order."""
    counts = windows.groupBy("label").agg(count("*").alias("n_windows"))
    return counts.orderBy(desc("n_windows"), "label")


def fault_share_by_file(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files with fault windows, ordered by descending fault percentage."""
    fault_count = col("fault_windows")
    total_count = col("total_windows")
    return (
        windows.groupBy("file_id")
        .agg(
            count_if(col("label") == FAULT).alias("fault_windows"),
            count("*").alias("total_windows"),
        )
        .where(fault_count > 0)
        .join(ledger, "file_id")
        .select("filename", "machine_condition", fault_count, total_count)
        .withColumn("fault_pct", percentage(fault_count, total_count))
        .orderBy(desc("fault_pct"), "filename")
    )


def load_health(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger's file, window and skipped counts by load status."""
    return (
        ledger.groupBy("load_status")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_windows").alias("total_windows"),
            F.sum("n_skipped").alias("total_skipped"),
        )
        .orderBy("load_status")
    )


def load_failures_by_reason(ledger: DataFrame) -> DataFrame:
    """Count failed files, and how many had loaded before, by error type and machine condition."""
    error = col("load_error")
    reason = (
        when(error == EMPTY_ERROR, "empty")
        .when(error == TOO_SHORT_ERROR, "too_short")
        .otherwise("other")
    )
    return (
        ledger.where(col("load_status") == FAILED)
        .groupBy(reason.alias("reason"), "machine_condition")
        .agg(
            count("*").alias("n_files"),
            count("loaded_at").alias("n_loaded_before"),
            count_distinct(error).alias("n_messages"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def store_totals(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row with the counts of loaded files and stored windows across all runs."""
    return merge_totals(
        ledger.agg(count_if(col("load_status") == LOADED).alias("files_loaded")),
        windows.agg(count("*").alias("total_windows")),
    )


def window_preview(windows: DataFrame, ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` windows, ordered by filename and window index.

    Only the first ``limit`` files that have windows can contribute, so only those are joined.
    """
    first_files = (
        ledger.join(windows.select("file_id").distinct(), "file_id")
        .select("file_id", "filename")
        .orderBy("filename")
        .limit(limit)
    )
    return (
        windows.join(broadcast(first_files), "file_id")
        .select("filename", "window_index", *FEATURES, "label")
        .orderBy("filename", "window_index")
        .limit(limit)
    )


def file_feature_summary(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return feature means, maxima and the highest-energy window index for each ledger file."""
    energy = col("spectral_energy")
    index = col("window_index")
    energy_desc_key = when(energy.isNotNull(), struct(-energy, index))
    file_stats = windows.groupBy("file_id").agg(
        count("*").alias("n_windows"),
        avg("rms").alias("avg_rms"),
        avg("kurtosis").alias("avg_kurtosis"),
        F.max("peak").alias("max_peak"),
        F.max(energy).alias("max_spectral_energy"),
        min_by(index, energy_desc_key).alias("loudest_window"),
    )
    files = ledger.select("file_id", "filename", "machine_condition")
    return files.join(file_stats, "file_id", "left").fillna({"n_windows": 0})


def peak_frequency_distribution(
    windows: DataFrame, ledger: DataFrame, band_hz: int = 250
) -> DataFrame:
    """Compute a histogram of peak frequencies for each sampling rate and label."""
    band_start = (floor(col("peak_freq") / band_hz) * band_hz).alias("band_start_hz")
    by_rate_and_label = Window.partitionBy("sampling_rate_hz", "label")
    return (
        windows.where(isnotnull("peak_freq"))
        .groupBy("file_id", "label", band_start)
        .count()
        .join(ledger, "file_id")
        .groupBy("sampling_rate_hz", "label", "band_start_hz")
        .agg(F.sum("count").alias("n_windows"), count("*").alias("n_files"))
        .withColumn(
            "share", col("n_windows") / F.sum("n_windows").over(by_rate_and_label)
        )
    )


def feature_percentiles(windows: DataFrame, exact: bool = True) -> DataFrame:
    """Compute percentiles of each feature per label, as baselines for alarm thresholds."""
    unpivoted = windows.unpivot(
        ["window_id", "label"], list(FEATURES), "feature", "value"
    )
    group_cols = ["label", "feature"]
    if exact:
        return exact_percentiles(
            unpivoted, "value", BASELINE_FRACTIONS, group_cols, position="window_id"
        )
    return estimated_percentiles(unpivoted, "value", BASELINE_FRACTIONS, group_cols)
