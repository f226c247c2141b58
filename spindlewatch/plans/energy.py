"""Reports on spectral energy outliers in stored windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
)

from spindlewatch.operators.joins import lookup_join
from spindlewatch.operators.percentiles import exact_percentiles, compute_percentile
from spindlewatch.operators.sequences import (
    INT_LEVELS,
    merge_adjacent_spans,
    with_previous_value,
)
from spindlewatch.schemas import NORMAL

HIGH_ENERGY_QUANTILE = 0.95
ENERGY_COLUMN = "spectral_energy"


def energy_change(windows: DataFrame) -> DataFrame:
    """Compute the energy delta from the previous stored window, sorted by file and window index."""
    return with_previous_value(
        windows, "file_id", "window_index", ENERGY_COLUMN
    ).select(
        "file_id",
        "window_index",
        ENERGY_COLUMN,
        (col(ENERGY_COLUMN) - col("previous")).alias("energy_delta"),
    )


def largest_energy_jumps(
    windows: DataFrame, ledger: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each file's ``top_n`` energy changes, ranked by absolute value.

    Spark applies the rank limit within each partition before shuffling by file.
    """
    rank_spec = Window.partitionBy("file_id").orderBy(
        F.abs("energy_delta").desc(), "window_index"
    )
    return (
        energy_change(windows)
        .where(isnotnull("energy_delta"))
        .withColumn("jump_rank", row_number().over(rank_spec))
        .where(col("jump_rank") <= top_n)
        .join(ledger, "file_id")
        .select("file_id", "jump_rank", "filename", "window_index", "energy_delta")
    )


def high_energy_windows(
    windows: DataFrame,
    ledger: DataFrame,
    quantile: float = HIGH_ENERGY_QUANTILE,
    exact: bool = True,
) -> DataFrame:
    """Return normal windows strictly above ``threshold``, the ``quantile`` of normal energies."""
    filenames = ledger.select("file_id", "filename")
    return lookup_join(
        _high(windows, quantile, exact), filenames, "file_id", "window_index"
    ).select("window_id", "filename", "window_index", ENERGY_COLUMN, "threshold")


def high_energy_normal_windows(
    windows: DataFrame,
    ledger: DataFrame,
    quantile: float = HIGH_ENERGY_QUANTILE,
    limit: int = 20,
) -> DataFrame:
    """Return the top ``high_energy_windows`` by energy, which may be faults mislabelled as normal.

    The quantile value is never computed. An energy exceeds it if the number of smaller values
    exceeds the quantile's rank, and a single pass gives that count for the top few energies.
    """
    energy = col(ENERGY_COLUMN)
    normal = windows.where((col("label") == NORMAL) & energy.isNotNull())
    top = [
        row[0] for row in normal.select(energy).orderBy(energy.desc()).take(limit)
    ] or [0.0]
    n, n_below_top = normal.agg(count("*"), count_if(energy < top[-1])).first()
    n_below = {value: n - rank for rank, value in enumerate(top, start=1)} | {
        top[-1]: n_below_top
    }
    min_energy = min(
        (value for value in top if n_below[value] > quantile * (n - 1)), default=None
    )
    sort_order = [energy.desc(), "window_id"]
    outliers = normal.where(energy >= lit(min_energy)).orderBy(sort_order).limit(limit)
    with_filenames = ledger.select("file_id", "filename").join(
        broadcast(outliers), "file_id"
    )
    ranked = with_filenames.orderBy(sort_order).limit(limit)
    return ranked.select("window_id", "filename", "window_index", energy)


def high_energy_runs(
    windows: DataFrame, quantile: float = HIGH_ENERGY_QUANTILE
) -> DataFrame:
    """Merge consecutive high-energy normal windows into runs, so each event is reported once."""
    index = col("window_index")
    spans = _high(windows, quantile).select(
        "file_id", index.alias("first"), index.alias("last"), ENERGY_COLUMN
    )
    return merge_adjacent_spans(
        spans, "file_id", [F.max(ENERGY_COLUMN).alias(ENERGY_COLUMN)], INT_LEVELS
    ).select(
        "file_id",
        col("first").alias("first_window"),
        col("last").alias("last_window"),
        (col("last").cast("long") - col("first") + 1).alias("n_windows"),
        col(ENERGY_COLUMN).alias("max_energy"),
    )


def per_file_energy_outliers(windows: DataFrame) -> DataFrame:
    """Return the windows whose energy is strictly above their file's 95th percentile."""
    energies = windows.select(
        "window_id", "file_id", "window_index", ENERGY_COLUMN
    ).dropna(subset=ENERGY_COLUMN)
    thresholds = exact_percentiles(
        energies,
        ENERGY_COLUMN,
        {"p95_energy": HIGH_ENERGY_QUANTILE},
        ["file_id"],
        position="window_index",
    )
    return (
        lookup_join(energies, thresholds.drop("n_values"), "file_id", "window_index")
        .where(col(ENERGY_COLUMN) > col("p95_energy"))
        .select(*energies.columns, "p95_energy")
    )


def _high(windows: DataFrame, quantile: float, exact: bool = True) -> DataFrame:
    normal = windows.where(col("label") == NORMAL)
    threshold = lit(compute_percentile(normal, ENERGY_COLUMN, quantile, exact)).cast(
        "double"
    )
    return normal.where(col(ENERGY_COLUMN) > threshold).withColumn(
        "threshold", threshold
    )
