"""Apply a deployed isolation forest to stored windows and to raw recordings.

Scoring is expensive, so scores are materialized once and reused for ranking, counting and flagging.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from spindlewatch.models.detector import (
    CONTAMINATION,
    Detector,
    flag_anomalies,
    is_healthy,
    compute_score_threshold,
)
from spindlewatch.models.scoring import anomaly_score
from spindlewatch.operators.decoding import describe_files
from spindlewatch.operators.percentiles import exact_percentiles
from spindlewatch.operators.windows import unpack_features
from spindlewatch.plans.inventory import filter_recordings
from spindlewatch.schemas import FAULT, FEATURES
from spindlewatch.sources.files import FileSet
from spindlewatch.storage import materialize


def materialize_scores(
    windows: DataFrame, nodes: DataFrame, *keep_cols: str
) -> DataFrame:
    """Materialize each window's anomaly ``score`` along with ``keep_cols``."""
    return materialize(windows.select(*keep_cols, anomaly_score(nodes).alias("score")))


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions that count true and false positives and negatives."""
    is_fault = col("label") == FAULT
    return [
        count_if(is_fault & is_flagged).alias("true_positives"),
        count_if(is_fault & ~is_flagged).alias("false_negatives"),
        count_if(is_healthy() & is_flagged).alias("false_positives"),
        count_if(is_healthy() & ~is_flagged).alias("true_negatives"),
    ]


def flag_stored_windows(
    windows: DataFrame, nodes: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score all windows and flag anomalies using a threshold calibrated on the normal windows."""
    scored = materialize_scores(windows, nodes, "window_id", "file_id", "label")
    threshold = compute_score_threshold(scored.where(is_healthy()), contamination)
    y_true = (col("label") == FAULT).cast("int").alias("y_true")
    return flag_anomalies(scored, threshold).select(
        "window_id", "file_id", "score", y_true, "y_pred"
    )


def threshold_summary(
    windows: DataFrame,
    nodes: DataFrame,
    contamination: float = CONTAMINATION,
    exact: bool = True,
) -> DataFrame:
    """Return one row with the threshold and the counts of scored and flagged normal windows."""
    scored = materialize_scores(windows.where(is_healthy()), nodes)
    threshold = lit(compute_score_threshold(scored, contamination, exact)).cast(
        "double"
    )
    return scored.agg(
        count("score").alias("n_scored"),
        threshold.alias("threshold"),
        count_if(col("score") > threshold).alias("n_flagged"),
    )


def contamination_sweep(
    windows: DataFrame, nodes: DataFrame, percentages: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Return confusion counts for each contamination percentage, aggregated in a single pass."""
    scored = materialize_scores(windows, nodes, "label").where(isnotnull("score"))
    quantiles = {f"cut_{pct}": (100 - pct) / 100 for pct in percentages}
    thresholds = exact_percentiles(
        scored.where(is_healthy()), "score", quantiles
    ).first()

    def build_metrics(pct: int) -> Column:
        threshold = lit(thresholds[f"cut_{pct}"]).cast("double")
        return struct(
            lit(pct).alias("contamination_pct"),
            threshold.alias("threshold"),
            *confusion_counts((col("score") > threshold).eqNullSafe(True)),
        )

    return scored.agg(array(*map(build_metrics, percentages)).alias("rows")).select(
        inline("rows")
    )


def screen_files(files: FileSet, detector: Detector) -> DataFrame:
    """Return window counts, the maximum score and the first flagged window for each recording.

    Recordings that yield no windows are included with zero counts.
    """
    recordings = filter_recordings(files)
    windows = unpack_features(
        describe_files(recordings, detector.spec).select("path", *FEATURES)
    )
    is_flagged = col("y_pred") == 1
    file_stats = (
        detector.predict(windows)
        .groupBy("path")
        .agg(
            count("*").alias("n_windows"),
            count("score").alias("n_scored"),
            count_if(is_flagged).alias("n_flagged"),
            F.max("score").alias("max_score"),
            F.min(when(is_flagged, col("window_index"))).alias("first_flagged"),
        )
    )
    paths = recordings.listing().select("path")
    return paths.join(file_stats, "path", "left").fillna(
        0, ["n_windows", "n_scored", "n_flagged"]
    )
