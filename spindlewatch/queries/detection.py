"""Queries that sample and split windows, fit and apply detectors, and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.models.detector import is_healthy
from spindlewatch.models.forest import fit_forest
from spindlewatch.operators import metrics, sampling
from spindlewatch.plans import catalogued, experiments, screening
from spindlewatch.queries.inputs import (
    catalog,
    deployed_detector,
    forest,
    ledger,
    raw_files,
    windows,
)
from spindlewatch.sources.tables import read_table
from spindlewatch.storage import new_folder_path, save


def seeded_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible, exact-size random sample of 30% of the windows."""
    sampled = sampling.exact_sample(windows(spark, sf_dir), ["window_id"])
    return sampled.select("window_id", "file_id", "window_index", "label")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the windows, stratified by label."""
    split_df = sampling.train_test_split(
        windows(spark, sf_dir), ["window_id"], stratify="label"
    )
    return split_df.select("window_id", "file_id", "label", "split")


def split_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an 80/20 train/test split by file, to prevent leakage from overlapping windows."""
    split_df = sampling.split_by_file(windows(spark, sf_dir))
    return split_df.select("window_id", "file_id", "label", "split")


def forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an isolation forest on the normal windows, then save and return its nodes."""
    nodes = fit_forest(windows(spark, sf_dir).where(is_healthy()), ["window_id"])
    return save(nodes, new_folder_path(spark, "forest"))


def forest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deployed forest's score and prediction for each stored window."""
    return screening.flag_stored_windows(windows(spark, sf_dir), forest(spark, sf_dir))


def forest_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the score threshold exceeded by 5% of the normal windows."""
    return screening.threshold_summary(windows(spark, sf_dir), forest(spark, sf_dir))


def forest_threshold_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ``forest_threshold`` using a quantile sketch."""
    return screening.threshold_summary(
        windows(spark, sf_dir), forest(spark, sf_dir), exact=False
    )


def contamination_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare false positives and true positives across contamination levels."""
    return screening.contamination_sweep(windows(spark, sf_dir), forest(spark, sf_dir))


def detection_by_fault_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the deployed forest's detections by fault location and size."""
    return catalogued.detection_by_fault_type(
        forest_scores(spark, sf_dir), ledger(spark, sf_dir), catalog(spark, sf_dir)
    )


def score_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score raw recordings with the deployed detector and summarize anomalies per file."""
    return screening.screen_files(
        raw_files(spark, sf_dir), deployed_detector(spark, sf_dir)
    )


def fault_detection_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run detection end to end on raw recordings: sample, split, fit on normal windows and test."""
    output_dir = new_folder_path(spark, "experiment")
    return experiments.detection_experiment(raw_files(spark, sf_dir), output_dir)


def fault_detection_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a detector and return its predictions on held-out files."""
    return experiments.detection_by_file(
        windows(spark, sf_dir), new_folder_path(spark, "experiment")
    )


def limited_data_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a learning curve on 3% to 100% of the windows to assess how much data is needed."""
    return experiments.limited_data_curve(windows(spark, sf_dir))


def fault_location_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify windows of catalog recordings as healthy, inner race, ball or outer race."""
    return experiments.fault_location_experiment(
        windows(spark, sf_dir),
        ledger(spark, sf_dir),
        catalog(spark, sf_dir),
        new_folder_path(spark, "experiment"),
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each evaluated model."""
    return metrics.classification_report(_read_distinct_predictions(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and save the confusion matrix for each evaluated model."""
    return save(
        metrics.confusion_matrix(_read_distinct_predictions(spark, sf_dir)),
        new_folder_path(spark, "confusion"),
    )


def top_k_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute top-1 and top-5 accuracy for each evaluated classifier."""
    ranked = metrics.rank_true_class(read_table(spark, sf_dir, "eval_items"))
    return metrics.top_k_accuracy(
        ranked.select("eval_id", "model_name", "rank").distinct()
    )


def _read_distinct_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``eval_items`` without the ``scores`` column and deduplicate the rows."""
    return read_table(spark, sf_dir, "eval_items").drop("scores").distinct()
