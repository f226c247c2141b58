"""Train and evaluate models on train/test splits of the windows."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from spindlewatch.functions.columns import has_all_features
from spindlewatch.models.detector import (
    CONTAMINATION,
    Detector,
    flag_anomalies,
    is_healthy,
    compute_score_threshold,
)
from spindlewatch.models.forest import fit_forest
from spindlewatch.models.locator import fit_locator
from spindlewatch.operators.joins import lookup_join
from spindlewatch.operators.metrics import classification_report
from spindlewatch.operators.sampling import (
    SAMPLE_FRACTION,
    SEED,
    exact_sample,
    split_by_file,
    train_test_split,
)
from spindlewatch.plans.catalogued import catalog_by_file
from spindlewatch.plans.dataset import build_dataset
from spindlewatch.plans.screening import confusion_counts, materialize_scores
from spindlewatch.schemas import FAULT, FEATURES, NORMAL, TEST, TRAIN
from spindlewatch.session import run_concurrently
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.files import FileSet
from spindlewatch.storage import materialize, save_all

log = logging.getLogger(__name__)


def fit_and_predict(
    windows: DataFrame,
    keys: Sequence[str],
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> tuple[Detector, DataFrame]:
    """Fit a detector on the normal windows of the train split, then score all windows.

    In the result, ``score`` and ``y_pred`` replace the feature columns.
    """
    is_normal_train = (col("split") == TRAIN) & is_healthy()
    nodes = materialize(fit_forest(windows.where(is_normal_train), keys, seed=seed))
    scored = materialize_scores(windows, nodes, *windows.drop(*FEATURES).columns)
    threshold = compute_score_threshold(scored.where(is_normal_train), contamination)
    return Detector(nodes, threshold), flag_anomalies(scored, threshold)


def detection_experiment(
    files: FileSet,
    output: str,
    spec: WindowSpec = DEFAULT_SPEC,
    fraction: float = SAMPLE_FRACTION,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Sample windows from raw recordings, then fit and test a detector on a label-stratified split.

    The detector, the split sizes and the test report are written under ``output``.
    Overlapping windows can leak between train and test; ``detection_by_file`` is the stricter test.
    """
    keys = ["path", "window_index"]
    windows = build_dataset(files, spec, catalog).labelled().drop("filename")
    sample = materialize(exact_sample(windows, keys, fraction, seed))
    split_df = train_test_split(sample, keys, stratify="label", seed=seed)
    detector, predictions = fit_and_predict(split_df, keys, contamination, seed)
    return _save_experiment_results(replace(detector, spec=spec), predictions, output)


def detection_by_file(
    windows: DataFrame,
    output: str,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> DataFrame:
    """Like ``detection_experiment``, but use all stored windows and hold out whole files."""
    split_df = split_by_file(windows, seed=seed)
    split_df = split_df.select("window_id", "file_id", "label", "split", *FEATURES)
    return _save_experiment_results(
        *fit_and_predict(split_df, ["window_id"], contamination, seed), output
    )


def limited_data_curve(
    windows: DataFrame, percentages: Sequence[int] = (3, 10, 30, 100), seed: int = SEED
) -> DataFrame:
    """Build a learning curve: fit and test a new detector on each percentage of stored windows."""
    keys = ["window_id"]
    is_test = col("split") == TEST

    def evaluate_sample(pct: int) -> DataFrame:
        sample = exact_sample(
            windows.select(*keys, "label", *FEATURES), keys, pct / 100, seed
        )
        split_df = train_test_split(sample, keys, stratify="label", seed=seed)
        _, predictions = fit_and_predict(split_df, keys, seed=seed)
        return predictions.agg(
            lit(pct).alias("sample_pct"),
            count("*").alias("n_sampled"),
            count_if(is_test).alias("n_test"),
            *confusion_counts(when(is_test, col("y_pred") == 1)),
            count_if(is_test & isnull("y_pred")).alias("n_unscored"),
        )

    results = run_concurrently(
        windows.sparkSession, *(partial(evaluate_sample, pct) for pct in percentages)
    )
    return reduce(DataFrame.unionByName, results)


def fault_location_experiment(
    windows: DataFrame,
    ledger: DataFrame,
    catalog: DataFrame,
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier to predict catalogued fault locations, with whole files held out.

    The model and the test report are written under ``output``.
    """
    is_normal = col("machine_condition") == NORMAL
    true_class = (
        when(is_normal, NORMAL).otherwise(col("fault_location")).alias("true_class")
    )
    labels = materialize(
        catalog_by_file(ledger, catalog).select("file_id", true_class).dropna()
    )
    labelled = lookup_join(
        windows.where(has_all_features()), labels, "file_id", "window_index"
    )
    labelled = labelled.select(
        "window_id", "file_id", "window_index", "true_class", *FEATURES
    )
    split_df = materialize(split_by_file(labelled, stratified=False, seed=seed))
    model = fit_locator(split_df.where(col("split") == TRAIN), seed)
    if model is None:
        predictions = split_df.withColumn("predicted_class", lit(None).cast("string"))
    else:
        model.save(f"{output}/model")
        predictions = model.transform(split_df)
    predictions = materialize(
        predictions.select(
            "window_id", "file_id", "true_class", "split", "predicted_class"
        )
    )
    report = _build_test_report(
        predictions, "fault_locator", col("true_class"), col("predicted_class")
    )
    report.write.parquet(f"{output}/report")
    return predictions


def _save_experiment_results(
    detector: Detector, predictions: DataFrame, output: str
) -> DataFrame:
    detector.save(f"{output}/model")
    predicted_class = when(col("y_pred") == 1, FAULT).when(col("y_pred") == 0, NORMAL)
    results = {
        "split_sizes": predictions.groupBy("split").count(),
        "report": _build_test_report(
            predictions, "isolation_forest", col("label"), predicted_class
        ),
    }
    log.info(
        "Windows per split: %s",
        dict(save_all(results, output)["split_sizes"].collect()),
    )
    return predictions


def _build_test_report(
    df: DataFrame, model_name: str, true_class: Column, predicted_class: Column
) -> DataFrame:
    test_df = df.where(col("split") == TEST).select(
        lit(model_name).alias("model_name"),
        true_class.alias("true_class"),
        predicted_class.alias("guessed_class"),
    )
    return classification_report(test_df)
