"""Tests for isolation forests, anomaly thresholds and detection experiments."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from spindlewatch.models.detector import Detector
from spindlewatch.models.forest import fit_forest, sample_rows_per_tree
from spindlewatch.models.locator import fit_locator
from spindlewatch.models.scoring import anomaly_score
from spindlewatch.plans import experiments
from spindlewatch.queries import analysis, detection, streams
from spindlewatch.schemas import FEATURES
from spindlewatch.storage import materialize, materialize_with_metrics
from tests.support import naive
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    collect_rows,
    read_stored_rows,
)

KEYS = ["window_id"]


def windows_from_features(spark, feature_matrix):
    rows = [
        {"window_id": i, "label": "normal", **dict(zip(FEATURES, vector))}
        for i, vector in enumerate(np.asarray(feature_matrix).tolist())
    ]
    return make_dataframe(spark, "signal_windows", rows)


def random_features(n, seed=0):
    return np.random.default_rng(seed).normal(size=(n, len(FEATURES)))


def assert_flags_match_training_threshold(rows):
    scored = [row for row in rows if row["score"] is not None]
    train_rows = [
        row for row in scored if (row["split"], row["label"]) == ("train", "normal")
    ]
    threshold = np.quantile([row["score"] for row in train_rows], 0.95)
    assert all(row["y_pred"] == (row["score"] > threshold) for row in scored)
    assert all(row["y_pred"] is None for row in rows if row["score"] is None)


def assert_near_rank(estimate, values, quantile):
    values = np.array(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@pytest.mark.parametrize("n", [2, 5, 256, 3000])
def test_trees_are_well_formed(spark, n):
    nodes = collect_rows(
        fit_forest(windows_from_features(spark, random_features(n)), KEYS)
    )
    sizes = {(node["tree_index"], node["slot"]): node["n_rows"] for node in nodes}
    assert [sizes[tree, 1] for tree in range(100)] == [min(n, 256)] * 100
    for node in nodes:
        tree, slot = node["tree_index"], node["slot"]
        at_max_depth = slot.bit_length() - 1 == math.ceil(math.log2(min(n, 256)))
        is_leaf = at_max_depth or node["n_rows"] == 1
        assert (node["feature"] is None) == (node["split_value"] is None) == is_leaf
        child_sizes = [sizes.get((tree, 2 * slot + side), 0) for side in (0, 1)]
        assert sum(child_sizes) == (0 if is_leaf else node["n_rows"])
        assert is_leaf or min(child_sizes) > 0


def test_tree_samples_are_full_size_and_span_large_table(spark):
    features = [col("id").cast("double").alias(name) for name in FEATURES]
    roots_df = fit_forest(spark.range(2_000_000).select("id", *features), ["id"]).where(
        "slot = 1"
    )
    sizes, splits = zip(*roots_df.select("n_rows", "split_value").collect())
    assert sizes == (256,) * 100
    assert min(splits) < 200_000 and max(splits) > 1_800_000


def test_identical_rows_and_constant_features_are_never_split(spark):
    features = np.ones((40, len(FEATURES)))
    features[:20, FEATURES.index("peak")] = np.nextafter(1, 2)
    nodes_df = (
        fit_forest(windows_from_features(spark, features), KEYS)
        .drop("tree_index")
        .distinct()
    )
    leaves = [(slot, None, None, 20) for slot in (2, 3)]
    assert sorted(nodes_df.collect()) == [(1, "peak", 1.0, 40), *leaves]


def test_forest_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = windows_from_features(spark, random_features(1000))
    forest = set(fit_forest(df, KEYS).collect())
    assert forest == set(
        fit_forest(df.orderBy(desc("rms")).repartition(5), KEYS).collect()
    )
    assert forest != set(fit_forest(df, KEYS, seed=1).collect())


def test_scores_are_null_with_fewer_than_two_complete_rows(spark):
    df = windows_from_features(spark, [[1.0] * 8, [None] + [2.0] * 7])
    predictions_df = Detector.fit(df, KEYS).predict(df)
    assert predictions_df.select("score", "y_pred").collect() == [(None, None)] * 2


def test_saved_detector_flags_contamination_fraction_and_all_outliers(spark, tmp_path):
    normal_df = windows_from_features(spark, random_features(2000))
    Detector.fit(normal_df, KEYS).save(str(tmp_path))
    detector = Detector.load(spark, str(tmp_path))
    assert detector.predict(normal_df).where("y_pred = 1").count() == 100
    flagged_df = detector.predict(
        windows_from_features(spark, random_features(50, seed=1) + 8)
    ).where("y_pred = 1")
    assert flagged_df.count() == 50
    assert get_executed_plan(flagged_df).count("ArrowEvalPython") == 1


def test_ties_go_left_and_traversal_stops_at_pruned_node(spark):
    columns = ("tree_index", "slot", "feature", "split_value", "n_rows")
    reachable = [(0, 1, "rms", 1.0, 9), (0, 2, "rms", None, 1), (0, 3, None, 5.0, 8)]
    unreachable = [(0, 6, None, None, 3), (0, 7, None, None, 5)]
    nodes = [
        dict(zip(columns, node))
        for node in [*reachable, *unreachable, (7, 1, None, None, 9)]
    ]
    df = windows_from_features(spark, [[1.0] * 8, [1.5] * 8])
    scores = df.select(
        anomaly_score(make_dataframe(spark, "forest_nodes", nodes))
    ).collect()
    assert [row[0] for row in scores] == pytest.approx(
        naive.forest_scores(nodes, collect_rows(df))
    )
    assert scores[0] > scores[1]


def test_oversized_forest_is_not_broadcast(spark):
    nodes_df = make_dataframe(
        spark, "forest_nodes", [{"tree_index": 0, "slot": 1 << 29, "n_rows": 1}]
    )
    with pytest.raises(ValueError, match="too large"):
        anomaly_score(nodes_df)


def test_locator_does_not_depend_on_partitioning(spark):
    noisy_class = expr("if(rms + sin(window_id) > 0, 'ball', 'normal')")
    df = windows_from_features(spark, random_features(600)).withColumn(
        "true_class", noisy_class
    )
    baseline, repartitioned = (
        fit_locator(train_df).transform(df).select("probability").collect()
        for train_df in (df, df.repartition(3))
    )
    assert baseline == repartitioned
    single_class_df = fit_locator(df.where("true_class = 'ball'")).transform(df)
    assert single_class_df.select("predicted_class").distinct().collect() == [("ball",)]


def test_binary_locator_predicts_after_job_with_observed_metrics(spark):
    df, _ = materialize_with_metrics(
        windows_from_features(spark, random_features(100)), F.max("window_id")
    )
    df = df.withColumn("true_class", expr("if(rms > 0, 'ball', 'normal')"))
    predictions_df = fit_locator(df).transform(df).select("predicted_class").distinct()
    assert sorted(predictions_df.collect()) == [("ball",), ("normal",)]


def test_fitted_forest_ranks_faults_above_normal_windows(spark, large_tables):
    score = anomaly_score(detection.forest_fit(spark, large_tables)).alias("score")
    scored_df = detection.windows(spark, large_tables).select("label", score)
    assert naive.pairwise_auc(collect_rows(scored_df)) >= 0.85


def test_detection_experiment_on_raw_files(spark, large_tables):
    contents = naive.recordings(read_stored_rows(large_tables, "raw_files"))
    n_windows = sum(naive.outcome(*file)[0]["n_windows"] for file in contents.items())
    rows = collect_rows(detection.fault_detection_experiment(spark, large_tables))
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (len(rows), len(test_rows)) == (
        round(3 * n_windows / 10),
        math.ceil(len(rows) / 5),
    )
    assert_flags_match_training_threshold(rows)
    assert naive.pairwise_auc(test_rows) >= 0.7


def test_detection_experiment_on_unseen_files(spark, large_tables):
    rows = collect_rows(detection.fault_detection_by_file(spark, large_tables))
    assert_flags_match_training_threshold(rows)
    assert naive.pairwise_auc([row for row in rows if row["split"] == "test"]) >= 0.85


def test_limited_data_curve(spark, large_tables):
    n_windows = detection.windows(spark, large_tables).count()
    points = detection.limited_data_curve(spark, large_tables).collect()
    assert [point.sample_pct for point in points] == [3, 10, 30, 100]
    for pct, n_sampled, n_test, tp, fn, fp, tn, n_unscored in points:
        assert n_sampled == round(n_windows * pct / 100)
        assert n_test == math.ceil(n_sampled / 5)
        assert n_test == tp + fn + fp + tn + n_unscored
        if n_test >= 900:
            false_positive_rate = fp / (fp + tn)
            assert 0.01 <= false_positive_rate <= 0.1
            assert tp / (tp + fn) >= 3 * false_positive_rate


def test_locator_beats_majority_class_baseline(spark, large_tables):
    rows = detection.fault_location_classifier(spark, large_tables).collect()
    files_per_split = Counter(
        split for _, split in {(row.file_id, row.split) for row in rows}
    )
    assert files_per_split.total() == len({row.file_id for row in rows})
    assert files_per_split["test"] == math.ceil(files_per_split.total() / 5)
    test_rows = [row for row in rows if row.split == "test"]
    n_majority = max(Counter(row.true_class for row in test_rows).values())
    n_correct = sum(row.predicted_class == row.true_class for row in test_rows)
    assert (n_correct - n_majority) / len(test_rows) >= 0.1


def test_raw_file_scores_match_reference(spark, tables):
    nodes = read_stored_rows(tables, "forest_nodes")
    threshold = detection.forest_threshold(spark, tables).first().threshold
    actual_df = detection.score_raw_files(spark, tables)
    expected = []
    for path, content in naive.recordings(
        read_stored_rows(tables, "raw_files")
    ).items():
        scores = naive.forest_scores(nodes, naive.outcome(path, content)[1])
        non_null = [score for score in scores if score is not None]
        flagged = [
            i
            for i, score in enumerate(scores)
            if score is not None and score > threshold
        ]
        max_score_and_first_flag = max(non_null, default=None), min(
            flagged, default=None
        )
        values = (
            path,
            len(scores),
            len(non_null),
            len(flagged),
            *max_score_and_first_flag,
        )
        expected.append(dict(zip(actual_df.columns, values)))
    assert_same_rows(actual_df, expected)


def test_streaming_alerts_match_reference(spark, tables):
    threshold = detection.forest_threshold(spark, tables).first().threshold
    windows = naive.uploaded_windows(read_stored_rows(tables, "signal_samples"))
    scores = naive.forest_scores(read_stored_rows(tables, "forest_nodes"), windows)
    alerts_df = streams.stream_anomaly_alerts(spark, tables)
    expected = [
        {name: {**window, "score": score}[name] for name in alerts_df.columns}
        for window, score in zip(windows, scores)
        if score is not None and score > threshold
    ]
    assert expected
    assert_same_rows(alerts_df, expected)


def test_approx_percentiles_are_within_rank_error(spark, large_tables):
    windows_pdf = detection.windows(spark, large_tables).toArrow().to_pandas()
    for row in analysis.feature_percentiles_approx(spark, large_tables).collect():
        values = windows_pdf[row.feature][windows_pdf.label == row.label].dropna()
        assert row.n_values == len(values)
        for name, quantile in {
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            assert_near_rank(row[name], values, quantile)

    normal_pdf = windows_pdf[windows_pdf.label == "normal"]
    high_energy_rows = analysis.high_energy_windows_approx(
        spark, large_tables
    ).collect()
    assert_near_rank(
        high_energy_rows[0].threshold, normal_pdf.spectral_energy.dropna(), 0.95
    )
    expected_ids = normal_pdf.window_id[
        normal_pdf.spectral_energy > high_energy_rows[0].threshold
    ]
    assert sorted(row.window_id for row in high_energy_rows) == sorted(expected_ids)

    predictions_df = (
        detection.forest_scores(spark, large_tables).where("y_true = 0").dropna()
    )
    scores = np.array([row.score for row in predictions_df.collect()])
    n_scored, threshold, n_flagged = detection.forest_threshold_approx(
        spark, large_tables
    ).first()
    assert_near_rank(threshold, scores, 0.95)
    assert (n_scored, n_flagged) == (len(scores), (scores > threshold).sum())


def test_trees_sample_independently_from_large_table(spark):
    n_rows = 5_000_000
    df = spark.range(n_rows).select("id", xxhash64("id").alias("lot"))
    candidates_pdf = sample_rows_per_tree(df, 100, 640 / n_rows).toPandas()
    assert candidates_pdf.groupby("tree_index").size().between(520, 760).sum() == 100
    sampled_pdf = candidates_pdf.sort_values("lot").groupby("tree_index").head(256)
    assert 25_480 < sampled_pdf.id.nunique() < 25_580


def perturb_test_features(windows_df, result_df):
    """Return the windows with features scaled by -50 for rows in the ``result_df`` test split."""
    perturbed_cols = {
        name: expr(f"{name} * if(split = 'test', -50, 1)") for name in FEATURES
    }
    split_df = result_df.select("window_id", "split")
    return materialize(
        windows_df.join(split_df, "window_id", "left")
        .withColumns(perturbed_cols)
        .drop("split")
    )


def assert_reports_recall(spark, output_dir, label_pairs):
    report = {
        row.class_name: row
        for row in spark.read.parquet(f"{output_dir}/report").collect()
    }
    for class_name in {actual for actual, _ in label_pairs}:
        correct = [
            predicted == class_name
            for actual, predicted in label_pairs
            if actual == class_name
        ]
        assert report[class_name].recall_score == pytest.approx(np.mean(correct))


def assert_reports_detection(spark, output_dir, rows):
    sizes = dict(spark.read.parquet(f"{output_dir}/split_sizes").collect())
    assert sizes == Counter(row.split for row in rows)
    scored = [row for row in rows if row.split == "test" and row.y_pred is not None]
    assert_reports_recall(
        spark, output_dir, [(r.label, ("normal", "fault")[r.y_pred]) for r in scored]
    )


def test_experiment_writes_split_sizes_and_report(spark, tables, tmp_path):
    result_df = experiments.detection_experiment(
        detection.raw_files(spark, tables), str(tmp_path)
    )
    assert_reports_detection(spark, tmp_path, result_df.collect())


def test_held_out_files_are_reported_but_do_not_leak_into_detector(
    spark, tables, tmp_path
):
    windows_df = detection.windows(spark, tables)
    result_df = experiments.detection_by_file(windows_df, f"{tmp_path}/one")
    assert_reports_detection(spark, tmp_path / "one", result_df.collect())
    experiments.detection_by_file(
        perturb_test_features(windows_df, result_df), f"{tmp_path}/other"
    )
    baseline, perturbed = (
        Detector.load(spark, f"{tmp_path}/{name}/model") for name in ("one", "other")
    )
    assert baseline.threshold == perturbed.threshold
    assert sorted(baseline.nodes.collect()) == sorted(perturbed.nodes.collect())


def test_held_out_files_are_reported_but_do_not_leak_into_locator(
    spark, tables, tmp_path
):
    def run_experiment(windows_df, name):
        lookup_dfs = detection.ledger(spark, tables), detection.catalog(spark, tables)
        return experiments.fault_location_experiment(
            windows_df, *lookup_dfs, f"{tmp_path}/{name}"
        )

    baseline_df = run_experiment(detection.windows(spark, tables), "one")
    test_rows = (
        baseline_df.where("split = 'test'")
        .select("true_class", "predicted_class")
        .collect()
    )
    assert_reports_recall(spark, tmp_path / "one", test_rows)
    perturbed_df = run_experiment(
        perturb_test_features(detection.windows(spark, tables), baseline_df), "other"
    )
    assert {row.split for row in baseline_df.subtract(perturbed_df).collect()} == {
        "test"
    }
