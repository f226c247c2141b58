"""Tests for evaluation metrics against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col

from spindlewatch.functions.columns import percentage
from spindlewatch.operators import metrics
from tests.support.frames import make_dataframe


def guesses(spark, counts):
    rows = [
        {"model_name": "m", "true_class": actual, "guessed_class": predicted}
        for (actual, predicted), n in counts.items()
        for _ in range(n)
    ]
    return make_dataframe(spark, "eval_items", rows)


def collect_report(predictions_df):
    rows = metrics.classification_report(predictions_df).collect()
    return {row.class_name or row.row_kind: row[3:] for row in rows}


def test_binary_classification_report(spark):
    counts = {("ok", "ok"): 8, ("ok", "bad"): 2, ("bad", "ok"): 1, ("bad", "bad"): 9}
    report = collect_report(guesses(spark, {**counts, (None, "ignored"): 5}))
    assert report.keys() == {"ok", "bad", "macro_avg", "weighted_avg", "accuracy"}
    assert report["bad"] == pytest.approx((9 / 11, 0.9, 6 / 7, 10))
    assert report["accuracy"] == pytest.approx((0.85, 0.85, 0.85, 20))


def test_predicted_class_with_no_support_scores_zero(spark):
    report = collect_report(guesses(spark, {("ok", "ok"): 3, ("ok", "bad"): 1}))
    assert report["bad"] == (0.0, 0.0, 0.0, 0)
    assert report["macro_avg"] == pytest.approx((0.5, 0.375, 3 / 7, 4))
    assert report["weighted_avg"] == pytest.approx((1.0, 0.75, 6 / 7, 4))


def test_large_confusion_matrix_has_every_cell_once(spark):
    counts = {(f"c{i}", f"c{i + 1}"): 1 for i in range(199)}
    cells = metrics.confusion_matrix(guesses(spark, counts)).collect()
    assert len(cells) == len({cell[:3] for cell in cells}) == 200 * 200
    assert {cell[1:3]: cell.share_of_true for cell in cells if cell.n_items} == counts


def test_ranking_handles_ties_duplicates_and_missing_values(spark):
    cases = [
        ([("t", 0.5), ("z", 0.5)], 1),
        ([("t", 0.5), ("a", 0.5)], 2),
        ([("a", 0.9), ("a", 0.8), ("t", 0.1), ("t", 0.7), ("b", 0.6)], 2),
        ([None, (None, 1.0), ("a", None), ("b", math.nan), ("t", -math.inf)], 1),
        ([("a", 0.5), ("t", math.nan)], None),
        ([("t", None)], "left out"),
        ([], "left out"),
        (None, "left out"),
    ]
    rows = [
        {"eval_id": i, "true_class": "t", "scores": case[0]}
        for i, case in enumerate(cases)
    ]
    ranked_df = metrics.rank_true_class(make_dataframe(spark, "eval_items", rows))
    ranks = dict(ranked_df.select("eval_id", "rank").collect())
    assert [ranks.get(i, "left out") for i in range(len(cases))] == [
        rank for _, rank in cases
    ]
    assert metrics.top_k_accuracy(ranked_df).first()[1:] == (5, 0.4, 0.8)


def test_percentage_rounds_half_up_to_one_decimal(spark):
    df = spark.createDataFrame(
        [(1, 16), (23, 80), (1, 3), (10**9 - 1, 2 * 10**12)], ["a", "b"]
    )
    percentages = df.select(percentage(col("a"), col("b"))).collect()
    assert [row[0] for row in percentages] == [6.3, 28.8, 33.3, 0.0]
