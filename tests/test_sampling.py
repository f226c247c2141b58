"""Tests that samples and splits have exact sizes and are independent of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spindlewatch.operators.sampling import (
    allocate_quotas,
    exact_sample,
    sampling_hash,
    train_test_split,
)
from spindlewatch.queries import detection
from tests.support.frames import get_executed_plan, read_stored_rows


def collect_ids(df):
    return {row.id for row in df.collect()}


def assert_uniformly_sampled(selection_mask, fraction):
    for decile in np.array_split(selection_mask, 10):
        assert (
            abs(decile.sum() - fraction * len(decile))
            <= 2.5 * math.sqrt(len(decile)) + 1
        )


@pytest.mark.parametrize(
    ("n", "drawn"), [(0, 0), (1, 0), (5, 2), (15, 4), (25, 8), (1000, 300)]
)
def test_sample_size_rounds_half_to_even(spark, n, drawn):
    assert exact_sample(spark.range(n), ["id"]).count() == drawn


def test_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(200_000)
    sample_df = exact_sample(df, ["id"])
    assert "Exchange" not in get_executed_plan(sample_df)
    assert collect_ids(sample_df) == collect_ids(
        df.orderBy(sampling_hash(["id"], 42, "sample")).limit(60_000)
    )
    assert collect_ids(sample_df) == collect_ids(
        exact_sample(df.repartition(3), ["id"])
    )
    assert collect_ids(sample_df) != collect_ids(exact_sample(df, ["id"], seed=7))


def test_split_preserves_proportions_with_null_and_singleton_labels(spark):
    label_expr = "case when id < 200 then 'normal' when id < 300 then 'fault' when id = 300 then 'x' end"
    split_df = train_test_split(
        spark.range(350).selectExpr("id", f"{label_expr} label"), ["id"], "label"
    )
    test_counts_df = split_df.where("split = 'test'").groupBy("label").count()
    assert dict(test_counts_df.collect()) == {"normal": 40, "fault": 20, None: 10}


def test_allocates_quotas_by_largest_remainder():
    assert allocate_quotas(3, {"a": 7, "b": 4}) == {"a": 2, "b": 1}
    assert allocate_quotas(2, {"a": 1, "b": 3, "c": 6}) == {"a": 0, "b": 1, "c": 1}
    assert allocate_quotas(0, {}) == {}


def test_rejects_invalid_sampling_arguments(spark):
    with pytest.raises(ValueError, match="not unique"):
        exact_sample(spark.range(10).select(lit(1).alias("id")), ["id"])
    with pytest.raises(ValueError, match="stratify"):
        train_test_split(spark.range(1000), ["id"], stratify="id")
    with pytest.raises(ValueError, match="between"):
        exact_sample(spark.range(10), ["id"], fraction=30)


def test_sample_and_split_of_stored_windows(spark, tables):
    window_ids = sorted(
        row["window_id"] for row in read_stored_rows(tables, "signal_windows")
    )
    sampled_ids = [
        row.window_id for row in detection.seeded_sample(spark, tables).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == round(3 * len(window_ids) / 10)
    assert_uniformly_sampled(np.isin(window_ids, sampled_ids), 0.3)

    split_rows = sorted(detection.stratified_split(spark, tables).collect())
    assert [row.window_id for row in split_rows] == window_ids
    quotas = allocate_quotas(
        math.ceil(len(split_rows) / 5), Counter(row.label for row in split_rows)
    )
    assert Counter(row.label for row in split_rows if row.split == "test") == quotas
    assert_uniformly_sampled([row.split == "test" for row in split_rows], 0.2)


def test_split_by_file_assigns_each_file_to_one_split(
    spark, tables, without_broadcasts
):
    rows = detection.split_by_file(spark, tables).collect()
    assert len(rows) == len(read_stored_rows(tables, "signal_windows"))
    splits = {row.file_id: row.split for row in rows}
    assert all(splits[row.file_id] == row.split for row in rows)
    faulty_ids = {row.file_id for row in rows if row.label == "fault"}
    quotas = allocate_quotas(
        math.ceil(len(splits) / 5), Counter(file_id in faulty_ids for file_id in splits)
    )
    assert (
        Counter(
            file_id in faulty_ids for file_id in splits if splits[file_id] == "test"
        )
        == quotas
    )
