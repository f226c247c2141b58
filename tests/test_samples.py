"""Tests for batch and streaming processing of recordings uploaded as one sample per row."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from spindlewatch.operators import samples
from spindlewatch.operators.coverage import (
    compute_sample_coverage,
    find_contiguous_runs,
)
from spindlewatch.settings import WindowSpec
from spindlewatch.sources.tables import stream_table
from spindlewatch.streaming.replay import run_available_now
from spindlewatch.streaming.signals import live_window_features
from spindlewatch.streaming.sinks import append_to
from tests.support import naive
from tests.support.frames import assert_same_rows, make_dataframe, collect_rows

SPECS = [WindowSpec(16, 4), WindowSpec(5, 7), WindowSpec(33, 1)]


def make_sample_rows(filename, sample_indices, amplitude_fn=math.sin):
    return [
        {
            "filename": filename,
            "sample_index": i,
            "amplitude": amplitude_fn(i % 1009 * (i % 13)),
        }
        for i in sample_indices
    ]


def make_edge_case_uploads():
    rng = random.Random(1)
    rows = make_sample_rows("lossy", [i for i in range(3000) if rng.random() > 0.02])
    rows += make_sample_rows("late start", range(50, 700))
    for boundary in (1 << 20, 1 << 42, 1 << 61):
        rows += make_sample_rows("far", range(boundary - 200, boundary + 200))
    rows += make_sample_rows(
        "spoiled", range(300), lambda i: {0: None, 14: math.nan}.get(i, math.cos(i))
    )
    rows += make_sample_rows("single", [0], lambda _: -math.inf)
    rows += rng.sample(rows, 500) + rows[:1] * 3000
    rng.shuffle(rows)
    return rows


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(samples, "CHUNK_SAMPLES", 1)


@pytest.mark.parametrize("spec", SPECS)
def test_windowing_handles_chunk_boundaries_gaps_and_duplicates(
    spark, small_chunks, spec
):
    rows = make_edge_case_uploads()
    actual_df = samples.sample_window_features(
        make_dataframe(spark, "signal_samples", rows), spec
    )
    assert_same_rows(actual_df, naive.uploaded_windows(rows, spec))


def test_windowing_spans_multiple_full_size_chunks(spark):
    rows = make_sample_rows("endurance", range(100_000))
    actual_df = samples.sample_window_features(
        make_dataframe(spark, "signal_samples", rows)
    )
    assert_same_rows(actual_df, naive.uploaded_windows(rows))


@pytest.mark.parametrize("spec", SPECS)
def test_sample_coverage(spark, spec):
    rows = make_edge_case_uploads()
    expected = []
    for filename in {row["filename"] for row in rows}:
        file_rows = [row for row in rows if row["filename"] == filename]
        amplitudes = {row["sample_index"]: row["amplitude"] for row in file_rows}
        expected.append(
            {
                "filename": filename,
                "n_rows": len(file_rows),
                "n_samples": len(amplitudes),
                "n_unusable": sum(
                    x is None or not math.isfinite(x) for x in amplitudes.values()
                ),
                "n_missing": max(amplitudes) + 1 - len(amplitudes),
                "n_gaps": sum(i > 0 and i - 1 not in amplitudes for i in amplitudes),
                "n_windows": len(naive.uploaded_windows(file_rows, spec)),
            }
        )
    assert_same_rows(
        compute_sample_coverage(make_dataframe(spark, "signal_samples", rows), spec),
        expected,
    )


def test_contiguous_runs_end_at_gaps(spark):
    samples_df = make_dataframe(
        spark,
        "signal_samples",
        make_sample_rows("a", [*range(3, 64), *range(65, 200), 255]),
    )
    runs = (
        find_contiguous_runs(samples_df, WindowSpec(32, 32)).drop("filename").collect()
    )
    assert sorted(runs) == [(3, 63, 61, 1), (65, 199, 135, 3), (255, 255, 1, 0)]


def test_statistics_for_constant_and_all_null_recordings(spark):
    rows = make_sample_rows("flat", range(999), lambda _: 0.1) * 2 + make_sample_rows(
        "void", range(3), lambda _: None
    )
    stats_df = samples.recording_statistics(
        make_dataframe(spark, "signal_samples", rows).repartition(5)
    )
    constant_stats, null_stats = sorted(stats_df.collect())
    assert constant_stats[1:] == pytest.approx((999, 0.1, 0.0, 0.1, 0.1, 1.0, None))
    assert null_stats[1:] == (0, *[None] * 6)


def append_and_run_stream(spark, base_dir, rows, spec):
    """Append rows to the input directory, restart the stream, and return all output so far."""
    input_path = str(base_dir / "inbox")
    output_path = str(base_dir / "output")
    make_dataframe(spark, "signal_samples", rows).write.mode("append").parquet(
        input_path
    )
    features_df = live_window_features(
        stream_table(spark, input_path, "signal_samples"), spec
    )
    run_available_now(append_to(features_df, output_path, str(base_dir / "checkpoint")))
    return collect_rows(spark.read.schema(features_df.schema).parquet(output_path))


@pytest.mark.parametrize("spec", SPECS[:2])
def test_stream_emits_each_window_once_as_soon_as_complete(
    spark, tmp_path, small_chunks, spec
):
    rows = make_edge_case_uploads()
    ingested_rows = []
    for batch in (rows[500:], rows[100:500], rows[:100], rows):
        ingested_rows += batch
        output_rows = append_and_run_stream(spark, tmp_path, batch, spec)
        assert_same_rows(output_rows, naive.uploaded_windows(ingested_rows, spec))


def test_stream_evicts_completed_window_samples_from_state(
    spark, tmp_path, small_chunks
):
    spec = WindowSpec(16, 4)
    for _ in range(2):
        append_and_run_stream(spark, tmp_path, make_sample_rows("a", range(2000)), spec)
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert (
        state_df.agg(F.sum(length("value.groupState.amplitudes"))).first()[0] == 8 * 12
    )
