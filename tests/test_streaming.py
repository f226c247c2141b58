"""Tests for streaming reports across restarts and retried batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from spindlewatch.sources.tables import stream_table
from spindlewatch.streaming import reports
from spindlewatch.streaming.replay import run_available_now, replay
from spindlewatch.streaming.sinks import (
    append_to,
    for_each_batch,
    read_latest_batch,
    publish_batch,
)
from tests.support.frames import make_dataframe


def append_and_read_stream(spark, base_dir, rows):
    make_dataframe(spark, "signal_windows", rows).write.mode("append").parquet(
        str(base_dir / "inbox")
    )
    return stream_table(spark, str(base_dir / "inbox"), "signal_windows")


def test_energy_change_is_emitted_once_both_windows_arrive(spark, tmp_path):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    steps = [
        ([(1, 4096, 5.0), (1, 4094, 1.0), (2, 4095, 9.0)], []),
        ([(1, 4095, 2.0)], [(1, 4095, 2.0, 1.0), (1, 4096, 5.0, 3.0)]),
        (
            [(1, 4097, None), (1, 4098, 1.0)],
            [(1, 4097, None, None), (1, 4098, 1.0, None)],
        ),
    ]
    expected = []
    for input_rows, changes in steps:
        rows = [
            dict(zip(("file_id", "window_index", "spectral_energy"), row))
            for row in input_rows
        ]
        stream_df = reports.live_energy_change(
            append_and_read_stream(spark, tmp_path, rows)
        )
        run_available_now(append_to(stream_df, output, checkpoint))
        expected += changes
        assert (
            sorted(spark.read.schema(stream_df.schema).parquet(output).collect())
            == expected
        )

    state_df = spark.read.format("statestore").load(checkpoint)
    state_bytes = state_df.agg(F.sum(length("value.groupState.halves"))).first()[0]
    n_unmatched_pair_members = 4  # One at each end of both files
    assert state_bytes == n_unmatched_pair_members * reports.PAIR_MEMBER_DTYPE.itemsize


def test_batch_retry_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")

    def run(kurtosis):
        stream_df = append_and_read_stream(
            spark, tmp_path, [{"label": "fault", "kurtosis": kurtosis}]
        )
        run_available_now(
            reports.publish_condition_profile(stream_df, output, checkpoint)
        )

    def publish_and_crash(*args):
        publish_batch(*args)
        raise InterruptedError

    run(1.0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(reports, "publish_batch", publish_and_crash)
        run(None)
    run(2.0)
    assert read_latest_batch(spark, output).collect() == [("fault", 3, 1.5, None, None)]
    history_df = spark.read.parquet(output).select("batch", "n_windows")
    assert sorted(history_df.collect()) == [(0, 1), (1, 2), (2, 3)]


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    for label in ("fault", "normal"):
        append_and_read_stream(spark, tmp_path, [{"label": label}] * 16)
    stream_df = stream_table(
        spark, str(tmp_path / "inbox"), "signal_windows", max_bytes_per_batch=1
    )
    output = str(tmp_path / "output")
    run_available_now(
        reports.publish_condition_profile(
            stream_df, output, str(tmp_path / "checkpoint")
        )
    )
    assert len(list((tmp_path / "output").glob("batch=*"))) > 1
    assert [row.n_windows for row in read_latest_batch(spark, output).collect()] == [
        16,
        16,
    ]


@pytest.mark.parametrize(
    ("n_files", "n_rows", "copied"), [(6, 60, False), (1, 60, True), (1, 0, True)]
)
def test_replay_copies_table_only_when_it_has_too_few_files(
    spark, tmp_path, n_files, n_rows, copied
):
    windows_df = make_dataframe(
        spark, "signal_windows", [{"window_id": i} for i in range(n_rows)]
    )
    windows_df.repartition(n_files).write.parquet(
        str(tmp_path / "signal_windows.parquet")
    )
    batch_sizes = []

    def record_batch_sizes(stream_df):
        return for_each_batch(
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            f"{tmp_path}/state",
        )

    replay(
        spark,
        str(tmp_path),
        "signal_windows",
        ["window_id"],
        record_batch_sizes,
        str(tmp_path / "work"),
    )
    assert batch_sizes and sum(batch_sizes) == n_rows and max(batch_sizes) <= n_rows / 2
    assert (tmp_path / "work").exists() == copied
