"""Tests for the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest

from spindlewatch.queries import analysis, recordings, signals
from spindlewatch.storage import Location, materialize, shared_root, working_scope
from tests.support.frames import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        recordings.all_channel_features,
        recordings.file_outcomes,
        recordings.mat_variable_scan,
        signals.magnitude_spectrum,
        signals.segment_recordings,
        signals.window_features,
    ],
)
def test_signal_queries_do_not_shuffle(spark, tables, query):
    assert "Exchange" not in get_executed_plan(query(spark, tables))


@pytest.mark.parametrize(
    "query", [recordings.incremental_work_list, recordings.missing_recordings]
)
def test_path_only_queries_prune_content_column(spark, tables, query):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_executed_plan(query(spark, tables))
    )
    assert "struct<path:string>" in read_schemas
    assert not any("content" in schema for schema in read_schemas)


def test_high_energy_windows_pushes_down_filter_and_avoids_global_sort(spark, tables):
    plan = get_executed_plan(analysis.high_energy_normal_windows(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(label,normal)" in plan
    assert "NestedLoop" not in plan


def test_relabelling_scans_windows_once_without_shuffle(spark, large_tables):
    plan = get_executed_plan(analysis.catalog_relabel_windows(spark, large_tables))
    assert (
        len(re.findall("ReadSchema: .*label", plan)) == 1
        and plan.count("FileScan") == 2
    )
    assert "Exchange hashpartitioning" not in plan


def test_lag_and_sort_share_one_range_shuffle(spark, tables):
    assert (
        get_executed_plan(analysis.energy_change(spark, tables)).count(
            "rangepartitioning"
        )
        == 1
    )


def test_largest_energy_jumps_applies_group_limit_before_shuffle(spark, tables):
    plan = get_executed_plan(analysis.largest_energy_jumps(spark, tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(shared_root(spark).removeprefix("file:") in file for file in files)


def test_working_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with working_scope():
        inner_file = Location(spark, materialize(outer_df).inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
