"""Tests for listing and decoding recordings. The edge-case and corrupt files are synthetic."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from spindlewatch.functions.labels import DATASET_MARKERS, label_from_name
from spindlewatch.operators import decoding
from spindlewatch.plans import dataset, inventory
from spindlewatch.queries import recordings as queries
from spindlewatch.sources.catalog import standard_catalog
from spindlewatch.sources.files import FolderFiles, TableFiles
from spindlewatch.sources.matfile import MatFileError, read_variables
from tests.support import naive
from tests.support.encoders import mat_file, noise, recording, write_tree
from tests.support.frames import (
    assert_same_rows,
    make_file_table,
    collect_rows,
    read_stored_rows,
)

GOOD, NOTHING = noise(4096), np.empty((0, 0))

# Maps each file to its variables and the expected (chosen_by, variable_name, n_samples, outcome).
CHANNEL_SELECTION_CASES = {
    "file order": (
        {"X1_FE_time": GOOD, "X2_DE_time": GOOD, "X1_DE_time": GOOD[:9]},
        ("drive_end", "X2_DE_time", 4096, "loaded"),
    ),
    "empty drive end": (
        {"b": GOOD, "DE_time": NOTHING},
        ("drive_end", "DE_time", 0, "empty"),
    ),
    "complex": ({"DE_time": GOOD * 1j}, ("drive_end", "DE_time", None, "unreadable")),
    "fallback": (
        {"a": NOTHING, "__gain": 2.0, "de_time": GOOD},
        ("fallback", "de_time", 4096, "loaded"),
    ),
    "scalar first": ({"rpm": 1797.0, "b": GOOD}, ("fallback", "rpm", 1, "too_short")),
    "text first": (
        {"note": "hello", "b": GOOD},
        ("fallback", "note", None, "unreadable"),
    ),
    "no variables": ({}, ("none", None, None, "empty")),
}

FILE_TREE = {
    "top.mat": recording(1),
    "a b/50%25 {x}/軸受:1.v2.mat": recording(2, seed=1),
    "a b/_hidden.mat": recording(3, seed=2),
    ".old/copy.mat/top.mat": recording(4, seed=3),
    "zero.mat": b"",
    "upper.MAT": recording(1),
    "notes.mat.bak": b"text",
}


@pytest.fixture(scope="module")
def contents(tables):
    return naive.recordings(read_stored_rows(tables, "raw_files"))


@pytest.fixture(scope="module")
def dataset_rows(contents):
    return [
        dict(
            row,
            path=path,
            filename=path.split("/")[-1],
            label=naive.label(path, "IR|OR|B"),
        )
        for path, content in contents.items()
        for row in naive.outcome(path, content)[1]
    ]


def test_label_rules(spark):
    expected = [
        ("105.mat", "normal", "normal"),
        ("Normal_0.mat", "normal", "normal"),
        (" Normal_0.mat", "fault", "fault"),
        ("ir007_0.mat", "fault", "fault"),
        ("B007_0.mat", "normal", "fault"),
        ("outer_1.mat", "fault", "normal"),
        ("motor_normal.mat", "fault", "fault"),
        ("kırık.mat", "fault", "fault"),
        ("test.mat.bak", "normal", "normal"),
    ]
    names_df = spark.createDataFrame([row[:1] for row in expected], "name string")
    label_cols = label_from_name("name"), label_from_name("name", DATASET_MARKERS)
    assert names_df.select("name", *label_cols).collect() == expected


def test_channel_selection_and_outcomes(spark):
    mat_files = {
        name: mat_file(variables)
        for name, (variables, _) in CHANNEL_SELECTION_CASES.items()
    }
    mat_files["cut later"] = mat_file({"DE_time": GOOD, "rpm": 1.0})[:-4]
    actual_df = decoding.with_outcome(
        decoding.choose_channels(make_file_table(spark, mat_files))
    )
    rows = actual_df.select(
        "path", "chosen_by", "variable_name", "n_samples", "outcome"
    ).collect()
    assert {row[0]: row[1:] for row in rows} == {
        **{name: expected for name, (_, expected) in CHANNEL_SELECTION_CASES.items()},
        "cut later": ("unreadable", None, None, "unreadable"),
    }


def test_variable_scan_returns_at_least_one_row_per_file(spark):
    variables = {"m": np.array([[1.0, np.nan], [3.0, 4.0]]), "e": NOTHING, "t": "abc"}
    files = make_file_table(
        spark, {"a": mat_file(variables), "b": mat_file({}), "c": None}
    )
    actual_df = decoding.scan_variables(files)
    expected = [
        ("a", 1, True, "m", [2, 2], [1.0, np.nan, 3.0, 4.0], None),
        ("a", 2, True, "e", [0, 0], [], None),
        ("a", 3, True, "t", [1, 3], None, None),
        ("b", 0, True, None, None, None, None),
        ("c", 0, False, None, None, None, "file could not be opened"),
    ]
    assert_same_rows(actual_df, [dict(zip(actual_df.columns, row)) for row in expected])


def test_sample_export_lists_files_without_samples(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decoding, "PIECE_SAMPLES", 2)
    mat_files = {
        "a.mat": mat_file({"x": [1.0, np.inf, 3.0]}),
        "b.mat": mat_file({}),
        "c.mat": b"junk",
    }
    exported_df = dataset.export_samples(
        make_file_table(spark, mat_files), str(tmp_path)
    )
    assert sorted(exported_df.collect()) == [
        ("a.mat", 0, 1.0),
        ("a.mat", 1, None),
        ("a.mat", 2, 3.0),
    ]
    without_samples_df = spark.read.parquet(str(tmp_path / "without_samples"))
    assert sorted(without_samples_df.collect()) == [("b.mat",), ("c.mat",)]


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_discovers_recordings_recursively(spark, tmp_path, prefix):
    root = write_tree(tmp_path, FILE_TREE)
    (tmp_path / "loop").symlink_to(tmp_path)
    rows = inventory.discover_recordings(
        FolderFiles.scan(spark, prefix + root)
    ).collect()
    assert {row.path: row.n_bytes for row in rows} == {
        path: len(content)
        for path, content in FILE_TREE.items()
        if path.endswith(".mat")
    }
    folder_stem_pairs = {(row.folder, row.stem) for row in rows}
    assert folder_stem_pairs >= {("", "top"), ("a b/50%25 {x}", "軸受:1.v2")}
    assert all(isinstance(row.modified_at, datetime) for row in rows)


def test_folder_and_table_sources_build_same_dataset(spark, tmp_path):
    root = write_tree(tmp_path, FILE_TREE)
    (tmp_path / "gone.mat").symlink_to(tmp_path / "nowhere")
    from_folder = dataset.build_dataset(FolderFiles.scan(spark, root))
    from_table = dataset.build_dataset(make_file_table(spark, FILE_TREE))
    assert (from_folder.labelled().count(), from_folder.unlabelled().count()) == (10, 0)
    assert_same_rows(from_folder.windows, collect_rows(from_table.windows))
    assert from_folder.skipped.collect() == [
        ("zero.mat", "unreadable", "file is empty")
    ]


def test_finds_missing_recordings_using_standard_catalog(spark):
    catalog_df = standard_catalog(spark)
    location_counts = dict(catalog_df.groupBy("fault_location").count().collect())
    assert location_counts == {None: 4, "inner_race": 12, "ball": 12, "outer_race": 12}
    files = make_file_table(
        spark, {"a/97.mat": None, "b/97.mat": b"", "237.mat": b"", "98.MAT": b""}
    )
    missing_ids = {
        row.recording_id
        for row in inventory.find_missing_recordings(catalog_df, files).collect()
    }
    assert len(missing_ids) == 38
    assert 98 in missing_ids and not missing_ids & {97, 237}


def test_catalog_labels_override_filename_labels(spark):
    files = make_file_table(
        spark, dict.fromkeys(["a/97.mat", "a/105.mat", "B_1.mat"], recording(1))
    )
    windows_df = dataset.build_dataset(files, catalog=standard_catalog(spark)).windows
    labels = dict(windows_df.select("filename", "label").collect())
    assert labels == {"97.mat": "normal", "105.mat": "fault", "B_1.mat": "fault"}


def test_scanning_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderFiles.scan(spark, str(tmp_path / "nowhere"))


def test_file_outcomes(spark, tables, contents):
    actual = collect_rows(
        queries.file_outcomes(spark, tables).drop("outcome", "filename")
    )
    statuses = [
        {"path": path, **naive.outcome(path, contents[path])[0]} for path in contents
    ]
    assert_same_rows(
        list(map(naive.blur_error, actual)),
        [
            naive.omit_keys(status, "sampling_rate_hz", "n_skipped")
            for status in statuses
        ],
    )


def test_dataset_build_and_summary(spark, tables, contents, dataset_rows):
    assert_same_rows(queries.dataset_build(spark, tables), dataset_rows)
    n_windows = len(dataset_rows)
    n_faults = sum(row["label"] == "fault" for row in dataset_rows)
    n_skipped = len(contents) - len({row["path"] for row in dataset_rows})
    summary = (
        len(contents),
        n_skipped,
        n_windows,
        n_windows - n_faults,
        n_faults,
        n_windows,
        0,
    )
    assert queries.dataset_summary(spark, tables).collect() == [summary]


def test_variable_scan_channel_selection_and_export_are_consistent(
    spark, tables, contents
):
    scanned = collect_rows(queries.mat_variable_scan(spark, tables))
    values_by_variable = {
        (row["path"], row["variable_name"]): row["numbers"] for row in scanned
    }
    exported = defaultdict(list)
    for row in collect_rows(
        queries.export_samples(spark, tables).orderBy("sample_index")
    ):
        exported[row["path"]].append(row["amplitude"])
    selected_channels = queries.channel_selection(spark, tables).collect()
    assert sorted(row.path for row in selected_channels) == sorted(contents)
    for path, _, name, n_samples in selected_channels:
        signal = values_by_variable.get((path, name)) or []
        assert len(signal) == (n_samples or 0)
        assert exported[path] == [
            value if np.isfinite(value) else None for value in signal
        ]


def test_all_channel_features(spark, tables, contents):
    expected = []
    for path, content in contents.items():
        try:
            variables = read_variables(content)
        except MatFileError:
            continue
        for variable in variables:
            if variable.name.endswith("_time") and variable.stored is not None:
                channel_key = {"path": path, "variable_name": variable.name}
                expected += [
                    channel_key | row for row in naive.windows(variable.numbers())
                ]
    assert_same_rows(queries.all_channel_features(spark, tables), expected)


def test_mean_spectrum_by_fault(spark, tables, contents, dataset_rows):
    fault_types = defaultdict(lambda: "uncatalogued")
    for row in read_stored_rows(tables, "recording_catalog"):
        location = row["fault_location"] or "unspecified"
        fault_types[row["filename"]] = (
            "normal" if row["machine_condition"] == "normal" else location
        )
    spectra_by_fault = defaultdict(list)
    for row in dataset_rows:
        if row["mean"] is not None:
            window = naive.read_signal(contents[row["path"]])[
                512 * row["window_index"] :
            ][:2048]
            spectra_by_fault[fault_types[row["filename"]]].append(
                np.abs(np.fft.fft(window))[:1025]
            )
    actual_df = queries.mean_spectrum_by_fault(spark, tables)
    expected = [
        dict(
            zip(
                actual_df.columns, (fault_type, k, k * 12000 / 2048, len(spectra), mean)
            )
        )
        for fault_type, spectra in spectra_by_fault.items()
        for k, mean in enumerate(np.mean(spectra, axis=0).tolist())
    ]
    assert_same_rows(actual_df, expected)


def test_job_fails_when_executors_cannot_access_root(spark, tmp_path):
    files = FolderFiles.scan(spark, write_tree(tmp_path, {"a.mat": recording(1)}))
    with pytest.raises(PythonException, match="no folder"):
        FolderFiles(files.rows, str(tmp_path / "unmounted")).contents().collect()


def test_reads_content_only_from_parquet_files_with_selected_paths(spark, tmp_path):
    for name in "abc":
        make_file_table(spark, {name: name.encode()}).rows.write.mode("append").parquet(
            str(tmp_path)
        )
    table = TableFiles(spark.read.parquet(str(tmp_path))).where(col("path") != "c")
    selected = table.among(spark.sql("select 'b' as path"))
    assert table.among(spark.sql("select 'c' as path")).contents().isEmpty()
    assert (
        TableFiles(table.rows.union(table.rows)).among(selected.rows).contents().count()
        == 2
    )
    for file in tmp_path.glob("*.parquet"):
        if pq.read_table(file)["path"].to_pylist() != ["b"]:
            file.write_bytes(bytes(file.stat().st_size))
    assert selected.contents().collect() == [("b", b"b")]
