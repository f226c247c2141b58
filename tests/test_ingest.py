"""Tests for ingestion into the store. All recordings and corrupt files are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from spindlewatch.operators.validation import audit_integrity
from spindlewatch.plans import ingest as ingest_module
from spindlewatch.plans.ingest import LoadOptions, ingest, ingest_arrivals, stage_load
from spindlewatch.queries import loads, streams
from spindlewatch.queries.inputs import RUN_TIME
from spindlewatch.settings import WindowSpec
from spindlewatch.sources.catalog import standard_catalog
from spindlewatch.sources.files import FolderFiles
from spindlewatch.storage import Location
from spindlewatch.store import Store
from spindlewatch.streaming.loads import watch_folder
from spindlewatch.streaming.replay import run_available_now
from tests.support import naive
from tests.support.encoders import mat_file, recording, write_tree
from tests.support.frames import (
    assert_same_rows,
    make_file_table,
    collect_rows,
    read_stored_rows,
)

JUNK = b"junk"
SHORT = mat_file({"rpm": 1.0})
EMPTY = mat_file({})

FIRST_LOAD_FILES = {
    "a/IR_twice.mat": recording(2, seed=1),
    "b/IR_twice.mat": recording(3, seed=2),
    "c/IR_twice.mat": JUNK,
    "a/late_success.mat": EMPTY,
    "b/late_success.mat": recording(1, seed=3),
    "a/hopeless.mat": EMPTY,
    "b/hopeless.mat": SHORT,
    "shrinks.mat": recording(5, seed=4),
    "decays.mat": recording(2, seed=5),
    "leaves.mat": recording(1, seed=6),
    "mended.mat": None,
}
SECOND_LOAD_FILES = {
    **naive.omit_keys(FIRST_LOAD_FILES, "leaves.mat"),
    "shrinks.mat": recording(2, seed=7),
    "decays.mat": JUNK,
    "mended.mat": recording(2, seed=8),
    "new.mat": recording(1, seed=9),
}


def load_options_for_day(day):
    return LoadOptions(run_time=datetime(2026, 1, day))


def assert_state(snapshot, expected):
    ledger = collect_rows(snapshot.ledger().drop("file_id"))
    assert_same_rows(list(map(naive.blur_error, ledger)), expected.ledger_rows())
    windows_df = loads.windows_with_file_info(snapshot).drop(
        "window_id", "file_id", "load_status"
    )
    assert_same_rows(windows_df, expected.window_rows())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def decoded_paths(monkeypatch):
    """Capture the paths passed to the decoder during ingestion."""
    paths = []
    describe_files = ingest_module.describe_files

    def describe_files_spy(files, spec):
        paths.extend(row.path for row in files.listing().collect())
        return describe_files(files, spec)

    monkeypatch.setattr(ingest_module, "describe_files", describe_files_spy)
    return paths


def test_successive_loads_match_reference_and_preserve_file_ids(spark, store):
    expected, previous_ids = naive.Store(), {}
    steps = [
        (FIRST_LOAD_FILES, False),
        (SECOND_LOAD_FILES, False),
        (SECOND_LOAD_FILES, False),
        (SECOND_LOAD_FILES, True),
        (SECOND_LOAD_FILES, True),
    ]
    for day, (contents, full_reload) in enumerate(steps, start=1):
        snapshot = ingest(
            make_file_table(spark, contents),
            store,
            load_options_for_day(day),
            full_reload,
        )
        assert_state(
            snapshot,
            expected.load(contents, load_options_for_day(day).run_time, full_reload),
        )
        current_ids = dict(snapshot.ledger().select("filename", "file_id").collect())
        assert current_ids.items() >= previous_ids.items()
        previous_ids = current_ids
    audit_df = audit_integrity(snapshot.ledger(), snapshot.windows())
    assert audit_df.where(col("n_violations") > 0).isEmpty()


def test_empty_input_leaves_store_empty(spark, store):
    assert_state(ingest(make_file_table(spark, {}), store), naive.Store())


def test_restart_commits_staged_load_and_decodes_only_failed_files(
    spark, store, decoded_paths
):
    files = make_file_table(spark, FIRST_LOAD_FILES)
    stage_load(files, store, load_options_for_day(1))
    assert_state(store.snapshot(), naive.Store())
    decoded_paths.clear()
    snapshot = ingest(files, Store(spark, store.root), load_options_for_day(1))
    assert sorted(decoded_paths) == ["a/hopeless.mat", "b/hopeless.mat", "mended.mat"]
    assert_state(
        snapshot, naive.Store().load(FIRST_LOAD_FILES, load_options_for_day(1).run_time)
    )


@pytest.mark.parametrize("unwritten", [".staged", ".json"])
def test_crashed_load_is_atomic_and_keeps_ids_consistent(
    spark, store, monkeypatch, unwritten
):
    expected = naive.Store().load(FIRST_LOAD_FILES, RUN_TIME)
    ingest(make_file_table(spark, FIRST_LOAD_FILES), store, load_options_for_day(1))
    create_text = Location.create_text

    def failing_create_text(location, text):
        if location.uri.endswith(unwritten):
            raise InterruptedError
        create_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", failing_create_text)
        ingest(
            make_file_table(spark, SECOND_LOAD_FILES),
            store,
            load_options_for_day(1),
            full_reload=True,
        )
    assert_state(store.snapshot(), expected)

    retry_files = {**SECOND_LOAD_FILES, "another.mat": recording(2, seed=10)}
    snapshot = ingest(
        make_file_table(spark, retry_files),
        Store(spark, store.root),
        load_options_for_day(1),
        full_reload=True,
    )
    assert_state(snapshot, expected.load(retry_files, RUN_TIME, full_reload=True))


def test_catalog_overrides_labels_for_numeric_filenames(spark, store):
    files = make_file_table(
        spark, dict.fromkeys(["97.mat", "105.mat", "IR_9.mat"], recording(1))
    )
    snapshot = ingest(files, store, LoadOptions(catalog=standard_catalog(spark)))
    labels = dict(
        loads.windows_with_file_info(snapshot).select("filename", "label").collect()
    )
    assert labels == {"97.mat": "normal", "105.mat": "fault", "IR_9.mat": "fault"}


@pytest.mark.parametrize("order", ["abca", "cbab"])
def test_ingest_arrivals_is_order_independent_and_idempotent(spark, store, order):
    contents = {
        path: content for path, content in FIRST_LOAD_FILES.items() if "/" in path
    }
    for folder in order:
        batch = {
            path: content for path, content in contents.items() if path[0] == folder
        }
        snapshot = ingest_arrivals(
            make_file_table(spark, batch), store, load_options_for_day(1)
        )
    assert_state(snapshot, naive.Store().load(contents, RUN_TIME))


def test_watch_folder_ingests_files_as_they_arrive(spark, store, tmp_path):
    contents = {"b/x.mat": recording(1)}
    root = tmp_path / "data"
    ingest(
        FolderFiles.scan(spark, write_tree(root, contents)),
        store,
        load_options_for_day(1),
    )
    late_files = {
        "a/x.mat": recording(2, seed=1),
        "_IR1.mat": recording(1),
        "zero.mat": b"",
    }
    for arrivals in (
        late_files | {".slow.mat": recording(3)[:500]},
        {".slow.mat": recording(3)},
        {},
    ):
        contents |= arrivals
        job = watch_folder(
            write_tree(root, arrivals),
            store,
            str(tmp_path / "progress"),
            load_options_for_day(1),
        )
        run_available_now(job)
    assert store.snapshot().manifest.version == 3
    assert_state(store.snapshot(), naive.Store().load(contents, RUN_TIME))


class TestOnSampleTables:
    @pytest.fixture
    def contents(self, tables):
        return naive.recordings(read_stored_rows(tables, "raw_files"))

    @pytest.fixture
    def earlier(self, tables):
        ledger = read_stored_rows(tables, "source_files")
        return naive.Store(ledger, read_stored_rows(tables, "signal_windows"))

    @staticmethod
    def assert_ledger(actual_df, expected):
        rows = collect_rows(actual_df)
        assert len({row.pop("file_id") for row in rows}) == len(rows)
        expected_rows = [
            {name: row[name] for name in rows[0]}
            for row in expected.ledger_with_totals()
        ]
        assert_same_rows(list(map(naive.blur_error, rows)), expected_rows)

    @staticmethod
    def assert_windows(actual_df, expected):
        rows = collect_rows(actual_df.drop("load_status"))
        assert len({row.pop("window_id") for row in rows}) == len(rows)
        pairs = {(row["filename"], row.pop("file_id")) for row in rows}
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        assert_same_rows(rows, expected.window_rows())

    def test_first_load(self, spark, tables, contents):
        expected = naive.Store().load(contents, RUN_TIME)
        self.assert_windows(loads.ingest_first_load(spark, tables), expected)
        self.assert_ledger(streams.stream_file_ingest(spark, tables), expected)

    def test_first_load_with_catalog_labels(self, spark, tables, contents):
        expected = naive.Store().load(contents, RUN_TIME)
        for row in read_stored_rows(tables, "recording_catalog"):
            if row["filename"] in expected.entries:
                expected.entries[row["filename"]]["machine_condition"] = row[
                    "machine_condition"
                ]
        self.assert_ledger(loads.ingest_with_catalog_labels(spark, tables), expected)

    def test_incremental_load(self, spark, tables, contents, earlier):
        earlier.load(contents, RUN_TIME)
        self.assert_ledger(loads.ingest_incremental(spark, tables), earlier)
        self.assert_windows(loads.ingest_resume_after_stop(spark, tables), earlier)

    def test_incremental_load_into_database(self, spark, tables, contents, earlier):
        self.assert_ledger(
            loads.ingest_to_database(spark, tables), earlier.load(contents, RUN_TIME)
        )

    def test_full_reload(self, spark, tables, contents, earlier, without_broadcasts):
        earlier.load(contents, RUN_TIME, full_reload=True)
        self.assert_ledger(loads.ingest_full_reload(spark, tables), earlier)
        self.assert_windows(loads.store_compaction(spark, tables), earlier)

    def test_reports_reflect_updated_store(self, spark, tables, contents, earlier):
        windows = earlier.load(contents, RUN_TIME).window_rows()
        profile = loads.ingest_and_report(spark, tables).collect()
        assert [row.label for row in profile] == ["fault", "normal"]
        for row in profile:
            energies = [
                window["spectral_energy"]
                for window in windows
                if window["label"] == row.label
            ]
            non_null = [energy for energy in energies if energy is not None]
            assert row.n_windows == len(energies)
            assert row.avg_spectral_energy == round(sum(non_null) / len(non_null), 1)

    def test_cli_totals_match_reference(self, spark, tables, contents, earlier):
        settings = {"full_reload": True, "spec": WindowSpec(1024, 256, 48000)}
        new_rows = naive.Store().load(contents, RUN_TIME, **settings).window_rows()
        earlier.load(contents, RUN_TIME, **settings)
        statuses = [row["load_status"] for row in earlier.ledger_rows()]
        energies = [
            row["spectral_energy"]
            for row in new_rows
            if row["spectral_energy"] is not None
        ]
        assert loads.ingest_entry_point(
            spark, tables
        ).first().asDict() == pytest.approx(
            {
                "files_found": len(contents),
                "files_loaded": statuses.count("loaded"),
                "files_failed": statuses.count("failed"),
                "total_windows": len(earlier.window_rows()),
                "new_windows": len(new_rows),
                "new_avg_peak_freq": sum(row["peak_freq"] for row in new_rows)
                / len(new_rows),
                "new_avg_energy": sum(energies) / len(energies),
            }
        )
