"""Tests for the store's tables, constraints and maintenance operations."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from spindlewatch.operators.admission import ConstraintError, admit_windows
from spindlewatch.operators.validation import audit_integrity
from spindlewatch.plans import upkeep
from spindlewatch.queries import loads, streams
from spindlewatch.queries.inputs import RUN_TIME
from spindlewatch.schemas import FEATURES
from spindlewatch.sources.catalog import standard_catalog
from spindlewatch.store import Store
from tests.support import naive
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    collect_rows,
    read_stored_rows,
)


def entries(spark, *pairs):
    return spark.createDataFrame(pairs, "filename string, machine_condition string")


def staged(spark, *rows):
    """Build staged windows from (batch_id, filename, window_index, label), with mean = batch_id."""
    columns = ("batch_id", "filename", "window_index", "label")
    records = [
        {"row_id": i, "mean": float(row[0]), "std": math.inf, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return make_dataframe(spark, "staged_windows", records)


def report(update_id, filename, day, status, **overrides):
    return {
        "update_id": update_id,
        "filename": filename,
        "machine_condition": "fault",
        "sampling_rate_hz": 48000,
        "n_windows": update_id,
        "n_skipped": 0,
        "load_status": status,
        "load_error": "too short to segment" if status == "failed" else None,
        "reported_at": datetime(2025, 6, day),
        **overrides,
    }


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with files a and b registered in its ledger."""
    new_store = Store(spark, str(tmp_path / "store")).create()
    new_store.commit(entries(spark, ("a", "normal"), ("b", "fault")), run_time=RUN_TIME)
    return new_store


def test_snapshot_raises_before_store_is_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).snapshot()


def test_create_and_register_are_idempotent(spark, store):
    initial_rows = collect_rows(
        upkeep.register_recordings(standard_catalog(spark), store).ledger()
    )
    upkeep.register_recordings(standard_catalog(spark), store.create()).register_views()
    assert len(initial_rows) == 42
    assert_same_rows(spark.sql("select * from source_files"), initial_rows)
    assert spark.sql("select * from signal_windows").count() == 0


@pytest.mark.parametrize(
    "pairs", [[("c", "Fault")], [("c", None)], [(None, "fault")], [("c", "fault")] * 2]
)
def test_rejects_invalid_ledger_entries(spark, store, pairs):
    manifest_before = store.snapshot().manifest
    with pytest.raises(ConstraintError):
        store.commit(entries(spark, ("fine", "normal"), *pairs))
    assert store.publish().manifest == manifest_before


def test_rejects_invalid_windows(spark, store, tmp_path):
    invalid_rows = {
        "missing_filename": (1, None, 1, "fault"),
        "missing_index": (1, "a", None, "fault"),
        "missing_label": (1, "a", 1, None),
        "bad_label": (1, "a", 1, "fault "),
        "repeated_key": (1, "a", 0, "normal"),
        "unknown_file": (1, "A", 1, "fault"),
    }
    manifest_before = store.snapshot().manifest
    for rule, row in invalid_rows.items():
        with pytest.raises(ConstraintError, match=rf"\['{rule}'\]"):
            store.commit(windows=staged(spark, (1, "a", 0, "fault"), row))
    assert store.publish().manifest == manifest_before
    assert len(list((tmp_path / "store" / "signal_windows").iterdir())) == 1


def test_rejects_concurrent_writer(spark, store):
    store.stage(entries(spark, ("c", "fault")))
    with pytest.raises(FileExistsError):
        Store(spark, store.root).stage(entries(spark, ("d", "fault")))
    assert {row.filename for row in store.publish().ledger().collect()} == {
        "a",
        "b",
        "c",
    }


def test_latest_valid_batch_replaces_all_windows_for_file(spark, store, tmp_path):
    initial_rows = [(0, name, index, "normal") for name in "ab" for index in range(3)]
    initial_snapshot = store.commit(windows=staged(spark, *initial_rows))
    batches_df = staged(
        spark,
        (1, "a", 0, "fault"),
        (2, "a", -1, "fault"),
        (2, "a", 63, "fault"),
        (3, "a", 0, "fault"),
        (3, "a", 1, "unknown"),
        (3, "b", 5, "fault"),
        (3, "b", 5, "fault"),
    )
    upkeep.replace_windows(batches_df, store, str(tmp_path / "rejects"))
    stored_df = loads.windows_with_file_info(store.snapshot()).select(
        "filename", "window_index", "mean", "std"
    )
    unchanged_rows = [("b", index, 0.0, None) for index in range(3)]
    assert sorted(stored_df.collect()) == [
        ("a", -1, 2.0, None),
        ("a", 63, 2.0, None),
        *unchanged_rows,
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "filename", "broken_rules"
    )
    assert sorted(rejects_df.collect()) == [
        ("a", ["bad_label"]),
        ("b", ["repeated_key"]),
    ]
    assert initial_snapshot.windows().count() == 6

    before, after = store.snapshot(), store.compact()
    assert "Join" not in get_executed_plan(before.windows())
    assert_same_rows(after.windows(), collect_rows(before.windows()))
    assert_same_rows(after.ledger(), collect_rows(before.ledger()))
    assert "Join" not in get_executed_plan(after.windows()) + get_executed_plan(
        after.ledger()
    )


def test_commit_rewrites_only_affected_parquet_files(spark, store):
    def commit_and_get_file_paths(*row):
        windows_df = store.commit(windows=staged(spark, row)).windows()
        return dict(windows_df.select("mean", "_metadata.file_path").collect())

    before = commit_and_get_file_paths(1, "a", 0, "fault")
    assert commit_and_get_file_paths(2, "b", 0, "fault").keys() == {1, 2}
    after = commit_and_get_file_paths(3, "b", 7, "fault")
    assert after.keys() == {1, 3} and after[1] == before[1]


def test_assigns_window_ids_without_shuffle(spark, store):
    rows = [
        (1, name, index, "fault")
        for name in "ab"
        for index in (-(2**31), 0, 1, 2**31 - 1)
    ]
    new_windows = admit_windows(
        staged(spark, *rows), store.snapshot().ledger(), 70, lit(None)
    )
    ids = {row.window_id for row in new_windows.rows.collect()}
    assert len(ids) == 8 and min(ids) > 70 and max(ids) == new_windows.last_window_id
    assert "Exchange hashpartitioning" not in get_executed_plan(new_windows.rows)


def test_merge_handles_late_duplicate_and_invalid_reports(spark, store):
    expected = naive.Store(collect_rows(store.snapshot().ledger()))
    latest = [report(1, "a", 9, "failed"), report(2, "new", 9, "failed")]
    tied = [report(4, "b", 5, "pending"), report(3, "b", 5, "failed")]
    late = [report(5, "a", 3, "loaded"), report(6, "new", 3, "loaded")]
    very_late = [report(7, "a", 1, "loaded"), report(8, "new", 1, "pending"), tied[1]]
    invalid = [
        report(9, "a", 20, "LOADED"),
        report(10, "x", 20, "loaded", n_skipped=None),
    ]
    for batch in (latest * 2 + tied, late + invalid, very_late, late):
        snapshot = upkeep.merge_status_reports(
            make_dataframe(spark, "ledger_updates", batch), store
        )
        assert "Join" not in get_executed_plan(snapshot.ledger())
    expected.report(latest + tied + late + very_late + invalid)
    assert_same_rows(snapshot.ledger().drop("file_id"), expected.ledger_rows())


def test_audit_counts_each_violation_type(spark, store):
    ledger_df = store.snapshot().ledger()
    ledger_df = ledger_df.unionByName(
        ledger_df.limit(1).withColumn("load_status", lit("done"))
    )
    orphan = {"window_id": 1, "file_id": -5, "window_index": 0, "created_at": RUN_TIME}
    windows_df = make_dataframe(
        spark, "signal_windows", [{**orphan, "label": "fault"}, orphan]
    )
    counts = {
        row[1]: row[2]
        for row in audit_integrity(ledger_df, windows_df)
        .where("n_violations > 0")
        .collect()
    }
    unique_keys = ["file_id", "filename", "window_id", "file_id_window_index"]
    expected = {"load_status_allowed": 1, "label_required": 1, "file_id_in_ledger": 2}
    assert counts == expected | {f"{key}_unique": 2 for key in unique_keys}


def test_sample_tables_pass_audit(spark, tables):
    audit_df = audit_integrity(
        loads.ledger(spark, tables), loads.windows(spark, tables)
    )
    assert [row.n_violations for row in audit_df.collect()] == [0] * 21


def test_audit_counts_violating_rows_in_restored_tables(spark, tables):
    counts = {
        row[:2]: row.n_violations
        for row in loads.store_integrity_audit(spark, tables).collect()
    }
    files, windows = (
        read_stored_rows(tables, f"restored_{name}") for name in ("files", "windows")
    )
    known_file_ids = {None, *(row["file_id"] for row in files)}
    filename_counts = Counter(row["filename"] for row in files)
    n_orphans = sum(row["file_id"] not in known_file_ids for row in windows)
    assert counts["signal_windows", "file_id_in_ledger"] == n_orphans > 0
    assert counts["source_files", "filename_required"] == filename_counts.pop(None, 0)
    assert (
        counts["source_files", "filename_unique"]
        == sum(n for n in filename_counts.values() if n > 1)
        > 0
    )


def test_bootstrap_applies_defaults(spark, tables):
    rows = collect_rows(loads.store_bootstrap(spark, tables))
    assert len({row.pop("file_id") for row in rows} - {None}) == len(rows)
    defaults = {
        "sampling_rate_hz": 12000,
        "n_windows": 0,
        "n_skipped": 0,
        "load_status": "pending",
    }
    defaults |= {"load_error": None, "created_at": RUN_TIME, "loaded_at": None}
    assert_same_rows(
        rows,
        [
            {
                "filename": row["filename"],
                "machine_condition": row["machine_condition"],
                **defaults,
            }
            for row in read_stored_rows(tables, "recording_catalog")
        ],
    )


@pytest.mark.parametrize("query", [loads.ledger_upsert, streams.stream_ledger_upsert])
def test_ledger_upsert_with_sample_reports(spark, tables, query):
    ledger = read_stored_rows(tables, "source_files")
    rows = collect_rows(query(spark, tables))
    filenames_by_id = {row.pop("file_id"): row["filename"] for row in rows}
    assert len(filenames_by_id) == len(rows)
    assert all(filenames_by_id[row["file_id"]] == row["filename"] for row in ledger)
    expected = naive.Store(ledger).report(read_stored_rows(tables, "ledger_updates"))
    assert_same_rows(rows, expected.entries.values())


def test_replace_file_windows_with_sample_batches(spark, tables, without_broadcasts):
    file_ids = {
        row["filename"]: row["file_id"]
        for row in read_stored_rows(tables, "source_files")
    }
    violations = loads.staged_window_validation(spark, tables).collect()
    rejected_keys = {(row.batch_id, row.filename) for row in violations}
    batches = defaultdict(list)
    windows_by_file = defaultdict(list)
    for row in read_stored_rows(tables, "signal_windows"):
        windows_by_file[row["file_id"]].append(
            {**naive.omit_keys(row, "created_at"), "batch_id": None}
        )
    for row in read_stored_rows(tables, "staged_windows"):
        null_overrides = {
            name: None for name in FEATURES if not math.isfinite(row[name] or 0)
        }
        batches[row["batch_id"], row.pop("filename")].append(
            naive.omit_keys(row, "row_id") | null_overrides
        )
    for batch_id, name in sorted(batches.keys() - rejected_keys):
        windows_by_file[file_ids[name]] = [
            {**row, "file_id": file_ids[name]} for row in batches[batch_id, name]
        ]

    rows = collect_rows(loads.replace_file_windows(spark, tables))
    assert len({row["window_id"] for row in rows}) == len(rows)
    assert_same_rows(
        [
            row if row["batch_id"] is None else naive.omit_keys(row, "window_id")
            for row in rows
        ],
        [row for windows in windows_by_file.values() for row in windows],
    )
