from dataclasses import replace

import numpy as np
import pytest

from spindlewatch.llm.cuckoo import CuckooFilter
from spindlewatch.llm.line_dedup import LineIndex
from tests.llm.corpora import corpus, sort_rows, edge_case_rows, collect_sorted_tuples

FOOTER = "Subscribe to our letter"
EARLY_ROWS = [
    (5, f"{FOOTER}\nonly in five\n{FOOTER}\n123456789\n"),
    (7, f"\t{FOOTER.upper()} \r\n123456789\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n1234567890"),
    (9, "ééééééééé\néééééééééé\n1234567890\ntwice in nine\ntwice in nine"),
    (None, FOOTER),
    *edge_case_rows(),
]
LATE_ROWS = [
    (i, f"{FOOTER}\nshared by the pair {i // 2}") for i in (2, *range(100, 300))
]


def brute_force(rows):
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(line.encode().strip().lower().decode(), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            x
            for x, key in zip(lines, keys)
            if not doc_id or len(key) < 10 or first_doc_ids[key] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_deduplicates(spark, index, rows, **options):
    assert collect_sorted_tuples(
        index.deduplicate(corpus(spark, rows), **options)
    ) == sort_rows(brute_force(rows))


@pytest.fixture(scope="module")
def early(spark):
    return LineIndex.empty(spark, n_shards=3).insert(corpus(spark, EARLY_ROWS))


@pytest.fixture(scope="module")
def both(spark, early):
    return early.insert(corpus(spark, [*LATE_ROWS, *EARLY_ROWS[:2]]))


def test_cuckoo_filter_supports_lookup_and_delete():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 24_000))
    cuckoo = CuckooFilter.of(keys)
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 0.001
    )
    assert not CuckooFilter.of(keys[:10]).insert(keys[10:100])


def test_handles_key_normalization_ties_and_edge_cases(spark, early):
    assert_deduplicates(spark, early, EARLY_ROWS)


def test_incremental_insert_matches_bulk_insert(spark, both):
    assert_deduplicates(spark, both, EARLY_ROWS + LATE_ROWS)


def test_deduplicates_without_broadcasting_filters(spark, both, without_broadcasts):
    assert_deduplicates(spark, both, EARLY_ROWS + LATE_ROWS, max_broadcast_bytes=0)


def test_delete_reverts_insert_after_reload(spark, early, both, tmp_path):
    both.save(str(tmp_path))
    reverted = LineIndex.load(spark, str(tmp_path)).delete(
        corpus(spark, [*LATE_ROWS, (None, ""), (4, "")])
    )
    assert collect_sorted_tuples(
        reverted.counts, *early.counts.columns
    ) == collect_sorted_tuples(early.counts)
    fingerprints = (
        CuckooFilter.from_bytes(row.fingerprints).table
        for row in reverted.filters.collect()
    )
    assert sum(map(np.count_nonzero, fingerprints)) == 2
    assert_deduplicates(spark, reverted, EARLY_ROWS)


def test_shard_count_doubles_as_duplicate_lines_are_added(spark, early, tmp_path):
    replace(early, shard_keys=10).insert(corpus(spark, LATE_ROWS)).save(str(tmp_path))
    resharded = LineIndex.load(spark, str(tmp_path))
    assert (early.n_shards, resharded.n_shards, resharded.shard_keys) == (3, 12, 10)
    fingerprints = [
        CuckooFilter.from_bytes(row.fingerprints).table
        for row in resharded.filters.collect()
    ]
    assert (
        sum(map(np.count_nonzero, fingerprints)) == 102
        and max(map(np.count_nonzero, fingerprints)) < 20
    )
    assert_deduplicates(spark, resharded, EARLY_ROWS + LATE_ROWS)


def test_handles_empty_table(spark):
    assert_deduplicates(spark, LineIndex.empty(spark).insert(corpus(spark, [])), [])
