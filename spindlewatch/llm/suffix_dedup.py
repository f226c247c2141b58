"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

A window is the first ``min_length`` bytes of a suffix. Its anchor (minimizer) is its q-gram with
the smallest hash. Equal windows have equal anchors, so anchors can partition the suffix array:

1. Group consecutive windows with the same anchor into runs. Skip runs whose anchor occurs once.
2. Extract the text each remaining run covers (a piece), deduplicate the pieces with a count, and
   partition them by anchor. Split skewed anchors using longer q-grams, down to single windows.
3. Sort the suffixes in each partition (Schürmann and Stoye, 2007): refine q-gram buckets by the
   bucket pointers at later offsets until all suffixes in a bucket share a full window.
4. Remove from the documents every window that shares its bucket with another.

Hashes are used only for partitioning; equality is checked on the bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    transform,
    zip_with,
)

from spindlewatch.llm.frames import (
    ROW_KEY,
    Batches,
    annotate,
    checkpoint,
    checkpoint_with_total,
    let,
    build_list_array,
    map_batches,
    restore_column_names,
    set_aside,
    slice_batches,
    rebatch_by_key,
    with_row_key,
)
from spindlewatch.llm.words import enumerate_segments, lengths_to_offsets, to_utf8_bytes
from spindlewatch.operators.joins import prefiltered_left_join, split_by_bitmap_filter

RUNS_SCHEMA = (
    "runs array<struct<anchor: long, first: int, n_windows: int, occurrences: int>>"
)
SPANS_TYPE = "array<struct<start: int, end: int>>"

INITIAL_GRAM = 4
MAX_RUN_LENGTH = 1 << 10
# Hash and sort this many bytes at a time so that the working arrays fit in the CPU cache.
STEP_BYTES = 1 << 16
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep: Sequence[str] = ("doc_id",),
    anchor_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove duplicated substrings of at least ``min_length`` bytes from each document.

    Returns one row per input row with the ``keep`` columns, ``n_bytes``, the removed byte ``spans``
    and the remaining bytes as ``kept``.

    A substring is duplicated if it also starts at another position in the same or another row. All
    occurrences are removed, including the first. Spans are maximal and end-exclusive. They may
    split a UTF-8 character, which ``make_valid_utf8`` can repair. ``anchor_bytes`` limits how much
    text is sorted at once and does not affect the result.

    Null text is treated as empty. Identical rows count as duplicates of each other, and rows with a
    null ``doc_id`` are processed normally. Texts may have any length, empty input gives empty
    output, and an output column overwrites a ``keep`` column of the same name.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    docs, passthrough_cols = set_aside(docs, keep)
    rows = with_row_key(docs, *passthrough_cols).withColumn(
        "bytes", col("text").cast("binary")
    )
    grams_per_window = max(min_length * 5 // 8, 1)
    candidate_runs = checkpoint(
        _find_candidate_runs(rows, min_length, grams_per_window)
    )

    prefiltered, _ = split_by_bitmap_filter(
        rows.select(*ROW_KEY, "bytes"), candidate_runs, *ROW_KEY
    )
    candidate_docs = prefiltered.join(candidate_runs, list(ROW_KEY))
    candidate_docs = candidate_docs.withColumns({"start": lit(0), "copies": lit(1)})
    pieces = _build_balanced_pieces(
        candidate_docs, min_length, grams_per_window, anchor_bytes
    )
    unique_runs = map_batches(
        pieces.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_find_unique_runs, min_length=min_length),
        "owner long, variant long, first int, n_windows int",
    )

    runs = (
        candidate_runs.select(*ROW_KEY, inline("runs"))
        .select(unique_runs.columns)
        .union(unique_runs)
    )
    endpoints = array("first", col("first") + col("n_windows"))
    boundaries = runs.groupBy(*ROW_KEY).agg(
        flatten(collect_list(endpoints)).alias("borders")
    )
    spans = map_batches(
        boundaries,
        partial(_boundaries_to_spans, min_length=min_length),
        f"owner long, variant long, spans {SPANS_TYPE}",
    )
    with_spans = prefiltered_left_join(
        rows, checkpoint(spans.where(F.size("spans") > 0)), *ROW_KEY
    ).withColumns(
        {
            "bytes": coalesce("bytes", lit(b"")),
            "spans": coalesce("spans", array().cast(SPANS_TYPE)),
        }
    )
    n_bytes = F.length("bytes").cast("long").alias("n_bytes")
    return restore_column_names(
        with_spans.select(
            *passthrough_cols, n_bytes, "spans", _bytes_outside_spans().alias("kept")
        ),
        keep,
    )


def compute_bucket_pointers(
    data: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the 1-based start position of each suffix's bucket in the suffix array.

    Suffixes are ordered by ``group_ids`` and then by their first ``depth`` bytes. Each refinement
    pass sorts the unresolved buckets by the latest pointers of the suffixes that start up to one
    sorted prefix length later.
    """
    size = len(data)
    sorted_depth = min(INITIAL_GRAM, depth)
    padded = np.append(data, np.zeros(sorted_depth, np.uint8))
    keys = reduce(
        lambda key, k: key << 8 | padded[k : k + size], range(sorted_depth), group_ids
    )
    suffixes = np.arange(size)
    positions = np.arange(1, size + 1)
    pointers = np.zeros(size + depth, np.int64)
    order = np.argsort(keys)
    while len(suffixes):
        suffixes, keys = suffixes[order], keys[order]
        is_bucket_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start[:-1])
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(~(is_bucket_start[:-1] & is_bucket_start[1:]))
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        # Keys are now out of order only within buckets, which the stable merge sort exploits.
        order = np.argsort(keys, kind="stable")
        sorted_depth += offset
    return pointers[:size]


def _find_candidate_runs(
    rows: DataFrame, min_length: int, grams_per_window: int
) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus.

    Documents without such runs are omitted.
    """
    doc_runs = checkpoint(_with_runs(rows, ROW_KEY, min_length, grams_per_window))
    # Collect the singleton anchors rather than the repeated ones to avoid hot keys in the join.
    singletons = (
        doc_runs.select(*ROW_KEY, posexplode("runs"))
        .groupBy("col.anchor")
        .agg(
            F.sum("col.occurrences").alias("n"),
            *_singleton_group_columns(*ROW_KEY, "pos"),
        )
        .where(col("n") == 1)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("pos").alias("lone"))
    )
    candidate_idx = array_except(
        transform("runs", lambda _, i: i), coalesce("lone", array())
    )
    return (
        doc_runs.dropDuplicates(list(ROW_KEY))
        .join(singletons, list(ROW_KEY), "left")
        .where(F.size("runs") > coalesce(array_size("lone"), lit(0)))
        .select(
            *ROW_KEY, transform(candidate_idx, lambda i: get("runs", i)).alias("runs")
        )
    )


def _build_balanced_pieces(
    texts: DataFrame, min_length: int, grams_per_window: int, max_bytes: int
) -> DataFrame:
    """Extract the distinct pieces covered by ``runs``, splitting anchors above ``max_bytes``."""
    piece = col("bytes").substr(col("first") + 1, col("n_windows") + (min_length - 1))
    pieces = checkpoint(
        texts.select(*ROW_KEY, "start", "copies", "bytes", inline("runs"))
        .withColumns({"bytes": piece, "start": col("start") + col("first")})
        .groupBy("anchor", "bytes")
        .agg(
            F.sum("copies").alias("copies"),
            *_singleton_group_columns(*ROW_KEY, "start"),
        )
    )
    if grams_per_window == 1:
        return pieces
    anchor_sizes = pieces.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("load"))
    skewed_anchors, n_skewed = checkpoint_with_total(
        anchor_sizes.where(col("load") > max_bytes), count("*")
    )
    if not n_skewed:
        return pieces
    grams_per_window = max(grams_per_window // 4, 1)
    skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").repartition(
        "bytes"
    )
    reanchored = _with_runs(
        skewed_pieces,
        (*ROW_KEY, "start", "copies", "bytes"),
        min_length,
        grams_per_window,
    )
    return pieces.join(skewed_anchors, "anchor", "left_anti").unionByName(
        _build_balanced_pieces(reanchored, min_length, grams_per_window, max_bytes)
    )


def _singleton_group_columns(*names: str) -> list[Column]:
    """Build aggregates for columns whose values are only used for single-row groups."""
    return [F.min(name).alias(name) for name in names]


def _with_runs(
    rows: DataFrame, keep: Sequence[str], min_length: int, grams_per_window: int
) -> DataFrame:
    return annotate(
        rows,
        lambda texts: [_compute_runs(texts, min_length, grams_per_window)],
        RUNS_SCHEMA,
        keep,
        ("bytes",),
    )


def _compute_runs(
    texts: pa.Array, min_length: int, grams_per_window: int
) -> pa.ListArray:
    """Group each text's windows of ``grams_per_window`` overlapping q-grams into runs by anchor."""
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = lengths_to_offsets([*map(len, encoded)])
    changes, anchors = _find_anchor_changes(data, min_length, grams_per_window)

    ends = offsets[1:] - (min_length - 1)
    starts = np.union1d(changes, offsets[:-1])
    row_idx = np.searchsorted(offsets[:-1], starts, side="right") - 1
    starts, row_idx = starts[starts < ends[row_idx]], row_idx[starts < ends[row_idx]]
    run_anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]

    # Periodic text yields adjacent runs with the same anchor. Merge them and count the occurrences.
    chunk_idx = (starts - offsets[row_idx]) // MAX_RUN_LENGTH
    is_run_start = np.ones(len(starts), np.bool_)
    is_run_start[1:] = (
        np.diff(row_idx) | np.diff(run_anchors) | np.diff(chunk_idx)
    ) != 0
    run_start_idx = np.flatnonzero(is_run_start)
    occurrences = np.diff(run_start_idx, append=len(starts))
    starts = starts[run_start_idx]
    row_idx = row_idx[run_start_idx]
    run_anchors = run_anchors[run_start_idx]
    return build_list_array(
        np.searchsorted(row_idx, np.arange(len(encoded) + 1)),
        anchor=run_anchors,
        first=starts - offsets[row_idx],
        n_windows=np.minimum(np.diff(starts, append=len(data)), ends[row_idx] - starts),
        occurrences=occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, min_length: int, grams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    position_mask = np.uint64((1 << (STEP_BYTES + grams_per_window).bit_length()) - 1)
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for chunk_start in range(0, len(data) - min_length + 1, STEP_BYTES):
        hashes = data[chunk_start : chunk_start + STEP_BYTES + min_length - 1].astype(
            np.uint64
        )
        for step in _iter_doubling_shifts(min_length - grams_per_window + 1):
            hashes = (
                hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 1 << 64))
                + hashes[step:]
            )
        hashes *= np.uint64(HASH_MULTIPLIER)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _iter_doubling_shifts(grams_per_window):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        positions = (minimizers & position_mask).view(np.int64)
        change_idx = np.flatnonzero(
            np.diff(positions, prepend=prev_position - chunk_start)
        )
        changes.append(change_idx + chunk_start)
        anchors.append(hashes[positions[change_idx]])
        prev_position = positions[-1] + chunk_start
    return np.concatenate(changes), np.concatenate(anchors).view(np.int64)


def _iter_doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to ``length`` elements by doubling."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _find_unique_runs(batches: Batches, min_length: int) -> Iterator[list]:
    """Yield the runs of unique windows, i.e. those in singleton buckets of the suffix array."""
    for pieces in rebatch_by_key(slice_batches(batches, "bytes", STEP_BYTES), "anchor"):
        texts = to_utf8_bytes(pieces["bytes"])
        lengths = np.array([*map(len, texts)])
        _, group_ids = np.unique(pieces["anchor"].to_numpy(), return_inverse=True)
        data = np.frombuffer(b"".join(texts), np.uint8)
        piece_idx, positions = enumerate_segments(lengths - (min_length - 1))
        window_offsets = lengths_to_offsets(lengths)[piece_idx] + positions
        buckets = compute_bucket_pointers(
            data, np.repeat(group_ids, lengths), min_length
        )[window_offsets]
        unique_idx = np.flatnonzero(
            np.bincount(buckets, pieces["copies"].to_numpy()[piece_idx])[buckets] == 1
        )
        run_start_idx = np.flatnonzero(
            np.diff(window_offsets[unique_idx], prepend=-2) > 1
        )
        source = pieces.select([*ROW_KEY, "start"]).take(
            piece_idx[unique_idx[run_start_idx]]
        )
        starts = source["start"].to_numpy() + positions[unique_idx[run_start_idx]]
        yield [
            source["owner"],
            source["variant"],
            starts,
            np.diff(run_start_idx, append=len(unique_idx)),
        ]


def _boundaries_to_spans(batches: Batches, min_length: int) -> Iterator[list]:
    """Convert the boundaries of candidate and unique runs into duplicated byte spans.

    Two boundaries at the same position cancel, which subtracts the unique runs from the candidates.
    """

    def build_spans(boundaries: np.ndarray) -> list[tuple[int, int]]:
        positions, counts = np.unique(boundaries, return_counts=True)
        spans: list[tuple[int, int]] = []
        for first, stop in positions[counts % 2 == 1].reshape(-1, 2).tolist():
            start = spans.pop()[0] if spans and spans[-1][1] >= first else first
            spans.append((start, stop + min_length - 1))
        return spans

    for batch in batches:
        spans = [
            build_spans(boundaries.values.to_numpy()) for boundaries in batch["borders"]
        ]
        yield [batch["owner"], batch["variant"], spans]


def _bytes_outside_spans() -> Column:
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), F.length("bytes"))

    def concat_gaps(data: Column) -> Column:
        parts = zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return let(col("bytes"), concat_gaps)
