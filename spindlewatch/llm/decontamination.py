"""Detect benchmark contamination (question and answer passages) with an Aho-Corasick automaton.

The benchmark and documents use the same normalisation: A-Z is lower-cased and word separators are
collapsed to a single space. Each word n-gram of a benchmark item becomes a pattern. The automaton
scans each document once, without a shuffle. Matches are then mapped back to the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from spindlewatch.llm.frames import (
    ROW_KEY,
    annotate,
    checkpoint,
    restore_column_names,
    set_aside,
    with_row_key,
)
from spindlewatch.llm.window_sieve import WindowSieve
from spindlewatch.llm.words import LETTER_OR_DIGIT, Words, lengths_to_offsets
from spindlewatch.operators.joins import prefiltered_left_join

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
FINDINGS_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_text_bytes: int = 1 << 19,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep``, ``n_words``, ``n_hit``, ``spans`` and sorted matching ``item_ids`` per row.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and its answer. A field
    shorter than ``ngram_size`` words becomes a single pattern. A span is a maximal run of matched
    words, with word and code point offsets into the original text; end offsets are exclusive.

    An automaton uses about 500 times its text size in memory per worker, so a benchmark larger than
    ``automaton_text_bytes`` is sharded across several automata, with identical results. All shards
    but one scan only the documents that pass a Bloom filter of their n-grams, so the number of full
    corpus scans does not grow with the benchmark.

    Every input row is returned, including duplicates and rows with a null ``doc_id``. Null or empty
    texts and fields have no words and match nothing. Rows sharing an ``item_id`` count as one item,
    and a null ``item_id`` is reported as an empty string. Texts may have any length, empty input
    produces empty output, and an output column replaces a ``keep`` column of the same name.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        explode(array(*fields)).alias("text"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / automaton_text_bytes)
    shard_id = when(isnotnull("text"), pmod(xxhash64("item_id", "text"), lit(n_shards)))

    docs, passthrough_cols = set_aside(docs, keep)
    keyed_docs = with_row_key(docs, *passthrough_cols)
    if n_shards == 1:
        partial_result = _with_empty_matches(keyed_docs)
    else:
        remaining_items = checkpoint(
            items.withColumn("part", shard_id).where(col("part") > 0)
        )
        candidates = WindowSieve.of(remaining_items, ngram_size, total_bytes).suspects(
            keyed_docs.select(*ROW_KEY, "text")
        )
        shards = [
            remaining_items.where(col("part") == index) for index in range(1, n_shards)
        ]
        partial_result = prefiltered_left_join(
            keyed_docs,
            _scan_benchmark_parts(
                checkpoint(candidates.distinct()), shards, ngram_size
            ),
            *ROW_KEY,
        )

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    result = _append_matches(
        partial_result, items.where(shard_id == 0), ngram_size, passthrough_cols
    )
    result = result.select(
        *passthrough_cols, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )
    return restore_column_names(result, keep)


def _with_empty_matches(docs: DataFrame) -> DataFrame:
    null_cols = {
        "spans": lit(None).cast(SPANS_TYPE),
        "item_ids": lit(None).cast("array<string>"),
    }
    return docs.withColumns(null_cols)


def _scan_benchmark_parts(
    docs: DataFrame, shards: Sequence[DataFrame], ngram_size: int
) -> DataFrame:
    """Aggregate unmerged ``spans`` and ``item_ids`` across shards for each matching ``ROW_KEY``."""
    shard_results = (
        _append_matches(_with_empty_matches(docs), items, ngram_size, ROW_KEY)
        for items in shards
    )
    matches = reduce(
        DataFrame.union,
        (checkpoint(df.where(size("spans") > 0)) for df in shard_results),
    )
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    return checkpoint(matches.groupBy(*ROW_KEY).agg(*agg_exprs))


def _append_matches(
    docs: DataFrame, items: DataFrame, ngram_size: int, keep: Sequence[str]
) -> DataFrame:
    """Merge matches against ``items`` into each row's existing ``spans`` and ``item_ids``."""
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(items.toArrow(), ngram_size)
    )

    def match_batch(
        texts: pa.Array, existing_spans: pa.Array, existing_ids: pa.Array
    ) -> tuple:
        words = Words.find(texts, LETTER_OR_DIGIT)
        spans = [
            [tuple(span.values()) for span in row or ()]
            for row in existing_spans.to_pylist()
        ]
        item_ids = [set(row or ()) for row in existing_ids.to_pylist()]
        for row, span, matched_ids in _find_matches(broadcast_automaton.value, words):
            spans[row].append(span)
            item_ids[row].update(matched_ids)
        return (
            words.counts,
            [_merge_spans(row) for row in spans],
            [sorted(row) for row in item_ids],
        )

    return annotate(
        docs, match_batch, FINDINGS_SCHEMA, keep, inputs=("text", "spans", "item_ids")
    )


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words surrounded by single spaces (one character per byte) and the space offsets."""
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(LETTER_OR_DIGIT), np.bool_).copy()
    space_offsets = np.append(0, words.edges[1::2])
    data[space_offsets], keep_mask[space_offsets] = ord(" "), True
    lengths = words.edges[1::2] - words.edges[::2]
    return data[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(lengths + 1)


def _build_automaton(items: pa.Table, ngram_size: int) -> ahocorasick.Automaton | None:
    """Build an automaton mapping patterns to (word count, item IDs), or None if there are none."""
    words = Words.find(items["text"], LETTER_OR_DIGIT)
    text, space_offsets = _normalise_words(words)
    ids_by_pattern = defaultdict(set)
    for item_id, first_word, n_words in zip(
        items["item_id"].to_pylist(), words.offsets, words.counts
    ):
        if length := min(ngram_size, n_words):
            for start in range(first_word, first_word + n_words - length + 1):
                ids_by_pattern[
                    text[space_offsets[start] : space_offsets[start + length] + 1]
                ].add(item_id)
    if not ids_by_pattern:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids)))
    automaton.make_automaton()
    return automaton


def _find_matches(automaton: ahocorasick.Automaton | None, words: Words) -> list[tuple]:
    """Return (row index, span, item IDs) for each match that does not cross a document boundary."""
    text, space_offsets = _normalise_words(words)
    matches = list(automaton.iter(text)) if automaton else []
    if not matches:
        return []
    end_word = np.searchsorted(space_offsets, [end_offset for end_offset, _ in matches])
    first_word = end_word - [length for _, (length, _) in matches]
    row_idx = np.searchsorted(words.offsets, first_word, side="right") - 1
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    doc_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.origins[row_idx],
            words.edges[2 * first_word],
            words.edges[2 * end_word - 1],
        )
    )
    word_offset = words.offsets[row_idx]
    spans = np.column_stack(
        [
            first_word - word_offset,
            end_word - word_offset,
            start - doc_start,
            end - doc_start,
        ]
    )
    valid_indices = np.flatnonzero(end_word <= words.offsets[row_idx + 1])
    return [
        (row_idx[i], tuple(spans[i].tolist()), matches[i][1][1]) for i in valid_indices
    ]


def _merge_spans(spans: list[tuple]) -> list[dict]:
    """Merge overlapping or adjacent spans."""
    merged: list[dict] = []
    for span in (dict(zip(SPAN_FIELDS, values)) for values in sorted(spans)):
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end_word=span["end_word"], end=span["end"])
    return merged
