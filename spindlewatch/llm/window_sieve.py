"""A Bloom filter of word windows, used to rule out texts that contain no benchmark passage."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or
from xxhash import xxh3_64_intdigest

from spindlewatch.llm.frames import Batches, annotate, map_batches, slice_batches
from spindlewatch.llm.words import LETTER_OR_DIGIT, Words, enumerate_segments

# Cap the filter size because it is broadcast. Larger inputs raise the false positive rate.
MAX_BYTES = 1 << 26
N_PROBES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowSieve:
    """A Bloom filter with ``bits`` packed as int64 and the indexed window ``lengths`` in words."""

    bits: np.ndarray
    lengths: frozenset[int]

    @classmethod
    def of(cls, items: DataFrame, window_size: int, n_bytes: int) -> "WindowSieve":
        """Build a filter from every word window in the items' ``text``.

        An item shorter than ``window_size`` counts as a single window. When ``n_bytes`` matches the
        total size of the items, the false positive rate is about one in a million windows.
        """
        n_cells = min(n_bytes, MAX_BYTES) // 8 + 1

        def emit_bit_masks(batches: Batches) -> Iterator[tuple]:
            for batch in slice_batches(batches):
                for hashes in _hash_longest_windows(
                    Words.find(batch["text"], LETTER_OR_DIGIT), window_size
                ):
                    for _ in range(N_PROBES):
                        hashes, cell_indices, bit_masks = _probe(hashes, n_cells)
                        yield cell_indices, bit_masks

        def get_window_lengths(texts: pa.Array) -> list:
            return [np.minimum(Words.find(texts, LETTER_OR_DIGIT).counts, window_size)]

        probes = map_batches(items.select("text"), emit_bit_masks, "cell int, bit long")
        cells = probes.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(n_cells, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        lengths = (
            annotate(items, get_window_lengths, "n_words long", ()).distinct().collect()
        )
        return cls(bits, frozenset(row.n_words for row in lengths))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return all rows whose ``text`` contains an indexed window, plus a few false positives."""
        broadcast_filter = df.sparkSession.sparkContext.broadcast(vars(self))

        def filter_batches(batches: Batches) -> Iterator[list]:
            bloom_filter = WindowSieve(**broadcast_filter.value)
            for batch in slice_batches(batches):
                yield batch.filter(bloom_filter.passes(batch["text"])).columns

        return map_batches(df, filter_batches, df.schema)

    def passes(self, texts: pa.Array) -> np.ndarray:
        words = Words.find(texts, LETTER_OR_DIGIT)
        is_candidate = np.zeros(len(texts), np.bool_)
        for _, text_indices, hashes in _hash_windows(words, self.lengths):
            for _ in range(N_PROBES):
                hashes, cell_indices, bit_masks = _probe(hashes, len(self.bits))
                is_set = self.bits[cell_indices] & bit_masks != 0
                text_indices = text_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[text_indices] = True
        return is_candidate


def _hash_windows(words: Words, lengths: Collection[int]) -> Iterator[tuple]:
    """Yield ``(length, text indices, hashes)`` for all windows of each given length."""
    word_ids, vocabulary = words.numbered()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )[word_ids]
    text_indices, positions = enumerate_segments(words.counts)
    words_left = words.counts[text_indices] - positions
    hashes = np.zeros(len(word_hashes), np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes + np.roll(word_hashes, 1 - length)) * HASH_MULTIPLIER
        if length in lengths:
            is_complete = words_left >= length
            yield length, text_indices[is_complete], hashes[is_complete]


def _hash_longest_windows(words: Words, window_size: int) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's longest windows, up to ``window_size`` words."""
    max_lengths = np.minimum(words.counts, window_size)
    for length, text_indices, hashes in _hash_windows(words, set(max_lengths.tolist())):
        yield hashes[max_lengths[text_indices] == length]


def _probe(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, ...]:
    """Rehash and return the new hashes with their cell indices and bit masks."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
    positions = (hashes >> np.uint64(24)).astype(np.int64)
    return (
        hashes,
        ((positions >> 6) % n_cells).astype(np.int32),
        np.int64(1) << (positions & 63),
    )
