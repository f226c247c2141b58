"""Tokenize batches of text and count word frequencies across a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from spindlewatch.llm.frames import Batches, map_batches, slice_batches

WHITESPACE = r"\x20\x09-\x0D"

# Lookup tables that flag which byte values are part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

COUNTING_SLICE_BYTES = 1 << 23


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, stored ASCII-lowercased and space-padded in ``data``.

    Text ``i`` starts at byte ``origins[i]`` and spans words ``offsets[i]`` to ``offsets[i + 1]``.
    Word ``j`` spans bytes ``edges[2 * j]`` to ``edges[2 * j + 1]``.
    """

    data: bytes
    origins: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b""]).lower()
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, np.searchsorted(boundaries, text_starts) // 2, boundaries
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary as bytes."""
        byte_offsets = np.append(self.edges, len(self.data)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(self.edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self.edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def count_words(docs: DataFrame, word_bytes: bytes = NON_WHITESPACE) -> DataFrame:
    """Return each distinct ``word`` in the corpus, as bytes, with its occurrence count ``n``."""

    def count_per_batch(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, size=COUNTING_SLICE_BYTES):
            word_ids, vocabulary = Words.find(batch["text"], word_bytes).numbered()
            yield vocabulary, np.bincount(word_ids)

    partial_counts = map_batches(
        docs.select("text"), count_per_batch, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, ordered by descending count, then by word.

    ``counts`` should be a materialized ``count_words`` result. A histogram of the counts gives the
    frequency cutoff, so only words that meet it are shuffled to a single task.
    """
    histogram = counts.groupBy("n").count().orderBy(desc("n")).limit(limit).toPandas()
    histogram = histogram.sort_values("n", ascending=False)
    min_count = int(
        min(
            histogram.n[histogram["count"].cumsum() - histogram["count"] < limit],
            default=0,
        )
    )
    top_words = (
        counts.where(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])
