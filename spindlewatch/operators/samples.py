"""Operators over uploaded samples: ``filename``, ``sample_index`` and ``amplitude`` rows.

Samples may be missing, duplicated or out of order, and a recording may be far too large for one row
or task. Rows are first aggregated into blocks of consecutive sample indexes, which deduplicates
them and reduces the shuffle to about eight bytes per sample. Blocks are then grouped into chunks
with a fixed number of windows, which bounds the size of every group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    kurtosis,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from spindlewatch.functions.columns import finite_or_null, integer_divide
from spindlewatch.functions.spectral import CREST_EPSILON, compute_feature_matrix
from spindlewatch.operators.expand import expand_rows
from spindlewatch.operators.windows import PACKED_FEATURE_FIELDS, unpack_features
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec

# Each sample in a block is one column of a hash aggregate, which slows down beyond this width.
SAMPLES_PER_BLOCK = 32

CHUNK_SAMPLES = 1 << 15
CHUNK_FIELDS = f"window_index array<bigint>, {PACKED_FEATURE_FIELDS}"


def amplitude_or_infinity() -> Column:
    """Map null and non-finite amplitudes to infinity to distinguish them from missing samples."""
    return coalesce(finite_or_null("amplitude"), lit(math.inf)).alias("amplitude")


@dataclass(frozen=True)
class ChunkSpec:
    """Chunk layout: chunk ``c`` holds ``n_windows`` windows in ``length`` samples from ``c * step``."""

    spec: WindowSpec

    @property
    def n_windows(self) -> int:
        return math.ceil(max(CHUNK_SAMPLES, 8 * self.spec.size) / self.spec.stride)

    @property
    def step(self) -> int:
        return self.n_windows * self.spec.stride

    @property
    def length(self) -> int:
        return self.step - self.spec.stride + self.spec.size

    def reached_by(self, first: Column, last: Column) -> Column:
        """Return an array of indexes of the chunks that may overlap samples ``first`` to ``last``."""
        overlap = max(0, self.length - self.step)
        start = greatest(first - overlap, lit(0))
        return sequence(
            integer_divide(start, self.step), integer_divide(last, self.step)
        )

    def blank_signal(self) -> np.ndarray:
        """Allocate a chunk's signal buffer, filled with NaN to mark every sample as missing."""
        return np.full(self.length, np.nan)

    def fill(
        self, signal: np.ndarray, chunk: int, indexes: np.ndarray, values: np.ndarray
    ) -> None:
        """Copy into ``signal`` the values whose ``indexes`` in the recording fall in the chunk."""
        offsets = indexes - chunk * self.step
        in_bounds = (offsets >= 0) & (offsets < self.length)
        signal[offsets[in_bounds]] = values[in_bounds]

    def complete(self, signal: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the chunk's windows that have no missing samples."""
        cumulative_missing = np.concatenate([[0], np.isnan(signal).cumsum()])
        starts = np.arange(self.n_windows) * self.spec.stride
        return cumulative_missing[starts] == cumulative_missing[starts + self.spec.size]

    def describe(
        self, signal: np.ndarray, chunk: int, window_mask: np.ndarray
    ) -> tuple:
        """Compute the ``CHUNK_FIELDS`` values for the windows selected by ``window_mask``."""
        indexes = np.flatnonzero(window_mask)
        return chunk * self.n_windows + indexes, *compute_feature_matrix(
            signal, self.spec, indexes
        )


def sample_window_features(
    samples: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the eight features for every window that has no missing samples."""
    chunk_spec = ChunkSpec(spec)

    def extract_features(
        chunk: int, starts: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple]:
        signal = chunk_spec.blank_signal()
        chunk_spec.fill(
            signal,
            chunk,
            np.add.outer(starts, np.arange(SAMPLES_PER_BLOCK)).ravel(),
            values,
        )
        yield chunk_spec.describe(signal, chunk, chunk_spec.complete(signal))

    chunk_indexes = chunk_spec.reached_by(
        col("first"), col("first") + (SAMPLES_PER_BLOCK - 1)
    )
    chunks = (
        _group_into_blocks(samples)
        .withColumn("chunk", explode(chunk_indexes))
        .repartition("filename", "chunk")
        .groupBy("filename", "chunk")
        .agg(collect_list(struct("first", "amplitudes")).alias("strips"))
        .select(
            "filename",
            "chunk",
            "strips.first",
            flatten("strips.amplitudes").alias("values"),
        )
    )
    input_cols = ["chunk", "first", "values"]
    return unpack_features(
        expand_rows(chunks, input_cols, extract_features, CHUNK_FIELDS)
    )


def recording_statistics(samples: DataFrame) -> DataFrame:
    """Compute the six time-domain features over each recording's deduplicated, finite samples."""
    amplitude = col("amplitude")
    has_variance = F.min(amplitude) < F.max(amplitude)
    rms = sqrt(avg(amplitude * amplitude))
    peak = F.max(F.abs(amplitude))
    return (
        _group_into_blocks(samples)
        .select("filename", explode("amplitudes").alias("amplitude"))
        .select("filename", finite_or_null("amplitude"))
        .groupBy("filename")
        .agg(
            count(amplitude).alias("n_samples"),
            avg(amplitude).alias("mean"),
            when(~has_variance, 0.0).otherwise(stddev_pop(amplitude)).alias("std"),
            rms.alias("rms"),
            peak.alias("peak"),
            (peak / (rms + CREST_EPSILON)).alias("crest_factor"),
            when(has_variance, kurtosis(amplitude)).alias("kurtosis"),
        )
    )


def _group_into_blocks(samples: DataFrame) -> DataFrame:
    """Return each non-empty block's ``first`` index and ``amplitudes``; missing samples are null."""
    index = col("sample_index").cast("long")
    slot = index.bitwiseAND(SAMPLES_PER_BLOCK - 1)
    slot_aggs = ", ".join(
        f"max(amplitude) filter (where slot = {i})" for i in range(SAMPLES_PER_BLOCK)
    )
    block_start = (index - slot).alias("first")
    return (
        samples.select(
            "filename", block_start, slot.alias("slot"), amplitude_or_infinity()
        )
        .groupBy("filename", "first")
        .agg(expr(f"array({slot_aggs})").alias("amplitudes"))
    )
