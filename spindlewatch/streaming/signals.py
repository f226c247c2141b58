"""Streaming window features and alerts that tolerate late, duplicate and missing samples."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spindlewatch.models.detector import Detector
from spindlewatch.operators.samples import (
    CHUNK_FIELDS,
    ChunkSpec,
    amplitude_or_infinity,
)
from spindlewatch.operators.windows import unpack_features
from spindlewatch.schemas import FEATURES
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec

# Consecutive samples are shuffled as packed arrays of doubles rather than row by row.
SAMPLES_PER_CHUNK = 1024
SAMPLE_CHUNK_FIELDS = "filename string, first bigint, last bigint, amplitudes binary"

# Per-chunk state: a bitmap of emitted windows, and the samples buffered for pending windows.
STATE_FIELDS = "done binary, offsets binary, amplitudes binary"


def live_window_features(
    samples: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Emit each window's features once, in the micro-batch that completes the window.

    State is kept per chunk of a recording. There is no watermark, since late samples must not be
    dropped; instead a sample is evicted once all its windows have been emitted. A completed chunk
    retains just one bit per window, which is used to ignore duplicates that arrive later.
    """
    chunk_spec = ChunkSpec(spec)

    def update_chunk_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        filename, chunk = key
        signal = chunk_spec.blank_signal()
        emitted = np.zeros(chunk_spec.n_windows, dtype=bool)
        if state.exists:
            bitmap, offsets, amplitudes = state.get
            emitted = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(emitted)
            ).view(bool)
            signal[np.frombuffer(offsets, np.int32)] = np.frombuffer(amplitudes)
        for packed_chunks in batches:
            chunk_spec.fill(signal, chunk, *_unpack_chunks(packed_chunks))

        ready = chunk_spec.complete(signal) & ~emitted
        emitted |= ready
        needed = np.zeros(chunk_spec.length, dtype=bool)
        for start in np.flatnonzero(~emitted) * spec.stride:
            needed[start : start + spec.size] = True
        buffered_offsets = np.flatnonzero(needed & ~np.isnan(signal)).astype(np.int32)
        state.update(
            (
                np.packbits(emitted).tobytes(),
                buffered_offsets.tobytes(),
                signal[buffered_offsets].tobytes(),
            )
        )
        if ready.any():
            row = (filename, *chunk_spec.describe(signal, chunk, ready))
            yield pd.DataFrame([row], columns=["filename", "window_index", *FEATURES])

    return unpack_features(
        samples.select(
            "filename", col("sample_index").cast("long"), amplitude_or_infinity()
        )
        .mapInArrow(_pack_chunks, SAMPLE_CHUNK_FIELDS)
        .withColumn("chunk", explode(chunk_spec.reached_by(col("first"), col("last"))))
        .groupBy("filename", "chunk")
        .applyInPandasWithState(
            update_chunk_state,
            f"filename string, {CHUNK_FIELDS}",
            STATE_FIELDS,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def live_alerts(samples: DataFrame, detector: Detector) -> DataFrame:
    """Emit one alert for each completed window that the detector flags."""
    predictions = detector.predict(live_window_features(samples, detector.spec))
    return predictions.where(col("y_pred") == 1).select(
        "filename", "window_index", "score", "rms", "kurtosis"
    )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and pack each batch's samples, avoiding a stateful streaming aggregation."""
    for batch in batches:
        filenames = batch["filename"].dictionary_encode()
        keys = np.stack(
            [batch["sample_index"].to_numpy(), filenames.indices.to_numpy()]
        )
        order = np.lexsort(keys)
        order = order[np.diff(keys[:, order], prepend=-1).any(axis=0)]
        sample_idx, file_idx = keys[:, order]
        is_consecutive = (np.diff(file_idx, prepend=-1) == 0) & (
            np.diff(sample_idx, prepend=-1) == 1
        )
        starts = np.flatnonzero(~is_consecutive | (sample_idx % SAMPLES_PER_CHUNK == 0))
        bounds = np.append(starts, len(order))
        values = batch["amplitude"].to_numpy()[order]
        yield pa.record_batch(
            {
                "filename": filenames.dictionary.take(file_idx[starts]),
                "first": sample_idx[starts],
                "last": sample_idx[bounds[1:] - 1],
                "amplitudes": [
                    values[start:end].tobytes() for start, end in pairwise(bounds)
                ],
            }
        )


def _unpack_chunks(packed_chunks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and amplitudes of all samples in the packed chunks."""
    first = packed_chunks["first"].to_numpy()
    last = packed_chunks["last"].to_numpy()
    lengths = last - first + 1
    values = np.frombuffer(b"".join(packed_chunks["amplitudes"]))
    return (
        np.arange(len(values))
        + np.repeat(first - (lengths.cumsum() - lengths), lengths),
        values,
    )
