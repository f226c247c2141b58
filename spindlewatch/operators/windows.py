"""Windows, features and spectra of recordings that hold their signal in a ``samples`` array.

These operators do not shuffle. All columns except ``samples`` are passed through to the output.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    sequence,
    when,
)

from spindlewatch.functions.columns import finite_or_null
from spindlewatch.functions.spectral import (
    compute_feature_matrix,
    iter_magnitude_spectra,
)
from spindlewatch.operators.expand import expand_rows
from spindlewatch.schemas import FEATURES
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec

# Schema for a signal's features in one row: an array per feature, with one element per window.
PACKED_FEATURE_FIELDS = ", ".join(f"{name} array<double>" for name in FEATURES)

# Magnitudes below this are floating-point noise and are reported as 0.
NOISE_FLOOR = 1e-7


def segment(recordings: DataFrame, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per full window, with ``window_index``, ``start_sample`` and ``segment``."""
    passthrough_cols = recordings.drop("samples").columns
    last_start = array_size("samples") - spec.size
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(spec.stride)))
    return recordings.select(
        "*", posexplode(starts).alias("window_index", "start")
    ).select(
        *passthrough_cols,
        "window_index",
        col("start").cast("long").alias("start_sample"),
        F.slice("samples", col("start") + 1, spec.size).alias("segment"),
    )


def window_features(
    recordings: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per full window, with ``window_index`` and the eight features.

    Segmentation and feature extraction run in one step, so overlapping segments are never
    materialized as rows.
    """
    return features_by_setting(recordings, [spec]).drop("window_size", "stride")


def features_by_setting(
    recordings: DataFrame, specs: Sequence[WindowSpec]
) -> DataFrame:
    """Compute ``window_features`` for several specs in one scan, tagged by size and stride."""

    def extract_features(signal: np.ndarray) -> Iterator[tuple]:
        for spec in specs:
            yield spec.size, spec.stride, *compute_feature_matrix(signal, spec)

    schema = f"window_size int, stride int, {PACKED_FEATURE_FIELDS}"
    return unpack_features(
        expand_rows(
            _cast_samples_to_double(recordings), "samples", extract_features, schema
        )
    )


def unpack_features(packed: DataFrame) -> DataFrame:
    """Explode per-signal feature arrays into one row per window, with null for non-finite values.

    Windows are indexed from 0, unless a ``window_index`` array provides their indexes.
    """
    passthrough_cols = packed.drop("window_index", *FEATURES).columns
    if "window_index" in packed.columns:
        windows = packed.select(
            *passthrough_cols, inline(arrays_zip("window_index", *FEATURES))
        )
    else:
        exploded = posexplode(arrays_zip(*FEATURES)).alias("window_index", "window")
        windows = packed.select(*passthrough_cols, exploded).select("*", "window.*")
    return windows.select(
        *passthrough_cols, "window_index", *map(finite_or_null, FEATURES)
    )


def magnitude_spectra(
    recordings: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per frequency bin of every window whose samples are all finite."""

    def compute_spectra(signal: np.ndarray) -> Iterator[tuple]:
        for window_indexes, spectra in iter_magnitude_spectra(signal, spec):
            yield from zip(window_indexes.tolist(), spectra)

    schema = "window_index int, bins array<double>"
    spectra = expand_rows(
        _cast_samples_to_double(recordings), "samples", compute_spectra, schema
    )
    keys = spectra.drop("bins").columns
    return spectra.select(
        *keys, posexplode("bins").alias("bin_index", "magnitude")
    ).select(
        *keys,
        "bin_index",
        (col("bin_index") * spec.bin_width_hz).alias("freq_hz"),
        apply_noise_floor(col("magnitude")).alias("magnitude"),
    )


def apply_noise_floor(magnitude: Column) -> Column:
    return when(magnitude < NOISE_FLOOR, 0.0).otherwise(magnitude)


def _cast_samples_to_double(recordings: DataFrame) -> DataFrame:
    return recordings.withColumn("samples", col("samples").cast("array<double>"))
