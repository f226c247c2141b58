"""Operators that decode sets of MAT files. Every output row includes its source ``path``.

Each file is decoded and aggregated in the task that reads it, so raw samples are never shuffled. A
corrupt file produces an error row instead of failing the job.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode, when

from spindlewatch.functions.columns import finite_or_null, count_windows_between
from spindlewatch.functions.spectral import (
    compute_feature_matrix,
    iter_magnitude_spectra,
)
from spindlewatch.operators.windows import PACKED_FEATURE_FIELDS, unpack_features
from spindlewatch.schemas import EMPTY_ERROR, FAILED, LOADED, TOO_SHORT_ERROR
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.files import FileSet
from spindlewatch.sources.matfile import MatFileError, read_variables

# Naming conventions for variables: the drive-end channel, any channel, and metadata.
DRIVE_END_MARKER = "DE_time"
CHANNEL_SUFFIX = "_time"
METADATA_PREFIX = "__"

CHANNEL_CHOICE_SCHEMA = (
    "chosen_by string, variable_name string, n_samples bigint, error string"
)

# Long signals are returned to Spark in chunks of this many samples.
PIECE_SAMPLES = 1 << 18


class ChannelChoice(NamedTuple):
    """The variable selected as a file's signal. ``n_samples`` is None if there is no signal."""

    chosen_by: str
    variable_name: str | None = None
    n_samples: int | None = None
    error: str | None = None


def scan_variables(files: FileSet) -> DataFrame:
    """Return one row per variable, indexed from 1, or one row with index 0 if a file has none."""

    def parse_variables(content: bytes | None) -> Iterator[tuple]:
        try:
            variables, error_message = read_variables(content), None
        except MatFileError as error:
            variables, error_message = [], str(error)
        if not variables:
            yield 0, error_message is None, None, None, None, error_message
        for index, variable in enumerate(variables, start=1):
            yield index, True, variable.name, variable.shape, variable.numbers(), None

    schema = (
        "var_index int, readable boolean, variable_name string, shape array<int>, "
        "numbers array<double>, error string"
    )
    return files.read_with(parse_variables, schema)


def choose_channels(files: FileSet) -> DataFrame:
    """Return one row per file with the selected signal variable and the rule that selected it.

    The first drive-end variable is selected even if it is empty. If there is none, the fallback is
    the first non-empty variable that is not metadata.
    """
    return files.read_with(
        lambda content: [_choose_channel(content)[0]], CHANNEL_CHOICE_SCHEMA
    )


def describe_files(files: FileSet, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the ``choose_channels`` columns plus window features packed for ``unpack_features``."""

    def extract_features(content: bytes | None) -> Iterator[tuple]:
        choice, signal = _choose_channel(content)
        yield *choice, *compute_feature_matrix(signal, spec)

    return files.read_with(
        extract_features, f"{CHANNEL_CHOICE_SCHEMA}, {PACKED_FEATURE_FIELDS}"
    )


def with_outcome(choices: DataFrame, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``outcome``, ``load_status``, ``load_error`` and ``n_windows`` to channel choices."""
    n_samples = coalesce("n_samples", lit(0))
    outcome = (
        when(isnotnull("error"), "unreadable")
        .when(n_samples == 0, "empty")
        .when(n_samples < spec.size, "too_short")
        .otherwise(LOADED)
    )
    load_error = (
        when(col("outcome") == "empty", EMPTY_ERROR)
        .when(col("outcome") == "too_short", TOO_SHORT_ERROR)
        .otherwise(col("error"))
    )
    return choices.withColumn("outcome", outcome).withColumns(
        {
            "load_status": when(col("outcome") == LOADED, LOADED).otherwise(FAILED),
            "load_error": load_error,
            "n_windows": count_windows_between(lit(0), n_samples - 1, spec).cast("int"),
        }
    )


def extract_channel_features(
    files: FileSet, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute window features for every real numeric channel, identified by ``variable_name``."""

    def extract_features(content: bytes | None) -> Iterator[tuple]:
        try:
            variables = read_variables(content)
        except MatFileError:
            return
        for variable in variables:
            if variable.name.endswith(CHANNEL_SUFFIX) and variable.stored is not None:
                yield variable.name, *compute_feature_matrix(variable.numbers(), spec)

    schema = f"variable_name string, {PACKED_FEATURE_FIELDS}"
    return unpack_features(files.read_with(extract_features, schema))


def sum_spectra(files: FileSet, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Count each file's all-finite windows and sum their magnitudes per frequency bin.

    Files without any such window are omitted.
    """

    def sum_file_spectra(content: bytes | None) -> Iterator[tuple]:
        n_windows, totals = 0, 0.0
        for window_indexes, spectra in iter_magnitude_spectra(
            _choose_channel(content)[1], spec
        ):
            n_windows = n_windows + len(window_indexes)
            totals = totals + spectra.sum(axis=0)
        if n_windows:
            yield n_windows, totals

    return files.read_with(sum_file_spectra, "n_windows bigint, totals array<double>")


def explode_samples(files: FileSet) -> DataFrame:
    """Return one row per sample of each file's signal, with non-finite amplitudes set to null."""

    def iter_chunks(content: bytes | None) -> Iterator[tuple]:
        signal = _choose_channel(content)[1]
        for start in range(0, len(signal), PIECE_SAMPLES):
            yield start, signal[start : start + PIECE_SAMPLES]

    return (
        files.read_with(iter_chunks, "first bigint, piece array<double>")
        .select("path", "first", posexplode("piece").alias("offset", "amplitude"))
        .select(
            "path",
            (col("first") + col("offset")).alias("sample_index"),
            finite_or_null("amplitude"),
        )
    )


def _choose_channel(content: bytes | None) -> tuple[ChannelChoice, np.ndarray]:
    """Return a file's channel choice and its signal, which is empty if none is available."""
    empty_signal = np.empty(0)
    try:
        variables = read_variables(content)
    except MatFileError as error:
        return ChannelChoice("unreadable", error=str(error)), empty_signal
    candidates = [
        ("drive_end", var) for var in variables if DRIVE_END_MARKER in var.name
    ] + [
        ("fallback", var)
        for var in variables
        if math.prod(var.shape) and not var.name.startswith(METADATA_PREFIX)
    ]
    if not candidates:
        return ChannelChoice("none"), empty_signal
    chosen_by, variable = candidates[0]
    signal = variable.numbers()
    if signal is None:
        error_message = f"variable {variable.name} is not a real numeric array"
        return (
            ChannelChoice(chosen_by, variable.name, error=error_message),
            empty_signal,
        )
    return ChannelChoice(chosen_by, variable.name, len(signal)), signal
