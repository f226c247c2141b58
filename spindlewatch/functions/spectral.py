"""NumPy kernels for windowed signal processing, since Spark has no built-in FFT."""

from collections.abc import Iterator

import numpy as np

from spindlewatch.schemas import FEATURES
from spindlewatch.settings import WindowSpec

# Added to the RMS denominator so that an all-zero window has a crest factor of 0.
CREST_EPSILON = 1e-10

# Relative tolerance for ties in bin power; smaller differences are floating-point noise.
TIE_TOLERANCE = 1e-12

# Overlapping windows are copied in batches of this many samples to fit in the CPU cache.
BATCH_SAMPLES = 1 << 15


def get_window_indices(n_samples: int, spec: WindowSpec) -> np.ndarray:
    """Return the indices of all complete windows in a signal of length ``n_samples``."""
    return np.arange((n_samples - spec.size) // spec.stride + 1)


def compute_feature_matrix(
    signal: np.ndarray, spec: WindowSpec, indices: np.ndarray | None = None
) -> np.ndarray:
    """Compute an ``(n_features, n_windows)`` matrix for all windows, or only those in ``indices``.

    Undefined features are NaN, such as the kurtosis of a constant window. If a window contains a
    NaN or infinite sample, ``peak_freq`` is 0 and all other features are NaN.
    """
    with np.errstate(all="ignore"):
        batches = [
            _compute_features(windows, spec)
            for _, windows in _iter_window_batches(signal, spec, indices)
        ]
    return np.hstack(batches) if batches else np.empty((len(FEATURES), 0))


def iter_magnitude_spectra(
    signal: np.ndarray, spec: WindowSpec
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices and one-sided magnitude spectra for the all-finite windows."""
    for indices, windows in _iter_window_batches(signal, spec):
        is_finite = np.isfinite(windows).all(axis=1)
        yield indices[is_finite], np.abs(np.fft.rfft(windows[is_finite]))


def _iter_window_batches(
    signal: np.ndarray, spec: WindowSpec, indices: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if indices is None:
        indices = get_window_indices(len(signal), spec)
    if not len(indices):
        return
    windows = np.lib.stride_tricks.sliding_window_view(signal, spec.size)[
        :: spec.stride
    ]
    batch_size = max(1, BATCH_SAMPLES // spec.size)
    for start in range(0, len(indices), batch_size):
        batch_indices = indices[start : start + batch_size]
        yield batch_indices, windows[batch_indices]


def _compute_features(windows: np.ndarray, spec: WindowSpec) -> np.ndarray:
    window_max = windows.max(axis=1)
    window_min = windows.min(axis=1)
    peak = np.maximum(np.abs(window_max), np.abs(window_min))
    # Use the sample value as the mean of a constant window so that its variance is exactly 0.
    mean = np.where(window_max == window_min, window_max, windows.mean(axis=1))
    rms = np.sqrt(np.einsum("ij,ij->i", windows, windows) / spec.size)
    squared_deviations = np.square(windows - mean[:, None])
    variance = squared_deviations.mean(axis=1)
    kurtosis = (
        np.einsum("ij,ij->i", squared_deviations, squared_deviations)
        / spec.size
        / variance**2
        - 3
    )

    spectrum = np.fft.rfft(windows)
    power = np.square(spectrum.real) + np.square(spectrum.imag)
    is_peak_bin = power >= power.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)
    peak_freq = is_peak_bin.argmax(axis=1) * spec.bin_width_hz

    crest = peak / (rms + CREST_EPSILON)
    features = np.stack(
        [
            mean,
            np.sqrt(variance),
            rms,
            peak,
            crest,
            kurtosis,
            peak_freq,
            power.sum(axis=1),
        ]
    )
    has_non_finite = ~np.isfinite(peak)
    features[:, has_non_finite] = np.nan
    features[FEATURES.index("peak_freq"), has_non_finite] = 0.0
    return features
