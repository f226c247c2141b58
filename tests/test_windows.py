"""Tests for segmentation, features and spectra of recordings stored as arrays."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlewatch.functions.spectral import compute_feature_matrix
from spindlewatch.operators import expand
from spindlewatch.operators.windows import magnitude_spectra, segment, window_features
from spindlewatch.plans.dataset import compare_window_settings
from spindlewatch.queries import signals
from spindlewatch.settings import WindowSpec
from tests.support import naive
from tests.support.encoders import noise
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    read_stored_rows,
)

WINDOW_SIZE = 2048
SINE = 2 * np.sin(2 * np.pi * 750 * np.arange(WINDOW_SIZE) / 12000)
SQRT_2 = math.sqrt(2)
NAN = math.nan
EXPECTED_IMPULSE_FEATURES = [
    1 / WINDOW_SIZE,
    math.sqrt(WINDOW_SIZE - 1) / WINDOW_SIZE,
    WINDOW_SIZE**-0.5,
    1,
    WINDOW_SIZE**0.5,
    WINDOW_SIZE - 5 + 1 / (WINDOW_SIZE - 1),
    0,
    1025,
]


def recordings(spark, **signals_by_name):
    rows = [
        {
            "filename": name,
            "samples": signal.tolist() if isinstance(signal, np.ndarray) else signal,
        }
        for name, signal in signals_by_name.items()
    ]
    return make_dataframe(spark, "recordings", rows)


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (SINE, [0, SQRT_2, SQRT_2, 2, SQRT_2, -1.5, 750, WINDOW_SIZE**2]),
        (SINE + 3, [3, SQRT_2, 11**0.5, 5, 5 / 11**0.5, -1.5, 0, 10 * WINDOW_SIZE**2]),
        (
            np.resize([1.0, -1.0], WINDOW_SIZE),
            [0, 1, 1, 1, 1, -2, 6000, WINDOW_SIZE**2],
        ),
        (np.eye(WINDOW_SIZE)[0], EXPECTED_IMPULSE_FEATURES),
        (np.eye(WINDOW_SIZE)[77], EXPECTED_IMPULSE_FEATURES),
        (
            np.full(WINDOW_SIZE, 0.1),
            [0.1, 0, 0.1, 0.1, 1, NAN, 0, (0.1 * WINDOW_SIZE) ** 2],
        ),
        (np.zeros(WINDOW_SIZE), [0, 0, 0, 0, 0, NAN, 0, 0]),
        ([1, 2, 3, 4], [2.5, 1.25**0.5, 7.5**0.5, 4, 4 / 7.5**0.5, -1.36, 0, 112]),
        ([1, -2, 1], [0, SQRT_2, SQRT_2, 2, SQRT_2, -1.5, 4000, 9]),
        ([1, NAN, 3], [NAN] * 6 + [0, NAN]),
        ([1, -math.inf, 3], [NAN] * 6 + [0, NAN]),
    ],
)
def test_features_of_known_signals(window, expected):
    actual = compute_feature_matrix(
        np.array(window, dtype=float), WindowSpec(len(window), 1)
    )
    assert actual[:, 0].tolist() == pytest.approx(
        expected, rel=1e-7, abs=1e-9, nan_ok=True
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(-1e3, 1e3), max_size=60), st.integers(1, 20), st.integers(1, 25)
)
def test_window_count_and_identities(values, size, stride):
    signal = np.array(values)
    mean, std, rms, *_, energy = compute_feature_matrix(
        signal, WindowSpec(size, stride)
    )
    starts = range(0, len(signal) - size + 1, stride)
    assert len(mean) == len(starts)
    assert rms**2 == pytest.approx(mean**2 + std**2, abs=1e-6)
    signs = np.resize([1, -1], size) * (size % 2 == 0)
    nyquist_bin = np.array([signal[start : start + size] @ signs for start in starts])
    assert 2 * energy == pytest.approx(
        size**2 * (rms**2 + mean**2) + nyquist_bin**2, abs=1e-6
    )


@pytest.mark.parametrize("bad", [{"size": 0}, {"stride": -1}, {"rate_hz": 0}])
def test_settings_must_be_positive(bad):
    with pytest.raises(ValueError, match="positive"):
        WindowSpec(**bad)


def test_trailing_partial_window_is_dropped(spark):
    signals_by_name = {
        f"n{length}": np.zeros(length)
        for length in (0, 2047, 2048, 2559, 2560, 120_000)
    }
    recordings_df = recordings(spark, absent=None, **signals_by_name)
    for transform in (segment, window_features):
        counts = dict(transform(recordings_df).groupBy("filename").count().collect())
        assert counts == {"n2048": 1, "n2559": 1, "n2560": 2, "n120000": 231}


def test_segment_preserves_null_and_nan_and_skips_samples_between_windows(spark):
    recordings_df = recordings(
        spark, a=[0.0, None, 2.0, 3.0, NAN, 5.0, 6.0, 7.0, 8.0, 9.0]
    )
    assert_same_rows(
        segment(recordings_df, WindowSpec(2, 4)),
        [
            {
                "filename": "a",
                "window_index": i,
                "start_sample": 4 * i,
                "segment": samples,
            }
            for i, samples in enumerate([[0.0, None], [NAN, 5.0], [8.0, 9.0]])
        ],
    )


@pytest.mark.parametrize("spec", [WindowSpec(16, 4), WindowSpec(7, 11, 48000)])
def test_features_match_reference_for_edge_case_recordings(spark, monkeypatch, spec):
    monkeypatch.setattr(expand, "FLUSH_BYTES", 1000)
    edge_cases = {
        "long": noise(20_000).tolist(),
        "holes": [*noise(30, 1).tolist(), None, *noise(30, 2).tolist(), math.inf, NAN],
        "none": None,
        "flat": [0.3] * 40,
    }
    assert_same_rows(
        window_features(recordings(spark, **edge_cases), spec),
        [
            {"filename": name, **row}
            for name in edge_cases
            for row in naive.windows(edge_cases[name] or [], spec)
        ],
    )


def test_spectra_have_single_peak_for_sine_and_skip_windows_with_nulls(spark):
    bins = collect_rows(
        magnitude_spectra(recordings(spark, a=[*SINE.tolist(), *[None] * 512]))
    )
    assert len(bins) == 1025
    peak_bin = {"filename": "a", "window_index": 0, "bin_index": 128, "freq_hz": 750.0}
    assert_same_rows(
        [row for row in bins if row["magnitude"]], [{**peak_bin, "magnitude": 2048.0}]
    )


def test_window_setting_sweep(spark, tables):
    expected = []
    for spec in signals.COMPARED_SETTINGS:
        for label in ("normal", "fault"):
            windows_per_file = [
                naive.windows(row["samples"] or [], spec)
                for row in read_stored_rows(tables, "recordings")
                if naive.label(row["filename"]) == label
            ]
            rows = [row for windows in windows_per_file for row in windows]
            if rows:
                summary = {
                    "window_size": spec.size,
                    "stride": spec.stride,
                    "label": label,
                }
                summary |= {
                    "n_recordings": sum(map(bool, windows_per_file)),
                    "n_windows": len(rows),
                }
                for name in (
                    "kurtosis",
                    "crest_factor",
                    "peak_freq",
                    "spectral_energy",
                ):
                    non_null = [row[name] for row in rows if row[name] is not None]
                    summary[f"avg_{name}"] = (
                        sum(non_null) / len(non_null) if non_null else None
                    )
                expected.append(summary)
    assert_same_rows(signals.window_setting_sweep(spark, tables), expected)


def test_sweep_derives_label_from_full_filename(spark):
    recordings_df = recordings(spark, **{"pump_0.007_INNER": np.zeros(2048)})
    assert (
        compare_window_settings(recordings_df, [WindowSpec()]).first().label == "fault"
    )
