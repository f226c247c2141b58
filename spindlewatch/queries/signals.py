"""Queries on decoded recordings and on samples uploaded by data loggers."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import coverage, samples, windows
from spindlewatch.plans.dataset import compare_window_settings
from spindlewatch.settings import WindowSpec
from spindlewatch.sources.tables import read_table

COMPARED_SETTINGS = (
    WindowSpec(1024, 256),
    WindowSpec(2048, 512),
    WindowSpec(4096, 1024),
    WindowSpec(1001, 1500),
)


def segment_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each recording into overlapping windows of samples."""
    return windows.segment(read_table(spark, sf_dir, "recordings"))


def window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute six time-domain and two frequency-domain features for each window."""
    return windows.window_features(read_table(spark, sf_dir, "recordings"))


def magnitude_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the one-sided magnitude spectrum and frequency axis for each window."""
    return windows.magnitude_spectra(read_table(spark, sf_dir, "recordings"))


def window_setting_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare features of healthy and faulty recordings across window sizes and strides."""
    return compare_window_settings(
        read_table(spark, sf_dir, "recordings"), COMPARED_SETTINGS
    )


def sample_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window features for uploads of any length, tolerating lost and duplicate packets."""
    return samples.sample_window_features(read_table(spark, sf_dir, "signal_samples"))


def recording_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute time-domain features over the full length of each upload."""
    return samples.recording_statistics(read_table(spark, sf_dir, "signal_samples"))


def sample_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicates, gaps, invalid samples and available windows for each upload."""
    return coverage.compute_sample_coverage(read_table(spark, sf_dir, "signal_samples"))


def unbroken_stretches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contiguous runs of samples in each upload; gaps between runs need retransmission."""
    return coverage.find_contiguous_runs(read_table(spark, sf_dir, "signal_samples"))
