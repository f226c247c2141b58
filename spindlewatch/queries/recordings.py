"""Queries on the raw recording files."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import decoding
from spindlewatch.operators.ledger import plan_incremental_load
from spindlewatch.plans import dataset, inventory
from spindlewatch.queries.inputs import catalog, ledger, raw_files
from spindlewatch.sources.files import FileSet
from spindlewatch.storage import new_folder_path


def file_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively list all recordings with their filenames and sizes."""
    return inventory.discover_recordings(raw_files(spark, sf_dir))


def name_clashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate filenames across directories; the store keeps one recording per filename."""
    return inventory.find_duplicate_filenames(raw_files(spark, sf_dir))


def missing_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find recordings that are in the catalog but missing from the raw files."""
    return inventory.find_missing_recordings(
        catalog(spark, sf_dir), raw_files(spark, sf_dir)
    )


def incremental_work_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files the next incremental load would ingest, retry or skip, by filename only."""
    return plan_incremental_load(
        _read_recording_files(spark, sf_dir).listing(), ledger(spark, sf_dir)
    )


def mat_variable_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the MAT variables in each recording with their shapes and values."""
    return decoding.scan_variables(_read_recording_files(spark, sf_dir))


def channel_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the variable selected as each recording's signal and the rule that selected it."""
    return decoding.choose_channels(_read_recording_files(spark, sf_dir)).drop("error")


def file_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the load and return the outcome for each recording."""
    return inventory.file_outcomes(raw_files(spark, sf_dir))


def export_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the signals to a samples table so downstream jobs can skip decoding."""
    return dataset.export_samples(
        raw_files(spark, sf_dir), new_folder_path(spark, "samples")
    )


def dataset_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build labelled windows for modelling; write skipped files and skip reasons to Parquet."""
    build_result = dataset.build_dataset(raw_files(spark, sf_dir))
    build_result.skipped.write.parquet(new_folder_path(spark, "skipped-files"))
    return build_result.windows


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize discovered and skipped files and the class balance of the modelling dataset."""
    return dataset.dataset_summary(raw_files(spark, sf_dir))


def all_channel_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window features for the drive-end, fan-end and base channels."""
    return decoding.extract_channel_features(_read_recording_files(spark, sf_dir))


def mean_spectrum_by_fault(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean spectrum per fault location to show each fault's resonant frequencies."""
    return dataset.mean_spectrum_by_fault(
        raw_files(spark, sf_dir), catalog(spark, sf_dir)
    )


def _read_recording_files(spark: SparkSession, sf_dir: str) -> FileSet:
    return inventory.filter_recordings(raw_files(spark, sf_dir))
