"""Recording discovery, dry-run loads, and checks for duplicate or missing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from spindlewatch.functions.labels import label_from_name
from spindlewatch.functions.paths import (
    get_filename,
    get_folder,
    is_recording,
    get_stem,
)
from spindlewatch.operators.decoding import choose_channels, with_outcome
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.files import FileSet


def filter_recordings(files: FileSet) -> FileSet:
    return files.where(is_recording("path"))


def discover_recordings(files: FileSet) -> DataFrame:
    """List recordings recursively, with their folder, name, size and modification time."""
    filename = get_filename("path")
    return (
        filter_recordings(files)
        .listing()
        .select(
            "path",
            get_folder("path").alias("folder"),
            filename.alias("filename"),
            get_stem(filename).alias("stem"),
            "n_bytes",
            "modified_at",
        )
    )


def file_outcomes(files: FileSet, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Dry-run the load and return each recording's status, error, window count and label."""
    filename = get_filename("path")
    return with_outcome(choose_channels(filter_recordings(files)), spec).select(
        "path",
        filename.alias("filename"),
        "outcome",
        "load_status",
        "load_error",
        "n_windows",
        label_from_name(filename).alias("machine_condition"),
    )


def find_duplicate_filenames(files: FileSet) -> DataFrame:
    """Find filenames shared by multiple recordings. The store keeps only one per filename.

    Contents are compared by SHA-256 digest to avoid shuffling the raw bytes.
    """
    return (
        filter_recordings(files)
        .contents()
        .groupBy(
            get_filename("path").alias("filename"), sha2("content", 256).alias("digest")
        )
        .agg(
            count("*").alias("n_files"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
        .groupBy("filename")
        .agg(
            F.sum("n_files").alias("n_files"),
            count("digest").alias("n_versions"),
            F.min("first_path").alias("first_path"),
            F.max("last_path").alias("last_path"),
        )
        .where(col("n_files") > 1)
    )


def find_missing_recordings(catalog: DataFrame, files: FileSet) -> DataFrame:
    """Return catalog entries with no matching filename in ``files``."""
    filenames = (
        files.listing().select(get_filename("path").alias("filename")).distinct()
    )
    return catalog.join(filenames, "filename", "left_anti").select(
        "recording_id",
        "filename",
        "machine_condition",
        "fault_location",
        "fault_diameter_in",
    )
