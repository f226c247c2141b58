"""Tables for modelling and signal analysis, built directly from recordings without a store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from spindlewatch.functions.labels import (
    DATASET_MARKERS,
    label_from_name,
    label_from_text,
)
from spindlewatch.functions.paths import get_filename
from spindlewatch.operators import decoding
from spindlewatch.operators.joins import match_by_filename
from spindlewatch.operators.windows import (
    apply_noise_floor,
    features_by_setting,
    unpack_features,
)
from spindlewatch.plans.inventory import filter_recordings
from spindlewatch.schemas import FAULT, FEATURES, NORMAL, UNKNOWN
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.files import FileSet
from spindlewatch.storage import materialize, save


@dataclass(frozen=True)
class Dataset:
    """Labelled windows, keyed by path and window index, and the files that produced no windows."""

    windows: DataFrame
    skipped: DataFrame

    def labelled(self) -> DataFrame:
        """Return the windows with a known label, for training and testing models."""
        return self.windows.where(col("label") != UNKNOWN)

    def unlabelled(self) -> DataFrame:
        """Return the windows with an unknown label.

        The filename rule always assigns a known label, but other label sources may not.
        """
        return self.windows.where(col("label") == UNKNOWN)


def build_dataset(
    files: FileSet, spec: WindowSpec = DEFAULT_SPEC, catalog: DataFrame | None = None
) -> Dataset:
    """Build a dataset, decoding each recording once. Files are not deduplicated by name or content.

    If a file is in ``catalog``, its condition overrides the label derived from the filename.
    """
    decoded = materialize(decoding.describe_files(filter_recordings(files), spec))
    skipped = decoding.with_outcome(decoded, spec).where(col("n_windows") == 0)
    filename = get_filename("path")
    label = label_from_name(filename, DATASET_MARKERS)
    if catalog is not None:
        catalog_labels = match_by_filename(
            decoded, catalog.select("filename", "machine_condition")
        )
        decoded = decoded.join(catalog_labels, "path")
        label = coalesce("machine_condition", label)
    labelled = decoded.select(
        "path", filename.alias("filename"), label.alias("label"), *FEATURES
    )
    return Dataset(
        unpack_features(labelled).select(
            "path", "window_index", "filename", *FEATURES, "label"
        ),
        skipped.select("path", "outcome", col("load_error").alias("reason")),
    )


def dataset_summary(files: FileSet, spec: WindowSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row of counts for ``build_dataset``, using only signal lengths, not features."""
    selected_channels = decoding.choose_channels(filter_recordings(files))
    outcomes = decoding.with_outcome(selected_channels, spec)
    label = col("label")
    count_filters = {
        "n_windows": lit(True),
        "normal_windows": label == NORMAL,
        "fault_windows": label == FAULT,
        "labelled_windows": label != UNKNOWN,
        "unlabelled_windows": label == UNKNOWN,
    }
    return outcomes.withColumn(
        "label", label_from_name(get_filename("path"), DATASET_MARKERS)
    ).agg(
        count("*").alias("files_found"),
        count_if(col("n_windows") == 0).alias("files_skipped"),
        *(
            zeroifnull(F.sum(when(predicate, col("n_windows")))).alias(name)
            for name, predicate in count_filters.items()
        ),
    )


def export_samples(files: FileSet, output: str) -> DataFrame:
    """Write ``<output>/samples`` and ``<output>/without_samples``, and return the saved samples."""
    recordings = filter_recordings(files)
    samples = save(decoding.explode_samples(recordings), f"{output}/samples")
    first_samples = samples.where(col("sample_index") == 0)
    without_samples = (
        recordings.listing().select("path").join(first_samples, "path", "left_anti")
    )
    without_samples.write.parquet(f"{output}/without_samples")
    return samples


def mean_spectrum_by_fault(
    files: FileSet, catalog: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean window spectrum per catalogued fault location, one row per frequency bin.

    Spectra are pre-aggregated during decoding, so only one array per file is passed downstream.
    """
    recordings = filter_recordings(files)
    catalog_labels = catalog.select("filename", "machine_condition", "fault_location")
    fault_type = (
        when(isnull("machine_condition"), "uncatalogued")
        .when(col("machine_condition") == NORMAL, NORMAL)
        .otherwise(coalesce("fault_location", lit("unspecified")))
    )
    paths = match_by_filename(recordings.listing(), catalog_labels)
    fault_types = materialize(paths.select("path", fault_type.alias("fault_type")))
    return (
        decoding.sum_spectra(recordings, spec)
        .join(fault_types, "path", "left")
        .select(
            "fault_type", "n_windows", posexplode("totals").alias("bin_index", "total")
        )
        .groupBy("fault_type", "bin_index")
        .agg(
            (col("bin_index") * spec.bin_width_hz).alias("freq_hz"),
            F.sum("n_windows").alias("n_windows"),
            apply_noise_floor(F.sum("total") / F.sum("n_windows")).alias(
                "avg_magnitude"
            ),
        )
    )


def compare_window_settings(
    recordings: DataFrame, specs: Sequence[WindowSpec]
) -> DataFrame:
    """Compute window counts and mean features of decoded recordings per window spec and label."""
    labelled = recordings.select(label_from_text("filename").alias("label"), "samples")
    return (
        features_by_setting(labelled, specs)
        .groupBy("window_size", "stride", "label")
        .agg(
            count_if(col("window_index") == 0).alias("n_recordings"),
            count("*").alias("n_windows"),
            *(
                avg(name).alias(f"avg_{name}")
                for name in ("kurtosis", "crest_factor", "peak_freq", "spectral_energy")
            ),
        )
    )
