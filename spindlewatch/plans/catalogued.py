"""Labels and reports that use the catalogue, rather than filenames, as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, try_divide

from spindlewatch.functions.labels import (
    DATASET_MARKERS,
    STORE_MARKERS,
    label_from_name,
)
from spindlewatch.operators.joins import lookup_join
from spindlewatch.storage import materialize

FAULT_TYPE_COLUMNS = ("machine_condition", "fault_location", "fault_diameter_in")


def catalog_by_file(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalogue metadata of each catalogued ledger file, keyed by ``file_id``."""
    matched = ledger.select("file_id", "filename").join(catalog, "filename")
    return matched.select("file_id", *FAULT_TYPE_COLUMNS, "load_hp")


def compare_label_rules(catalog: DataFrame) -> DataFrame:
    """Compare the labels from both filename rules with each recording's catalogued condition."""
    condition = col("machine_condition")
    return catalog.select(
        "recording_id",
        "filename",
        condition,
        label_from_name("filename", STORE_MARKERS).alias("store_label"),
        label_from_name("filename", DATASET_MARKERS).alias("dataset_label"),
    ).withColumns(
        {
            "store_right": col("store_label") == condition,
            "dataset_right": col("dataset_label") == condition,
        }
    )


def relabel_windows(
    windows: DataFrame, ledger: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Relabel windows from the catalogue, keeping the existing label for uncatalogued files."""
    # The optimizer overestimates join output; materialize the lookup so its actual size is used.
    file_metadata = materialize(catalog_by_file(ledger, catalog))
    return lookup_join(
        windows, file_metadata, "file_id", "window_index", "left"
    ).select(
        "window_id",
        "file_id",
        col("label").alias("old_label"),
        coalesce("machine_condition", "label").alias("label"),
        isnotnull("machine_condition").alias("catalogued"),
        "fault_location",
        "fault_diameter_in",
    )


def fault_type_profile(
    windows: DataFrame, ledger: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute mean window features per fault location, fault diameter and motor load."""
    features = ("kurtosis", "crest_factor", "spectral_energy")
    per_file = windows.groupBy("file_id").agg(
        count("*").alias("n_windows"),
        *(F.sum(name).alias(f"sum_{name}") for name in features),
        *(count(name).alias(f"n_{name}") for name in features),
    )
    return (
        per_file.join(catalog_by_file(ledger, catalog), "file_id")
        .groupBy(*FAULT_TYPE_COLUMNS, "load_hp")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_windows").alias("n_windows"),
            *(
                try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                    f"avg_{name}"
                )
                for name in features
            ),
        )
    )


def detection_by_fault_type(
    predictions: DataFrame, ledger: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the fraction of scored windows flagged as anomalous per fault location and size."""
    per_file = (
        predictions.where(isnotnull("y_pred"))
        .groupBy("file_id")
        .agg(
            count("*").alias("n"),
            F.sum("y_pred").alias("flagged"),
            F.sum("score").alias("total"),
        )
    )
    return (
        per_file.join(catalog_by_file(ledger, catalog), "file_id")
        .groupBy(*FAULT_TYPE_COLUMNS)
        .agg(
            count("*").alias("n_files"),
            F.sum("n").alias("n_windows"),
            F.sum("flagged").alias("n_flagged"),
            (F.sum("flagged") / F.sum("n")).alias("flagged_share"),
            (F.sum("total") / F.sum("n")).alias("avg_score"),
        )
    )
