"""Queries on the labelled images of bearing surfaces."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    isnotnull,
    lit,
    substring_index,
)

from spindlewatch import cli
from spindlewatch.functions.columns import is_finite
from spindlewatch.models.backbone import (
    Backbone,
    build_patch_backbone,
    read_patch_layer,
)
from spindlewatch.models.classifier import Layer
from spindlewatch.models.finetune import TrainingSchedule
from spindlewatch.plans import pictures
from spindlewatch.session import run_concurrently
from spindlewatch.sources.files import TableFiles
from spindlewatch.sources.pictures import OK, read_pictures, scan_pictures
from spindlewatch.sources.tables import read_table, table_path
from spindlewatch.storage import new_folder_path

EMBEDDING_WIDTH = 64
MAX_DATASETS = 1000


def image_folder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every image file with its split, class, dimensions and validation status."""
    return scan_pictures(_read_image_files(spark, sf_dir))


def image_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each class has enough usable images for training and testing."""
    return pictures.class_counts(_read_image_files(spark, sf_dir))


def image_resize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize every usable image to the model's input size and return its RGB pixels."""
    return _select_usable_images(
        read_pictures(_read_image_files(spark, sf_dir)), "pixels"
    )


def image_frozen_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract a feature vector from every usable image with the frozen backbone."""
    features_df = pictures.extract_frozen_features(
        _read_image_files(spark, sf_dir), _load_backbone(spark, sf_dir)
    )
    return _select_usable_images(features_df, "features")


def image_classifier_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier head on the frozen features and return test set predictions."""
    image_files = _read_image_files(spark, sf_dir)
    output_path = new_folder_path(spark, "classifier")
    predictions_df = pictures.train_classifier(
        image_files,
        _load_backbone(spark, sf_dir),
        output_path,
        TrainingSchedule(epochs=0),
    )
    return predictions_df.drop("features")


def image_network_fine_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the backbone and head for 20 epochs; return test predictions and tuned features."""
    image_files = _read_image_files(spark, sf_dir)
    output_path = new_folder_path(spark, "classifier")
    return pictures.train_classifier(
        image_files, _load_pretrained_layer(spark, sf_dir), output_path
    )


def classify_entry_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a short training job through the CLI and return results per dataset and class."""
    paths_df = (
        _read_image_files(spark, sf_dir)
        .listing()
        .where(col("path").rlike("^[^/]*/(train|test)/"))
    )
    dataset_rows = (
        paths_df.select(substring_index("path", "/", 1))
        .distinct()
        .take(MAX_DATASETS + 1)
    )
    if len(dataset_rows) > MAX_DATASETS:
        raise ValueError(
            f"cannot train on more than {MAX_DATASETS} datasets in one query"
        )

    def classify(dataset: str) -> DataFrame:
        output_path = new_folder_path(spark, "classifier")
        options = [
            f"--data-table={table_path(sf_dir, 'image_files')}",
            f"--dataset={dataset}",
        ]
        options += [
            f"--backbone={table_path(sf_dir, 'backbone_weights')}",
            f"--output={output_path}",
        ]
        # A dataset without training images is still reported, with no correct predictions.
        with suppress(cli.NoTrainingDataError):
            cli.run(
                spark,
                ["classify", *options, "--epochs=10", "--size=96", "--batch-size=32"],
            )
        return pictures.class_results(spark, output_path).select(
            lit(dataset).alias("dataset"), "*"
        )

    jobs = (partial(classify, dataset) for (dataset,) in dataset_rows or [("",)])
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def classifier_head_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a softmax layer on the valid labelled embeddings and return one row per label."""
    is_valid_embedding = (array_size("embedding") == EMBEDDING_WIDTH) & forall(
        "embedding", is_finite
    )
    training_df = (
        read_table(spark, sf_dir, "embeddings")
        .where(isnotnull("label") & is_valid_embedding)
        .select(
            col("label").cast("string").alias("class_name"),
            col("embedding").cast("array<double>").alias("features"),
        )
    )
    coefficients_df = pictures.train_on_vectors(
        training_df, new_folder_path(spark, "classifier")
    )
    label = col("class_name").cast("int").alias("label")
    return coefficients_df.select(label, "n_rows", "weights", "intercept", "objective")


def _read_image_files(spark: SparkSession, sf_dir: str) -> TableFiles:
    return TableFiles(read_table(spark, sf_dir, "image_files"))


def _load_pretrained_layer(spark: SparkSession, sf_dir: str) -> Layer:
    return read_patch_layer(read_table(spark, sf_dir, "backbone_weights"))


def _load_backbone(spark: SparkSession, sf_dir: str) -> Backbone:
    return build_patch_backbone(spark, _load_pretrained_layer(spark, sf_dir))


def _select_usable_images(images_df: DataFrame, column: str) -> DataFrame:
    return images_df.where(col("status") == OK).select(
        "path", "split", "class_name", column
    )
