"""Image classification by transfer learning, using a pretrained backbone and a new output layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from spindlewatch.models.backbone import (
    Backbone,
    embed,
    build_patch_backbone,
    patch_layer_to_df,
)
from spindlewatch.models.classifier import (
    UNIT_SCHEMA,
    L2_PENALTY,
    Classifier,
    Layer,
    fit_last_layer,
    top_classes,
    log_loss,
)
from spindlewatch.models.finetune import (
    DEFAULT_SCHEDULE,
    TrainingSchedule,
    train_layers,
)
from spindlewatch.operators.metrics import (
    confusion_matrix,
    rank_true_class,
    top_k_accuracy,
)
from spindlewatch.schemas import TEST, TRAIN
from spindlewatch.sources.files import FileSet
from spindlewatch.sources.pictures import (
    INPUT_SIDE,
    MISPLACED,
    OK,
    UNREADABLE,
    read_pictures,
    scan_pictures,
)
from spindlewatch.sources.tables import empty_dataframe
from spindlewatch.storage import materialize, save, save_all

log = logging.getLogger(__name__)

TOP_CLASSES = 5
PREDICTION_FIELDS = (
    "path string, class_name string, predicted_class string, top_classes array<string>, "
    "features array<double>"
)


def class_counts(files: FileSet, min_train: int = 20, min_test: int = 10) -> DataFrame:
    """Count valid train, valid test and unreadable images per class, and check the minimums."""
    status, split = col("status"), col("split")
    return (
        scan_pictures(files)
        .where(status != MISPLACED)
        .groupBy("class_name")
        .agg(
            count_if((status == OK) & (split == TRAIN)).alias("n_train"),
            count_if((status == OK) & (split == TEST)).alias("n_test"),
            count_if(status == UNREADABLE).alias("n_unreadable"),
        )
        .withColumn(
            "enough", (col("n_train") >= min_train) & (col("n_test") >= min_test)
        )
    )


def extract_frozen_features(
    files: FileSet, backbone: Backbone, image_size: int = INPUT_SIDE
) -> DataFrame:
    """Return each image's ``status`` and, for valid images, the backbone's ``features``."""
    features = embed("pixels", backbone, image_size).alias("features")
    return read_pictures(files, image_size).select(
        "path", "split", "class_name", "status", features
    )


def train_classifier(
    files: FileSet,
    backbone: Backbone | Layer,
    output_dir: str,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    split_level: int = 1,
) -> DataFrame:
    """Fit on the train split and return predictions and ``features`` for the test split.

    A ``Backbone`` stays frozen and runs once per image. A patch ``Layer`` is fine-tuned together
    with the output layer and saved as ``backbone``. Also writes ``set_aside`` (rejected images),
    the frozen ``vectors``, ``model``, ``schedule``, ``predictions``, ``accuracy`` and
    ``confusion_matrix`` to ``output_dir``. If there are no valid training images, no model is
    saved and the predictions are empty.
    """
    spark = files.rows.sparkSession
    pretrained_layer = backbone if isinstance(backbone, Layer) else None
    frozen_backbone = (
        build_patch_backbone(spark, pretrained_layer) if pretrained_layer else backbone
    )
    images = read_pictures(files, schedule.side, split_level)
    images = images.withColumn(
        "features", embed("pixels", frozen_backbone, schedule.side)
    )
    images = materialize(images if pretrained_layer else images.drop("pixels"))
    valid_images = images.where(col("status") == OK)
    rejected_images = images.where(col("status") != OK).select("path", "status")
    results = {
        "set_aside": rejected_images,
        "vectors": valid_images.drop("status", "pixels"),
    }

    train_df, test_df = (
        valid_images.where(col("split") == split) for split in (TRAIN, TEST)
    )
    model = fit_last_layer(train_df, standardize=True)
    if model is None:
        log.warning("There is no usable train picture, so nothing was trained")
        results["predictions"] = empty_dataframe(spark, PREDICTION_FIELDS)
        return save_all(results, output_dir)["predictions"]

    model, tuned_layer = train_layers(train_df, model, schedule, pretrained_layer)
    if tuned_layer:
        features = embed(
            "pixels", build_patch_backbone(spark, tuned_layer), schedule.side
        )
        test_df = test_df.withColumn("features", features)
        results["backbone"] = patch_layer_to_df(spark, tuned_layer)
    schedule_cols = (
        lit(value).alias(name)
        for name, value in vars(schedule).items()
        if value is not None
    )
    results |= {
        "model": model.units(spark),
        "schedule": spark.range(0, 1, 1, 1).select(*schedule_cols),
    }
    saved_tables = save_all(
        results | _build_validation_reports(model, test_df), output_dir
    )
    log.info("Accuracy on the test pictures: %s", saved_tables["accuracy"].first())
    return saved_tables["predictions"]


def class_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize a ``train_classifier`` run by class: image counts, mean PNG feature, top-k hits."""
    vectors, predictions = (
        spark.read.parquet(f"{output_dir}/{t}") for t in ("vectors", "predictions")
    )
    mean_feature = aggregate("features", lit(0.0), lambda acc, x: acc + x) / size(
        "features"
    )
    return (
        vectors.join(predictions.select("path", "top_classes"), "path", "left")
        .withColumn("rank", array_position("top_classes", col("class_name")))
        .groupBy("class_name")
        .agg(
            count_if(col("split") == TRAIN).alias("n_train"),
            count_if(col("split") == TEST).alias("n_test"),
            avg(when(col("is_png"), mean_feature)).alias("avg_feature"),
            count_if(col("rank") == 1).alias("top1_hits"),
            count_if(col("rank") >= 1).alias(f"top{TOP_CLASSES}_hits"),
        )
    )


def train_on_vectors(
    examples: DataFrame, output_dir: str, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit an output layer on precomputed feature vectors and save it to ``<output_dir>/model``.

    Returns one row per class: ``n_rows``, ``weights``, ``intercept`` and the model's ``objective``.
    """
    spark = examples.sparkSession
    model = fit_last_layer(examples, l2_penalty)
    units = empty_dataframe(spark, UNIT_SCHEMA)
    objective = 0.0
    if model is not None:
        units = save(model.units(spark), f"{output_dir}/model")
        mean_loss = model.score(examples).agg(avg(log_loss())).first()[0]
        objective = mean_loss + l2_penalty * float((model.layer.weights**2).sum())
    class_sizes = examples.groupBy("class_name").agg(count("*").alias("n_rows"))
    return class_sizes.join(units, "class_name").select(
        "class_name",
        "n_rows",
        "weights",
        "intercept",
        lit(objective).alias("objective"),
    )


def _build_validation_reports(
    model: Classifier, test_df: DataFrame
) -> dict[str, DataFrame]:
    scored = model.score(test_df).select(
        lit("picture_classifier").alias("model_name"),
        "path",
        col("class_name").alias("true_class"),
        "scores",
        top_classes(TOP_CLASSES).alias("top_classes"),
        "features",
    )
    scored = materialize(
        rank_true_class(scored.withColumn("guessed_class", col("top_classes")[0]))
    )
    return {
        "accuracy": top_k_accuracy(scored, (1, TOP_CLASSES)),
        "confusion_matrix": confusion_matrix(scored),
        "predictions": scored.select(
            "path",
            col("true_class").alias("class_name"),
            col("guessed_class").alias("predicted_class"),
            "top_classes",
            "features",
        ),
    }
