"""A random forest classifier that predicts the fault location from a window's features."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame

from spindlewatch.models.classifier import index_classes
from spindlewatch.operators.sampling import SEED
from spindlewatch.schemas import FEATURES
from spindlewatch.storage import new_folder_path

N_TREES = 20
MAX_DEPTH = 8
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 500_000


def fit_locator(windows: DataFrame, seed: int = SEED) -> PipelineModel | None:
    """Fit a pipeline that adds ``predicted_class``, or return None if the input is empty.

    Requires ``window_id``, ``true_class`` and the feature columns. MLlib seeds its sampling per
    partition, so rows are first repartitioned and sorted deterministically.
    """
    classes, indexed_df = index_classes(
        windows.withColumnRenamed("true_class", "class_name")
    )
    if not classes:
        return None
    n_partitions = max(MIN_PARTITIONS, math.ceil(windows.count() / ROWS_PER_PARTITION))
    examples = (
        indexed_df.select("window_id", "class_index", *FEATURES)
        .repartition(n_partitions, "window_id")
        .sortWithinPartitions("window_id")
        .persist()
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    estimator = RandomForestClassifier(
        labelCol="class_index",
        numTrees=N_TREES,
        maxDepth=MAX_DEPTH,
        maxBins=64,
        seed=seed,
    )
    try:
        forest = estimator.fit(assembler.transform(examples))
    finally:
        examples.unpersist()
    if forest.numClasses <= 2:
        # A binary training summary references the SparkSession, which cannot be serialized to tasks
        # once it has observed a job. Save and reload the model to drop the summary.
        model_path = new_folder_path(windows.sparkSession, "locator")
        forest.save(model_path)
        forest = RandomForestClassificationModel.load(model_path)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    return PipelineModel([assembler, forest, label_converter])
