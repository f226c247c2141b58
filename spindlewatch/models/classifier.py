"""A trainable classification head: a softmax layer on top of feature vectors.

Examples are rows with a ``class_name`` and a ``features`` array.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from spindlewatch.functions.columns import evaluate_once

MAX_ITERATIONS = 20
L2_PENALTY = 0.0005
# Size limits for models broadcast to the executors.
MAX_CLASSES = 10_000
MAX_MODEL_BYTES = 1 << 30

UNIT_SCHEMA = "class_name string, weights array<double>, intercept double"


class Layer(NamedTuple):
    """A dense layer with one row of ``weights`` and one intercept per unit."""

    weights: np.ndarray
    intercepts: np.ndarray


def broadcast_layers(spark: SparkSession, *layers: Layer) -> Broadcast:
    """Broadcast the layers' weights and intercepts as a flat list of arrays."""
    params = [param for layer in layers for param in layer]
    _check_model_size(sum(param.size for param in params))
    return spark.sparkContext.broadcast(params)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length, non-null Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Classifier:
    """A softmax classifier with one output unit per class."""

    classes: Sequence[str]
    layer: Layer

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a ``scores`` array with each ``class_name`` and its log probability as ``score``."""
        broadcast_params = broadcast_layers(examples.sparkSession, self.layer)

        @arrow_udf("array<double>")
        def predict_log_proba(vectors: pa.Array) -> pa.Array:
            weights, intercepts = broadcast_params.value
            return pa.array(
                list(log_softmax(as_matrix(vectors) @ weights.T + intercepts))
            )

        class_names = lit(list(self.classes)).alias("class_name")
        scores = arrays_zip(class_names, predict_log_proba("features").alias("score"))
        return examples.withColumn("scores", evaluate_once(scores))

    def units(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per class."""
        columns = [list(self.classes), list(self.layer.weights), self.layer.intercepts]
        return spark.createDataFrame(
            pa.table(columns, ["class_name", "weights", "intercept"])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        units = spark.read.schema(UNIT_SCHEMA).parquet(path)
        _check_model_size(units.agg(F.sum(size("weights") + 1)).first()[0])
        classes, weights, intercepts = zip(*sorted(units.collect()))
        return cls(list(classes), Layer(np.array(weights), np.array(intercepts)))


def index_classes(examples: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the sorted class names and the examples with a zero-based ``class_index`` added."""
    class_rows = examples.select("class_name").distinct().take(MAX_CLASSES + 1)
    if len(class_rows) > MAX_CLASSES:
        raise ValueError(f"cannot train on more than {MAX_CLASSES} classes")
    classes = sorted(row.class_name for row in class_rows)
    position = array_position(lit(classes).cast("array<string>"), col("class_name"))
    return classes, examples.withColumn("class_index", position - 1)


def fit_last_layer(
    examples: DataFrame,
    l2_penalty: float = L2_PENALTY,
    standardize: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> Classifier | None:
    """Fit a softmax layer, minimizing mean log loss plus ``l2_penalty * sum(weights ** 2)``.

    With ``standardize``, the penalty applies to the weights of features scaled to unit variance.
    Return None if there are no examples.
    """
    classes, indexed_df = index_classes(examples)
    if not classes:
        return None
    n_features = examples.select(array_size("features")).first()[0]
    _check_model_size(len(classes) * (n_features + 1))
    if len(classes) == 1:
        return Classifier(classes, Layer(np.zeros((1, n_features)), np.zeros(1)))
    model = LogisticRegression(
        labelCol="class_index",
        family="multinomial",
        regParam=2 * l2_penalty,
        standardization=standardize,
        maxIter=max_iterations,
    ).fit(
        indexed_df.select(
            "class_index", array_to_vector(col("features")).alias("features")
        )
    )
    layer = Layer(model.coefficientMatrix.toArray(), model.interceptVector.toArray())
    return Classifier(classes, layer)


def log_loss() -> Column:
    """Return the negative log probability of the true class, or null if unseen in training."""
    true_class_scores = F.filter(
        "scores", lambda entry: entry.class_name == col("class_name")
    )
    return -get(true_class_scores, 0).score


def top_classes(k: int) -> Column:
    """Return the top ``k`` class names by descending score, breaking ties by ascending name."""
    ranked = sort_array(
        transform(
            "scores", lambda entry: struct(-entry.score, entry.class_name.alias("name"))
        )
    )
    return F.slice(ranked["name"], 1, k)


def _check_model_size(n_params: int) -> None:
    if 8 * n_params > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {n_params} numbers exceeds {MAX_MODEL_BYTES} bytes"
        )
