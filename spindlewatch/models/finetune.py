"""Distributed fine-tuning of a classification head and the pretrained layer below it.

The head is initialized from a fit on the frozen features, so that its early gradients do not
distort the pretrained weights (Kumar et al., 2022). Each epoch then runs mini-batch SGD on every
shard, and Spark averages the resulting parameters (Zinkevich et al., 2010). Only parameters are
transferred between epochs, and a task holds one batch in memory at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from spindlewatch.models.backbone import compute_patch_activations, extract_patches
from spindlewatch.models.classifier import (
    L2_PENALTY,
    Classifier,
    Layer,
    index_classes,
    log_softmax,
    broadcast_layers,
)
from spindlewatch.operators.sampling import SEED
from spindlewatch.sources.pictures import INPUT_SIDE

MID_GREY = 0.5


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for training a classifier on ``side`` x ``side`` pixel images.

    Setting ``epochs`` to 0 keeps the head's initial full-batch fit on the frozen features.
    ``n_shards`` is the number of model replicas trained in parallel, and affects the result. If
    None, it defaults to the square root of the number of batches per epoch.
    """

    epochs: int = 20
    side: int = INPUT_SIDE
    batch_size: int = 64
    n_shards: int | None = None
    learning_rate: float = 3.0
    backbone_rate: float = 1.0
    seed: int = SEED


DEFAULT_SCHEDULE = TrainingSchedule()


def train_layers(
    examples: DataFrame,
    initial_model: Classifier,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    pretrained: Layer | None = None,
) -> tuple[Classifier, Layer | None]:
    """Fine-tune ``initial_model`` on examples with a unique ``path`` and frozen ``features``.

    If the ``pretrained`` patch layer that produced the features is given, it is also trained, on
    the examples' ``pixels``, and returned with the classifier.
    """
    if not schedule.epochs:
        return initial_model, pretrained
    classes, indexed_df = index_classes(examples)
    n_examples, means, stddevs = _compute_feature_moments(examples)
    n_shards = schedule.n_shards or math.ceil(
        math.sqrt(n_examples / schedule.batch_size)
    )
    path_hash = xxhash64(lit(schedule.seed), "path")
    shards = (
        indexed_df.withColumn("shard", pmod(path_hash, lit(n_shards)))
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", path_hash, "path")
        .select("shard", "class_index", "pixels" if pretrained else "features")
        .persist()
    )
    optimizer = _GradientDescent(schedule, means, stddevs)
    layers = [initial_model.layer, pretrained] if pretrained else [initial_model.layer]
    try:
        for epoch in range(schedule.epochs):
            layers = optimizer.run_epoch(
                shards, layers, pace=1 - epoch / schedule.epochs
            )
    finally:
        shards.unpersist()
    return Classifier(classes, layers[0]), layers[1] if pretrained else None


def _compute_feature_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    moments = (
        examples.select(posexplode("features").alias("place", "value"))
        .groupBy("place")
        .agg(count("*"), avg("value"), stddev_pop("value"))
    )
    _, counts, means, stddevs = np.array(sorted(moments.collect())).T
    return int(counts[0]), means, np.where(stddevs > 1e-12, stddevs, 1.0)


@dataclass(frozen=True)
class _GradientDescent:
    """Gradient descent on log loss, with implicit feature standardization and pixel centring."""

    schedule: TrainingSchedule
    centre: np.ndarray
    scale: np.ndarray

    def run_epoch(
        self, shards: DataFrame, layers: list[Layer], pace: float
    ) -> list[Layer]:
        broadcast_params = broadcast_layers(shards.sparkSession, *layers)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for _, shard in groupby(rows, itemgetter(0)):
                params, n_examples = [
                    param.copy() for param in broadcast_params.value
                ], 0
                for batch in batched(shard, self.schedule.batch_size):
                    _, targets, inputs = zip(*batch)
                    self.step(params, inputs, targets, pace)
                    n_examples += len(batch)
                flat_params = np.concatenate([param.ravel() for param in params])
                yield pa.record_batch({"n": [n_examples], "parameters": [flat_params]})

        averages = (
            shards.mapInArrow(train_partition, "n bigint, parameters array<double>")
            .select("n", posexplode("parameters").alias("place", "value"))
            .groupBy("place")
            .agg((F.sum(col("n") * col("value")) / F.sum("n")).alias("value"))
        )
        flat_params = averages.toArrow().sort_by("place")["value"].to_numpy()
        broadcast_params.destroy()
        chunks = iter(
            np.split(
                flat_params,
                np.cumsum([param.size for layer in layers for param in layer]),
            )
        )
        return [
            Layer(*(next(chunks).reshape(param.shape) for param in layer))
            for layer in layers
        ]

    def step(
        self, params: list[np.ndarray], inputs: tuple, targets: tuple, pace: float
    ) -> None:
        """Update head and any backbone parameters in place; ``pace`` scales the learning rates."""
        weights, intercepts, *backbone_params = params
        if backbone_params:
            image_size = self.schedule.side
            pixels = np.frombuffer(b"".join(inputs), np.uint8).reshape(
                -1, image_size, image_size, 3
            )
            patches = extract_patches(pixels) / 255
            activations = compute_patch_activations(patches, *backbone_params)
        features = activations.mean(axis=1) if backbone_params else np.array(inputs)
        d_logits = np.exp(log_softmax(features @ weights.T + intercepts))
        d_logits[np.arange(len(d_logits)), targets] -= 1
        d_logits /= self.schedule.batch_size

        if backbone_params:
            d_preactivations = (
                (d_logits @ weights)[:, None] * (activations > 0) / patches.shape[1]
            )
            d_preactivations *= pace * self.schedule.backbone_rate * self.scale**2
            update = np.tensordot(
                d_preactivations, patches - MID_GREY, ((0, 1), (0, 1))
            )
            backbone_params[0] -= update
            backbone_params[1] -= d_preactivations.sum(
                axis=(0, 1)
            ) - MID_GREY * update.sum(axis=1)
        # Features are correlated, so divide the learning rate by their count for stability.
        learning_rate = pace * self.schedule.learning_rate / len(self.scale)
        d_weights = d_logits.T @ (features - self.centre) / self.scale**2
        update = learning_rate * (d_weights + 2 * L2_PENALTY * weights)
        weights -= update
        intercepts -= learning_rate * d_logits.sum(axis=0) - update @ self.centre
