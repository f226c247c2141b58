"""Pretrained backbones that extract a feature vector from an image's pixels."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from spindlewatch.models.classifier import MAX_MODEL_BYTES, Layer, broadcast_layers
from spindlewatch.sources.pictures import INPUT_SIDE

IMAGE_BATCH_SIZE = 64
PATCH_SIZE = 16
MAX_UNITS = 8192

# A network maps values in [0, 1], shaped (batch, height, width, 3), to one vector per image.
# A backbone is a factory, called once per task to initialize its network.
Network = Callable[[np.ndarray], np.ndarray]
Backbone = Callable[[], Network]


def read_patch_layer(units: DataFrame) -> Layer:
    """Read a layer from ``unit_index``, ``bias`` and ``weights`` (row, column, channel order)."""
    rows = units.orderBy("unit_index").select("weights", "bias").take(MAX_UNITS + 1)
    if not 0 < len(rows) <= MAX_UNITS:
        raise ValueError(f"a patch layer needs between 1 and {MAX_UNITS} units")
    return Layer(*map(np.array, zip(*rows)))


def patch_layer_to_df(spark: SparkSession, layer: Layer) -> DataFrame:
    """Convert a layer to the DataFrame format that ``read_patch_layer`` expects."""
    columns = [np.arange(len(layer.weights)), layer.intercepts, list(layer.weights)]
    return spark.createDataFrame(pa.table(columns, ["unit_index", "bias", "weights"]))


def extract_patches(images: np.ndarray) -> np.ndarray:
    """Split each image into flattened 16 x 16 patches, shaped (batch, patches, values)."""
    patches_per_side, remainder = divmod(images.shape[1], PATCH_SIZE)
    if remainder:
        raise ValueError(
            f"a patch layer needs a picture size that is a multiple of {PATCH_SIZE}"
        )
    patches = images.reshape(
        -1, patches_per_side, PATCH_SIZE, patches_per_side, PATCH_SIZE * 3
    ).swapaxes(2, 3)
    return patches.reshape(len(images), patches_per_side * patches_per_side, -1)


def compute_patch_activations(
    patches: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    return np.maximum(np.tensordot(patches, weights, (2, 1)) + bias, 0)


def build_patch_backbone(spark: SparkSession, layer: Layer) -> Backbone:
    """Build a backbone that applies one ReLU layer to each patch and mean-pools the activations."""
    broadcast_params = broadcast_layers(spark, layer)
    return lambda: lambda batch: compute_patch_activations(
        extract_patches(batch), *broadcast_params.value
    ).mean(axis=1)


def load_onnx_backbone(spark: SparkSession, model_path: str) -> Backbone:
    """Load a pretrained ONNX model that takes channels-first float32 images in [0, 1].

    The batch dimension must be dynamic or 1. The first output is flattened into the feature vector.
    Requires ``onnxruntime`` on the executors.
    """
    model_file = spark.read.format("binaryFile").load(model_path)
    model = model_file.where(col("length") <= MAX_MODEL_BYTES).select("content").first()
    if model is None:
        raise ValueError(
            f"{model_path} is empty or larger than {MAX_MODEL_BYTES} bytes"
        )
    broadcast_model = spark.sparkContext.broadcast(bytes(model.content))

    def init_network() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(broadcast_model.value, options)
        model_input = session.get_inputs()[0]
        is_single_image_model = model_input.shape[:1] == [1]

        def run_inference(images: np.ndarray) -> np.ndarray:
            inputs = images.transpose(0, 3, 1, 2).astype(np.float32)
            batches = inputs[:, None] if is_single_image_model else [inputs]
            outputs = [
                session.run(None, {model_input.name: batch})[0] for batch in batches
            ]
            return np.concatenate(outputs).reshape(len(images), -1)

        return run_inference

    return init_network


def embed(
    pixels: Column | str, backbone: Backbone, image_size: int = INPUT_SIDE
) -> Column:
    """Compute backbone feature vectors from ``read_pictures`` pixels, preserving nulls."""

    @arrow_udf("array<double>")
    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = backbone()
        for batch in batches:
            non_null_indices = np.flatnonzero(
                batch.is_valid().to_numpy(zero_copy_only=False)
            )
            embeddings = [None] * len(batch)
            for start in range(0, len(non_null_indices), IMAGE_BATCH_SIZE):
                indices = non_null_indices[start : start + IMAGE_BATCH_SIZE]
                values = np.frombuffer(
                    b"".join(batch.take(indices).to_pylist()), np.uint8
                )
                for index, vector in zip(
                    indices,
                    network(values.reshape(-1, image_size, image_size, 3) / 255),
                ):
                    embeddings[index] = vector.astype(np.float64)
            yield pa.array(embeddings, pa.list_(pa.float64()))

    return embed_batches(pixels)
