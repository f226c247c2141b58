"""Score windows with a broadcast isolation forest, without shuffling the input rows."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, when

from spindlewatch.functions.columns import has_all_features
from spindlewatch.schemas import FEATURES

EULER_GAMMA = 0.5772156649

# Maximum size of a broadcast forest, in node slots of trees padded to full depth.
MAX_SLOTS = 1 << 21


def anomaly_score(nodes: DataFrame) -> Column:
    """Return the anomaly score of each row's features: near 1 is anomalous, below 0.5 is normal.

    The score is null if any feature is null or the forest is empty. Supports streaming DataFrames.
    """
    table = nodes.limit(MAX_SLOTS + 1).toArrow()
    if not table.num_rows:
        return lit(None).cast("double")
    trees = _build_tree_arrays(table)
    broadcast_trees = nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    @arrow_udf("double")
    def mean_path_length(*features: pa.Array) -> pa.Array:
        points = np.stack(
            [feature.to_numpy(zero_copy_only=False) for feature in features], axis=1
        )
        return pa.array(_traverse_trees(_TreeArrays(*broadcast_trees.value), points))

    score = F.pow(2.0, -mean_path_length(*FEATURES) / trees.typical_length)
    return when(has_all_features(), score)


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    harmonic = np.log(np.maximum(n_rows - 1, 1)) + EULER_GAMMA
    return np.where(n_rows <= 2, n_rows - 1, 2 * harmonic - 2 * (n_rows - 1) / n_rows)


class _TreeArrays(NamedTuple):
    """A forest stored as dense arrays indexed by tree and node slot.

    Slots below a leaf inherit its path length, so every traversal can run to full depth.
    """

    depth: int
    typical_length: float
    feature: np.ndarray
    split_value: np.ndarray
    path_length: np.ndarray


def _build_tree_arrays(table: pa.Table) -> _TreeArrays:
    nodes = table.to_pandas()
    tree_indexes, tree = np.unique(nodes["tree_index"], return_inverse=True)
    slot = nodes["slot"].to_numpy()
    n_rows = nodes["n_rows"].to_numpy()
    level = np.frexp(slot)[1] - 1
    depth = int(level.max())
    shape = (len(tree_indexes), 2 << depth)
    if max(len(nodes), math.prod(shape)) > MAX_SLOTS:
        raise ValueError(
            f"the forest is too large to broadcast: over {MAX_SLOTS} slots"
        )

    is_split = (nodes["feature"].notna() & nodes["split_value"].notna()).to_numpy()
    feature = np.zeros(shape, np.intp)
    split_value = np.full(shape, np.inf)
    feature[tree[is_split], slot[is_split]] = nodes["feature"][is_split].map(
        FEATURES.index
    )
    split_value[tree[is_split], slot[is_split]] = nodes["split_value"][is_split]

    is_leaf = ~is_split
    path_length = np.full(shape, np.nan)
    path_length[tree[is_leaf], slot[is_leaf]] = (level + expected_path_length(n_rows))[
        is_leaf
    ]
    for child in range(2, shape[1]):
        parent_length = path_length[:, child // 2]
        np.copyto(path_length[:, child], parent_length, where=~np.isnan(parent_length))
    expected_length = float(expected_path_length(n_rows[slot == 1].max()))
    return _TreeArrays(depth, expected_length, feature, split_value, path_length)


def _traverse_trees(trees: _TreeArrays, points: np.ndarray) -> np.ndarray:
    """Return each point's mean path length, using a vectorized level-by-level tree traversal."""
    values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total_length = np.zeros(len(points))
    for feature, split_value, length in zip(
        trees.feature, trees.split_value, trees.path_length
    ):
        slot = np.ones(len(points), np.intp)
        for _ in range(trees.depth):
            slot += slot + (values[row_offsets + feature[slot]] > split_value[slot])
        total_length += length[slot]
    return total_length / len(trees.feature)
