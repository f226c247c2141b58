"""Fit isolation forests (Liu, Ting and Zhou, "Isolation Forest", 2008) on the eight features.

A forest is stored as a table of nodes, indexed like a binary heap with each root at slot 1. A row
moves from slot ``s`` to ``2s`` if its feature is at most the split value, otherwise to ``2s + 1``.
Anomalous rows have shorter paths to a leaf.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.functions.columns import has_all_features
from spindlewatch.operators.sampling import SEED
from spindlewatch.schemas import FEATURES, FOREST_NODES_SCHEMA

N_TREES = 100
ROWS_PER_TREE = 256


def fit_forest(
    df: DataFrame,
    key_cols: Sequence[str],
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = SEED,
) -> DataFrame:
    """Fit an isolation forest on the rows that have all features and return its nodes.

    The result is empty if fewer than two rows qualify. Each tree is built in its own group from an
    independent uniform sample without replacement. Sampling depends on the seed and on ``key_cols``,
    which must uniquely identify a row, and not on row order.
    """
    valid_df = df.where(has_all_features())
    n_rows = valid_df.count()
    sample_size = min(rows_per_tree, n_rows)
    schema = to_arrow_schema(StructType.fromDDL(FOREST_NODES_SCHEMA))

    def fit_tree(key: tuple, candidates: pa.Table) -> pa.Table:
        tree_index = key[0].as_py()
        sample = candidates.sort_by(
            [(name, "ascending") for name in ("lot", *FEATURES)]
        )[:sample_size]
        points = np.column_stack([sample[name].to_numpy() for name in FEATURES])
        nodes = _grow_tree(points, np.random.default_rng([seed, tree_index]))
        return pa.table(
            list(zip(*((tree_index, *node) for node in nodes))), schema=schema
        )

    # Oversample so that the probability of a tree getting too few rows is below 1e-30.
    fraction = (2 * sample_size + 128) / max(n_rows, 1)
    hashed_df = valid_df.select(xxhash64(lit(seed), *key_cols).alias("lot"), *FEATURES)
    candidates_df = sample_rows_per_tree(
        hashed_df.where(lit(n_rows >= 2)), n_trees, fraction
    )
    return candidates_df.groupBy("tree_index").applyInArrow(
        fit_tree, FOREST_NODES_SCHEMA
    )


def sample_rows_per_tree(df: DataFrame, n_trees: int, fraction: float) -> DataFrame:
    """Sample rows for each ``tree_index`` with probability ``fraction`` and rehash ``lot``.

    Each row's first tree is drawn from a geometric distribution using its ``lot`` hash. In a large
    table that index is usually past the last tree, so most rows are dropped before the explode.
    """
    first_tree = lit(0)
    if fraction < 1:
        first_tree = floor(log(_hash_to_uniform(col("lot"))) / math.log1p(-fraction))
    tree_indices = sequence(col("first").cast("int"), lit(n_trees - 1))
    return (
        df.withColumn("first", first_tree)
        .where(col("first") < n_trees)
        .withColumn("tree_index", explode(tree_indices))
        .withColumn("lot", xxhash64("tree_index", "lot"))
        .where(
            (col("tree_index") == col("first"))
            | (_hash_to_uniform(col("lot")) <= fraction)
        )
        .withColumn("lot", xxhash64("lot"))
        .drop("first")
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in (0, 1]."""
    return (shiftrightunsigned(hash_col, 11) + 1) / float(1 << 53)


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    first_max_depth_slot = 1 << math.ceil(math.log2(len(points)))
    stack = [(1, points)]
    while stack:
        slot, node_points = stack.pop()
        min_values = node_points.min(axis=0)
        max_values = node_points.max(axis=0)
        splittable_features = np.flatnonzero(min_values < max_values)
        if slot >= first_max_depth_slot or not len(splittable_features):
            yield slot, None, None, len(node_points)
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        low = min_values[feature]
        high = max_values[feature]
        split_value = min(rng.uniform(low, high), np.nextafter(high, low))
        left_mask = node_points[:, feature] <= split_value
        stack += [
            (2 * slot, node_points[left_mask]),
            (2 * slot + 1, node_points[~left_mask]),
        ]
        yield slot, FEATURES[feature], split_value, len(node_points)
