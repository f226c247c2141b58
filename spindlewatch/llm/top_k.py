"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are packed into blocks, and each tile (a query block paired with a candidate
block) is scored by matrix multiplication. The full score matrix is never stored or shuffled. Each
pass sums the tile histograms per query and narrows that query's search range to the bin containing
its k-th highest score. Once the range is a single value, a final pass selects the candidates that
meet this threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from spindlewatch.llm.frames import Batches, checkpoint, map_batches
from spindlewatch.llm.words import enumerate_segments

# Scores are clipped to this magnitude so that the difference of any two fits in 64 bits.
SCORE_LIMIT = (1 << 62) - 1
EXCLUDED_SCORE = -SCORE_LIMIT - 1
QUERY_BATCH_SIZE = 256


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or not finite."""
    values = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2048,
    bin_bits: int = 10,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``.

    Candidates with the query's own id are excluded. Ties are broken by ascending id, and a query
    with fewer than ``k`` candidates returns all of them. Scores are exact up to ``SCORE_LIMIT``.
    ``block_rows`` and ``bin_bits`` do not affect the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_query_blocks, max_query_norm = _prepare_vectors(queries, block_rows)
    candidates, n_candidate_blocks, max_candidate_norm = _prepare_vectors(
        candidates, block_rows
    )
    candidate_blocks = checkpoint(
        _pack_blocks(candidates, n_candidate_blocks, "column", "candidates")
    )

    def build_tiles(query_ranges: DataFrame) -> DataFrame:
        query_blocks = _pack_blocks(query_ranges, n_query_blocks, "row", "queries")
        query_blocks = query_blocks.withColumn(
            "column", _explode_block_indices(n_candidate_blocks)
        )
        replicated_candidates = candidate_blocks.withColumn(
            "row", _explode_block_indices(n_query_blocks)
        ).hint("merge")
        return query_blocks.join(replicated_candidates, ["row", "column"]).select(
            "queries", "candidates"
        )

    # Invariant: each query's k-th score lies in [low, low + 2**range_bits).
    bound = min(
        math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)), SCORE_LIMIT
    )
    query_ranges = queries.withColumn("low", lit(-bound).cast("long"))
    range_bits = (2 * bound).bit_length()
    while range_bits:
        range_bits = max(range_bits - bin_bits, 0)
        histogram_func = partial(
            _compute_histograms, k=k, shift=range_bits, n_bins=1 << bin_bits
        )
        histograms = map_batches(
            build_tiles(query_ranges), histogram_func, "vec_id long, low long, n long"
        )
        query_ranges = queries.join(checkpoint(_find_kth_bins(histograms, k)), "vec_id")

    top_candidates = map_batches(
        build_tiles(query_ranges),
        partial(_select_top_candidates, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = top_candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _prepare_vectors(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors, their block count and their maximum L2 norm."""
    vector = col("vector").cast("array<long>")
    valid_vectors = checkpoint(
        vectors.where(isnotnull("vec_id") & forall(vector, lambda x: x.isNotNull()))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, max_squared_norm = valid_vectors.agg(
        count("*"), F.max(squared_norm)
    ).first()
    return (
        valid_vectors,
        max(math.ceil(n_rows / block_rows), 1),
        math.sqrt(max_squared_norm or 0),
    )


def _pack_blocks(
    rows: DataFrame, n_blocks: int, index_col: str, output_col: str
) -> DataFrame:
    block_idx = pmod(F.hash("vec_id"), lit(n_blocks)).alias(index_col)
    return rows.groupBy(block_idx).agg(
        collect_list(struct(*rows.columns)).alias(output_col)
    )


def _explode_block_indices(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _find_kth_bins(histograms: DataFrame, k: int) -> DataFrame:
    """Return the ``low`` bound of each query's lowest bin with fewer than ``k`` scores above it."""
    descending_window = Window.partitionBy("vec_id").orderBy(desc("low"))
    return (
        histograms.groupBy("vec_id", "low")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(descending_window) - col("n"))
        .where(col("above") < k)
        .groupBy("vec_id")
        .agg(F.min("low").alias("low"))
    )


def _compute_histograms(
    batches: Batches, k: int, shift: int, n_bins: int
) -> Iterator[list]:
    """Count scores in bins of width 2**shift, plus an overflow bin above the search range.

    The global k-th score is at least the tile's k-th score, so lower bins need not be shuffled.
    """
    for query_ids, low, _, scores in _score_tiles(batches):
        query_idx, candidate_idx = np.nonzero(scores >= low[:, None])
        bins = np.minimum(
            (scores[query_idx, candidate_idx] - low[query_idx]) >> shift, n_bins
        )
        counts = np.bincount(
            query_idx * (n_bins + 1) + bins, minlength=len(low) * (n_bins + 1)
        )
        counts = counts.reshape(len(low), -1)
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_above < k))
        yield [
            query_ids[query_idx],
            low[query_idx] + (bins << shift),
            counts[query_idx, bins],
        ]


def _select_top_candidates(batches: Batches, k: int) -> Iterator[list]:
    """Yield candidates above each query's k-th score, plus up to ``k`` lowest-id ties per tile."""
    for query_ids, kth_scores, candidate_ids, scores in _score_tiles(batches):
        is_tied = scores == kth_scores[:, None]
        query_idx, candidate_idx = np.nonzero(
            (scores > kth_scores[:, None]) | is_tied & (is_tied.cumsum(axis=1) <= k)
        )
        yield [
            query_ids[query_idx],
            candidate_ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]


def _score_tiles(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query ids, lower bounds, sorted candidate ids and scores per query batch of a tile."""
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            candidates = candidate_block.values.sort(by="vec_id")
            candidate_ids = candidates.field("vec_id").to_numpy()
            candidate_matrix = _to_matrix(candidates)
            for start in range(0, len(query_block), QUERY_BATCH_SIZE):
                queries = query_block.values.slice(start, QUERY_BATCH_SIZE)
                query_ids = queries.field("vec_id").to_numpy()
                scores = _inner_products(_to_matrix(queries), candidate_matrix)
                scores[query_ids[:, None] == candidate_ids] = EXCLUDED_SCORE
                yield query_ids, queries.field("low").to_numpy(), candidate_ids, scores


def _to_matrix(rows: pa.StructArray) -> np.ndarray:
    vectors = rows.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[enumerate_segments(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 when exact, otherwise in arbitrary-precision integers."""
    n_dims = min(left.shape[1], right.shape[1])
    left = left[:, :n_dims]
    right = right[:, :n_dims].T
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * n_dims < 2**53:
        return (a @ b).astype(np.int64)
    exact = left.astype(object) @ right.astype(object)
    return exact.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
