"""Order-dependent operators that never sort a whole sequence in one task.

A sequence is the rows of one key, ordered by an integer position that is unique within the key.
It is split into blocks of positions. Blocks are processed independently, and only one or two
summary rows per block cross block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

BLOCK_BITS = 12

# Increasing block sizes, in bits, at which runs are merged, for 32-bit and 64-bit positions.
INT_LEVELS = (12,)
LONG_LEVELS = (20, 42)

# IDs are interleaved across this many hash buckets, each numbered independently.
ID_BUCKETS = 1 << 14


def with_previous_value(
    df: DataFrame, key: str, position: str, value: str
) -> DataFrame:
    """Return ``key``, ``position``, ``value`` and its lag ``previous``, sorted by key and position.

    The last row before each block is copied into it, regardless of gaps. The blocks are
    range-partitioned, so a single shuffle serves both the lag and the final sort.
    """
    blocks = df.select(
        key, position, value, shiftright(position, BLOCK_BITS).alias("block")
    )
    across_blocks = Window.partitionBy(key).orderBy("block")
    boundary_rows = (
        blocks.groupBy(key, "block")
        .agg(F.max(position).alias(position), max_by(value, position).alias(value))
        .withColumns(
            {name: lag(name).over(across_blocks) for name in (position, value)}
        )
        .where(isnotnull(position))
    )
    within_block = Window.partitionBy(key, "block").orderBy(position)
    return (
        blocks.unionByName(boundary_rows)
        .repartitionByRange(key, "block")
        .withColumn("previous", lag(value).over(within_block))
        .where(shiftright(position, BLOCK_BITS) == col("block"))
        .orderBy(key, "block", position)
        .drop("block")
    )


def merge_adjacent_spans(
    spans: DataFrame,
    key: str,
    aggregates: Sequence[Column] = (),
    levels: Sequence[int] = LONG_LEVELS,
) -> DataFrame:
    """Merge adjacent, non-overlapping position spans (``first`` to ``last``) within each key.

    ``aggregates`` combine the other columns. They are applied once per level, so each must accept
    its own output, as ``F.sum("n").alias("n")`` does. A run that touches neither boundary of its
    block is complete, and stays in its own group at later levels.
    """
    first, last = col("first"), col("last")
    can_extend = lit(True)
    for bits in (*levels, None):
        block = lit(0) if bits is None else shiftright(first, bits)
        group = struct(can_extend, when(can_extend, block).otherwise(first))
        by_group = Window.partitionBy(key, "group").orderBy(first)
        # Gaps and islands: within a run, the last position minus the cumulative length is constant.
        cum_len = F.sum(last - first + 1).over(
            by_group.rowsBetween(Window.unboundedPreceding, 0)
        )
        spans = (
            spans.withColumn("group", group)
            .withColumn("run", last - cum_len)
            .groupBy(key, "group", "run")
            .agg(F.min(first).alias("first"), F.max(last).alias("last"), *aggregates)
            .drop("group", "run")
        )
        if bits is not None:
            mask = (1 << bits) - 1
            can_extend = (first.bitwiseAND(mask) == 0) | (last.bitwiseAND(mask) == mask)
    return spans


def generate_surrogate_key(
    last_id: int,
    spread: Sequence[Column | str],
    order: Sequence[str],
    count: Column | int = 1,
) -> Column:
    """Generate unique, non-consecutive IDs greater than ``last_id``, without a global sort.

    Rows are hashed into buckets by ``spread`` and numbered by ``order``, which must be unique.
    Each row reserves ``count`` IDs, ``ID_BUCKETS`` apart, and is assigned the first. IDs depend
    only on the set of rows, so they are stable across task retries.
    """
    bucket = pmod(xxhash64(*spread), lit(ID_BUCKETS))
    by_bucket = (
        Window.partitionBy(bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        (F.sum(lit(count)).over(by_bucket) - count) * ID_BUCKETS
        + bucket
        + (last_id + 1)
    )
