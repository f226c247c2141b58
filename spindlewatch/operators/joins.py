"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from spindlewatch.functions.columns import position_bitmask
from spindlewatch.functions.paths import get_filename
from spindlewatch.storage import estimated_bytes

# A key's rows are split into runs of 2**RUN_BITS positions, which are assigned salts round-robin.
RUN_BITS = 10
SALTS_PER_PARTITION = 8

# A bitmap filter has at most this many rows of two integers, regardless of key cardinality.
BITMAP_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    position: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    A lookup table within Spark's broadcast threshold is joined directly, without shuffling ``df``.
    Otherwise, ``df`` is salted by ``position``, an integer that varies within a key, such as the
    window index. Lookup rows are replicated only for the salts that occur for their key, so a small
    key needs one copy while a hot key is distributed across all tasks. The salted join reads ``df``
    twice, so it should be cheap to scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    run_index = coalesce(shiftright(position, RUN_BITS), lit(0))
    salted = df.withColumn("_salt", pmod(run_index, lit(n_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def split_by_bitmap_filter(
    df: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches.

    The keys of ``lookup`` are hashed into a fixed-size bitmap (a single-hash Bloom filter), which
    is broadcast. The false positive rate grows with the number of keys.
    """
    bit_index = pmod(xxhash64(*keys), lit(BITMAP_WORDS * 64))
    word_index = shiftright(bit_index, 6)
    mask = position_bitmask(bit_index)
    bitmap = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, may_match, "left_semi"), df.join(
        bitmap, may_match, "left_anti"
    )


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join a DataFrame that is expensive to shuffle to ``lookup`` on its unique ``key``.

    If ``lookup`` is too large to broadcast, a bitmap filter prunes ``df`` before the join.
    """
    if not _fits_broadcast(lookup):
        df, _ = split_by_bitmap_filter(df, lookup, key)
    return df.join(lookup, key, "left_semi")


def prefiltered_left_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join a DataFrame that is cheap to scan but expensive to shuffle to ``lookup``.

    ``lookup`` has one row per key. If it is too large to broadcast, a bitmap filter is applied
    first so that most unmatched rows skip the shuffle.
    """
    if _fits_broadcast(lookup):
        return df.join(lookup, list(keys), "left")
    candidates, unmatched = split_by_bitmap_filter(df, lookup, *keys)
    return candidates.join(lookup, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def match_by_filename(paths: DataFrame, lookup: DataFrame) -> DataFrame:
    """Derive ``filename`` from each ``path`` and left-join ``lookup`` on it."""
    files = paths.select("path", get_filename("path").alias("filename"))
    return lookup_join(files, lookup, "filename", xxhash64("path"), "left")


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with different columns into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
