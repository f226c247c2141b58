"""Deterministic samples and splits of exact size.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected. The cutoff
hash is found by refining small histograms of hash prefixes. Sampling is then a plain filter: no
row is sorted or shuffled, and partitioning and task retries cannot change the result.
The input is scanned a few times, so it should be materialized if it is expensive to compute.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, lit, md5, when

from spindlewatch.functions.columns import any_of
from spindlewatch.operators.joins import lookup_join
from spindlewatch.schemas import FAULT, TEST, TRAIN
from spindlewatch.storage import materialize

SEED = 42
SAMPLE_FRACTION = 0.3
TEST_FRACTION = 0.2

SAMPLING_HASH_DIGITS = 32
DIGITS_PER_PASS = 3
MAX_STRATA = 64

StratumCounts = Mapping[Hashable, int]


def sampling_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed hex hash. Different salts give independent samples."""
    return md5(concat_ws(":", lit(f"{salt}:{seed}"), *keys))


def exact_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding the row count half to even."""
    exact_fraction = _to_exact_fraction(fraction)
    if exact_fraction == 1:
        return df

    def compute_quotas(sizes: StratumCounts) -> StratumCounts:
        return {
            stratum: round(exact_fraction * size) for stratum, size in sizes.items()
        }

    return df.where(
        _is_sampled(df, sampling_hash(keys, seed, "sample"), lit(""), compute_quotas)
    )


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    stratify: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``ceil(test_fraction * n)`` rows and ``train`` for the rest.

    With ``stratify``, test rows are allocated proportionally across that column's values.
    """
    exact_fraction = _to_exact_fraction(test_fraction)

    def compute_quotas(sizes: StratumCounts) -> StratumCounts:
        return allocate_quotas(math.ceil(exact_fraction * sum(sizes.values())), sizes)

    stratum = col(stratify) if stratify else lit("")
    is_test = _is_sampled(
        df, sampling_hash(keys, seed, "split"), stratum, compute_quotas
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def split_by_file(
    windows: DataFrame,
    stratified: bool = True,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``split`` per file, so overlapping windows cannot leak between train and test.

    Files are sampled regardless of their size. If ``stratified``, the proportions of files with
    and without a fault window are preserved.
    """
    has_fault = bool_or(col("label") == FAULT) if stratified else lit(False)
    files = materialize(windows.groupBy("file_id").agg(has_fault.alias("faulty")))
    file_splits = train_test_split(files, ["file_id"], "faulty", test_fraction, seed)
    return lookup_join(
        windows, file_splits.select("file_id", "split"), "file_id", "window_index"
    )


def allocate_quotas(n_samples: int, sizes: StratumCounts) -> StratumCounts:
    """Allocate ``n_samples`` proportionally across strata using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {stratum: n_samples * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda s: (-(n_samples * sizes[s] % total), str(s))
    )
    for stratum in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _to_exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, got {fraction}")
    return Fraction(str(fraction))


def _is_sampled(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    quota_fn: Callable[[StratumCounts], StratumCounts],
) -> Column:
    """Build a predicate that selects the lowest hashes in each stratum, up to its quota."""
    prefix_len = DIGITS_PER_PASS
    histograms = _count_hash_prefixes(df, row_hash, stratum, prefix_len)
    remaining = dict(
        quota_fn({value: sum(counts.values()) for value, counts in histograms.items()})
    )
    cutoffs = {}
    while histograms:
        unresolved = []
        for value, counts in histograms.items():
            cutoffs[value], remaining[value] = _find_cutoff_prefix(
                counts, remaining[value]
            )
            if remaining[value]:
                unresolved.append(
                    stratum.eqNullSafe(value) & row_hash.startswith(cutoffs[value])
                )
        if not unresolved:
            break
        if prefix_len >= SAMPLING_HASH_DIGITS:
            raise ValueError(
                "cannot draw an exact number of rows: their keys are not unique"
            )
        prefix_len += DIGITS_PER_PASS
        histograms = _count_hash_prefixes(
            df.where(any_of(unresolved)), row_hash, stratum, prefix_len
        )
    return any_of(
        stratum.eqNullSafe(value) & (row_hash < cutoff)
        for value, cutoff in cutoffs.items()
    )


def _find_cutoff_prefix(counts: Mapping[str, int], remaining: int) -> tuple[str, int]:
    """Return the lowest prefix that is not fully sampled and the number of rows needed from it."""
    for prefix in sorted(counts):
        if counts[prefix] > remaining:
            return prefix, remaining
        remaining -= counts[prefix]
    hex_upper_bound = "g"
    return hex_upper_bound, 0


def _count_hash_prefixes(
    df: DataFrame, row_hash: Column, stratum: Column, prefix_len: int
) -> dict[Hashable, dict[str, int]]:
    max_buckets = MAX_STRATA * 16**DIGITS_PER_PASS
    buckets = df.groupBy(
        stratum.alias("stratum"), row_hash.substr(1, prefix_len).alias("prefix")
    )
    histograms = defaultdict(dict)
    for value, prefix, count in buckets.count().take(max_buckets + 1):
        histograms[value][prefix] = count
    if len(histograms) > MAX_STRATA:
        raise ValueError(f"cannot stratify by more than {MAX_STRATA} values")
    return histograms
