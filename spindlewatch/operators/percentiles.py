"""Exact and approximate percentiles for groups of any size.

Spark's exact ``percentile`` buffers every distinct value of a group. To limit memory use, quantile
sketches first find a bracket that is guaranteed to contain the target ranks. Clamping all values to
that bracket preserves those ranks and bounds the number of distinct values buffered.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from spindlewatch.operators.joins import lookup_join
from spindlewatch.storage import materialize

# Maximum number of distinct values that an exact percentile may buffer.
BUFFER_VALUES = 100_000

# Each pass splits the bracket into CELLS equal-frequency bins, with boundaries accurate to about a
# quarter of a bin, and keeps at most four: less than 1 / BRACKET_SHRINK_FACTOR of the values.
CELLS = 512
SKETCH_ACCURACY = 2_000
BRACKET_SHRINK_FACTOR = 100

# The relative rank error of an estimate is at most 1 / APPROX_PERCENTILE_ACCURACY.
APPROX_PERCENTILE_ACCURACY = 10_000

Bracket = tuple[Column, Column]


def estimated_percentiles(
    rows: DataFrame, value: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate ``exact_percentiles`` in a single pass, using one mergeable sketch."""
    estimates = percentile_approx(
        value, list(fractions.values()), APPROX_PERCENTILE_ACCURACY
    )
    return rows.groupBy(*by).agg(
        count(value).alias("n_values"),
        *(estimates[i].alias(name) for i, name in enumerate(fractions)),
    )


def exact_percentiles(
    rows: DataFrame,
    value: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    position: str | None = None,
    buffer_values: int = BUFFER_VALUES,
) -> DataFrame:
    """Compute each group's ``n_values`` and a linearly interpolated percentile per named fraction.

    Null values are ignored; the ``by`` columns must not be null. ``position`` is an integer column
    that varies within a group, used to salt skewed groups when the brackets exceed the broadcast
    threshold. After the groups are counted, one sketch pass runs for every factor of 100 by which
    the largest group exceeds ``buffer_values``, so ``rows`` should be cheap to scan.
    """
    salt_source = col(position) if position else xxhash64(value)
    values = rows.select(*by, col(value).alias("value"), salt_source.alias("position"))

    def join_stats(group_stats: DataFrame, how: str) -> DataFrame:
        """Join the values to ``group_stats``, which is evaluated eagerly so its size is known."""
        if by:
            return lookup_join(values, materialize(group_stats), by, "position", how)
        global_stats = group_stats.first().asDict()
        return values.withColumns(
            {name: lit(stat) for name, stat in global_stats.items()}
        )

    group_sizes = values.groupBy(*by).agg(count("value").alias("n"))
    max_bracket_size = group_sizes.agg(F.max("n")).first()[0] or 0
    large_groups = group_sizes.where(col("n") > buffer_values)
    brackets: dict[str, Bracket] = {}
    while max_bracket_size > buffer_values:
        large_groups = _narrow_brackets(
            join_stats(large_groups, "inner"), by, fractions, brackets
        )
        brackets = {
            name: (col(f"{name}_low"), col(f"{name}_high")) for name in fractions
        }
        max_bracket_size /= BRACKET_SHRINK_FACTOR

    if brackets:
        values = join_stats(large_groups, "left")
        results = [
            percentile(_clamp_to_bracket(brackets[name]), q)
            for name, q in fractions.items()
        ]
    else:
        percentiles = percentile("value", list(fractions.values()))
        results = [percentiles[i] for i in range(len(fractions))]
    return values.groupBy(*by).agg(
        count("value").alias("n_values"),
        *(result.alias(name) for name, result in zip(fractions, results)),
    )


def compute_percentile(
    rows: DataFrame, value: str, fraction: float, exact: bool = True
) -> float | None:
    """Return a column's percentile as a scalar, so filters that use it can be pushed down."""
    percentile_func = exact_percentiles if exact else estimated_percentiles
    return percentile_func(rows, value, {"result": fraction}).first()["result"]


def _clamp_to_bracket(bracket: Bracket) -> Column:
    """Clamp ``value`` to the bracket. Small groups have null bounds and are left unchanged."""
    value, (low, high) = col("value"), bracket
    return when(value < low, low).when(value > high, high).otherwise(value)


def _narrow_brackets(
    values: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, float],
    brackets: Mapping[str, Bracket],
) -> DataFrame:
    """Run one sketch pass, returning each group's size ``n`` and a tighter bracket per fraction."""
    value = col("value")
    quantile_grid = expr(
        f"array({', '.join(f'{i / CELLS}D' for i in range(CELLS + 1))})"
    )
    bounds = []
    for name, fraction in fractions.items():
        low, high = brackets.get(name, (lit(-math.inf), lit(math.inf)))
        value_in_bracket = when((value > low) & (value < high), value)
        bin_edges = percentile_approx(value_in_bracket, quantile_grid, SKETCH_ACCURACY)
        rank = (F.max("n") - 1) * fraction - count_if(value <= low)
        bins_per_rank = try_divide(lit(CELLS), count(value_in_bracket))
        low_index = floor((rank - 1) * bins_per_rank) - 1
        high_index = ceil((rank + 2) * bins_per_rank) + 1
        new_low = when(low_index >= 0, bin_edges[least(low_index, lit(CELLS))])
        new_high = when(high_index <= CELLS, bin_edges[greatest(high_index, lit(0))])
        bounds.append(new_low.otherwise(F.max(low)).alias(f"{name}_low"))
        bounds.append(new_high.otherwise(F.max(high)).alias(f"{name}_high"))
    return values.groupBy(*by).agg(F.max("n").alias("n"), *bounds)
