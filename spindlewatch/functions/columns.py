"""Native Spark column expressions shared across operators."""

import math
import operator
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
)

from spindlewatch.schemas import FEATURES
from spindlewatch.settings import WindowSpec


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so filter pushdown does not re-evaluate it."""
    return explode(array(expr))


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column name."""
    return F.expr(f"if(abs(`{name}`) < double('inf'), `{name}`, null)").alias(name)


def has_all_features() -> Column:
    return ~any_of(isnull(name) for name in FEATURES)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(count: Column, total: Column, decimals: int = 1) -> Column:
    """Compute ``100 * count / total``, using decimal arithmetic for exact half-up rounding."""
    percent = (count * 100).cast("decimal(19,0)") / total.cast("decimal(19,0)")
    return F.round(percent, decimals).cast("double")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def position_bitmask(position: Column) -> Column:
    """Return the bitmask for ``position`` within its 64-bit bitmap word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def count_windows_between(first: Column, last: Column, spec: WindowSpec) -> Column:
    """Count the windows fully contained in sample positions ``first`` to ``last``, inclusive."""
    earliest_start = first + pmod(-first, lit(spec.stride))
    remaining_samples = last - earliest_start - (spec.size - 1)
    return when(
        remaining_samples >= 0, integer_divide(remaining_samples, spec.stride) + 1
    ).otherwise(0)


def time_literal(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal, constant across tasks. Defaults to the current UTC time."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
