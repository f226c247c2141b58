"""Sample coverage and gap detection for uploaded recordings.

Rows are first aggregated into bitmaps of 64 sample indexes, which deduplicates them and reduces the
data before the first shuffle. The bitmaps are then decoded to spans and merged into contiguous runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    getbit,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from spindlewatch.functions.columns import (
    is_finite,
    position_bitmask,
    count_windows_between,
)
from spindlewatch.operators.sequences import merge_adjacent_spans
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec

WORD_BITS = 64
ALL_PRESENT_MASK = -1


def find_contiguous_runs(
    samples: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per maximal run of consecutive samples, with its count of complete windows."""
    first, last = col("first"), col("last")
    return merge_adjacent_spans(_find_bitmap_runs(samples), "filename").select(
        "filename",
        first.alias("first_sample"),
        last.alias("last_sample"),
        (last - first + 1).alias("n_samples"),
        count_windows_between(first, last, spec).alias("n_windows"),
    )


def compute_sample_coverage(
    samples: DataFrame, spec: WindowSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each recording's rows, gaps, windows, and distinct, unusable and missing samples."""
    first, last = col("first"), col("last")
    n_rows, n_unusable = (F.sum(name).alias(name) for name in ("n_rows", "n_unusable"))
    n_samples = F.sum(last - first + 1)
    return (
        merge_adjacent_spans(
            _find_bitmap_runs(samples), "filename", [n_rows, n_unusable]
        )
        .groupBy("filename")
        .agg(
            n_rows,
            n_samples.alias("n_samples"),
            n_unusable,
            (F.max(last) - n_samples + 1).alias("n_missing"),
            count_if(first > 0).alias("n_gaps"),
            F.sum(count_windows_between(first, last, spec)).alias("n_windows"),
        )
    )


def _find_bitmap_runs(samples: DataFrame) -> DataFrame:
    """Return the runs of consecutive sample indexes within each bitmap.

    A bitmap's counts are assigned to its first run only, to avoid double counting.
    """
    index = col("sample_index").cast("long")
    bit = position_bitmask(index)
    bitmaps = samples.groupBy(
        "filename", (index - index % WORD_BITS).alias("base")
    ).agg(
        bit_or(bit).alias("present"),
        count("*").alias("n_rows"),
        bit_count(bit_or(when(is_finite("amplitude"), 0).otherwise(bit))).alias(
            "n_unusable"
        ),
    )
    present = col("present")
    full_run = struct(lit(0).alias("low"), lit(WORD_BITS - 1).alias("high"))
    runs = when(present == ALL_PRESENT_MASK, array(full_run)).otherwise(
        arrays_zip(
            _get_set_bits(present, unless=shiftleft(present, 1)).alias("low"),
            _get_set_bits(present, unless=shiftrightunsigned(present, 1)).alias("high"),
        )
    )
    return bitmaps.select("*", posexplode(runs).alias("place", "run")).select(
        "filename",
        (col("base") + col("run.low")).alias("first"),
        (col("base") + col("run.high")).alias("last"),
        *(
            when(col("place") == 0, col(name)).otherwise(0).alias(name)
            for name in ("n_rows", "n_unusable")
        ),
    )


def _get_set_bits(bitmap: Column, unless: Column) -> Column:
    masked = bitmap.bitwiseAND(bitwise_not(unless))
    return F.filter(
        sequence(lit(0), lit(WORD_BITS - 1)), lambda i: getbit(masked, i) == 1
    )
