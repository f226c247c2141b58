"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, lit, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.storage import materialize, materialize_with_metrics

ROW_KEY = ("owner", "variant")
SLICE_BYTES = 1 << 21
BATCH_BYTES = 1 << 23
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def with_row_key(
    docs: DataFrame, *columns: str, identity: Sequence[str] = ("text",)
) -> DataFrame:
    """Select ``doc_id``, the given columns and ``ROW_KEY``, the key for joining results back.

    The key is never null and distinguishes rows with the same ``doc_id`` but different
    ``identity`` values. It depends only on the row, so it is stable across task retries.
    """
    key_cols = ("doc_id", *identity)
    return docs.select(
        *dict.fromkeys((*key_cols, *columns)),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("owner"),
        xxhash64(*key_cols, *map(isnull, key_cols)).alias("variant"),
    )


def set_aside(
    docs: DataFrame, keep: Sequence[str], inputs: Sequence[str] = ("doc_id", "text")
) -> tuple[DataFrame, list[str]]:
    """Select ``inputs`` and alias the other ``keep`` columns to avoid name collisions.

    Returns the DataFrame and the names of the ``keep`` columns within it.
    """
    passthrough_cols = [
        name if name in inputs else f"_kept_{index}" for index, name in enumerate(keep)
    ]
    aliased_cols = (
        _quoted_col(name).alias(alias)
        for name, alias in zip(keep, passthrough_cols)
        if name not in inputs
    )
    return docs.select(*inputs, *aliased_cols), passthrough_cols


def restore_column_names(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rename the leading columns to ``keep``, dropping any that collide with an output column."""
    output_cols = df.columns[len(keep) :]
    reserved = {name.lower() for name in output_cols}
    aliases = [f"_kept_{index}" for index in range(len(keep))]
    restored_cols = (
        col(alias).alias(name)
        for alias, name in zip(aliases, keep)
        if name.lower() not in reserved
    )
    return df.toDF(*aliases, *output_cols).select(*restored_cols, *output_cols)


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), body)[0]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared working table and clean up its upstream shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def checkpoint_with_total(df: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and compute ``total`` via ``materialize_with_metrics``; null becomes 0."""
    with _enable_shuffle_cleanup(df.sparkSession):
        materialized_df, (value,) = materialize_with_metrics(df, total)
    return materialized_df, value or 0


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows so that no key spans batches. Input must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order.

    At Spark's default batch size, text uses hundreds of megabytes of off-heap memory per task, so
    this lowers the session's limit unless it has been set explicitly.
    """
    if BATCH_BYTES_CONF not in df.sparkSession.conf.getAll:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    fields: str,
    keep: Sequence[str],
    inputs: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``fields`` that ``func`` computes from ``inputs``.

    For each slice of rows, ``func`` takes one Arrow array per input and returns a column per field.
    """
    input_df, passthrough_cols = set_aside(docs, keep, inputs)
    schema = StructType(
        [
            *(input_df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(fields),
        ]
    )

    def annotate_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, inputs[0], slice_bytes):
            yield [
                *(batch[name] for name in passthrough_cols),
                *func(*(batch[name] for name in inputs)),
            ]

    return restore_column_names(map_batches(input_df, annotate_partition, schema), keep)


def build_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array of structs; list ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)
