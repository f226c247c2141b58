"""Arrow-based flat map for NumPy functions that process one file or signal at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush output batches at about this size, regardless of how much output one input row produces.
FLUSH_BYTES = 16 << 20
SCALAR_BYTES = 32


def expand_rows(
    rows: DataFrame,
    inputs: str | Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Flat-map ``func`` over the ``inputs`` columns, replacing them with the tuples it yields.

    ``result_ddl`` is the schema of those tuples; all other columns are copied to each output row.
    Numeric arrays are passed as NumPy arrays, with NaN for nulls, and may be returned as such.
    """
    inputs = [inputs] if isinstance(inputs, str) else inputs
    passthrough_cols = [name for name in rows.columns if name not in inputs]
    result_schema = StructType.fromDDL(result_ddl)
    types = to_arrow_schema(result_schema).types
    output_cols = passthrough_cols + result_schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indexes: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        take_indexes = pa.array(row_indexes)
        passthrough = [batch[name].take(take_indexes) for name in passthrough_cols]
        generated = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), types, strict=True)
        ]
        return pa.record_batch(passthrough + generated, names=output_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indexes, results, buffered_bytes = [], [], 0
            for row_index, values in enumerate(
                zip(*(_iter_values(batch[name]) for name in inputs))
            ):
                for result in func(*values):
                    row_indexes.append(row_index)
                    results.append(result)
                    buffered_bytes += sum(map(_estimate_bytes, result))
                    if buffered_bytes >= FLUSH_BYTES:
                        yield build_batch(batch, row_indexes, results)
                        row_indexes, results, buffered_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indexes, results)

    return rows.mapInArrow(
        process_partition,
        StructType(
            [rows.schema[name] for name in passthrough_cols] + result_schema.fields
        ),
    )


def _iter_values(column: pa.Array) -> Iterable[Any]:
    if pa.types.is_list(column.type):
        flat_values = column.flatten().to_numpy(zero_copy_only=False)
        end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        return np.split(flat_values, end_offsets)[:-1]
    return (value.as_py() for value in column)


def _estimate_bytes(value: Any) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes + SCALAR_BYTES
    return len(value) + SCALAR_BYTES if isinstance(value, bytes) else SCALAR_BYTES
