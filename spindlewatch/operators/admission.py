"""Constraint validation and surrogate key assignment for rows about to be written."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_and, col, count, count_if
from pyspark.sql.types import ArrayType, StructType

from spindlewatch.functions.columns import finite_or_null
from spindlewatch.operators.joins import lookup_join
from spindlewatch.operators.sequences import ID_BUCKETS, generate_surrogate_key
from spindlewatch.operators.validation import validate_window_batches, is_valid_entry
from spindlewatch.operators.windows import unpack_features
from spindlewatch.schemas import FEATURES, WINDOWS_SCHEMA
from spindlewatch.storage import materialize_with_metrics


class ConstraintError(ValueError):
    """Raised when a write is rejected because it violates the store's constraints."""

    def __init__(self, entity_name: str, invalid_rows: DataFrame):
        examples = [row.asDict() for row in invalid_rows.take(5)]
        super().__init__(f"invalid {entity_name}, such as {examples}")


class AdmittedWindows(NamedTuple):
    """Validated windows ready to write, and their file ids. The id bounds are None if empty."""

    rows: DataFrame
    file_ids: DataFrame
    first_file_id: int | None
    last_window_id: int | None


def validate_entries(entries: DataFrame) -> int:
    """Raise on invalid or duplicate ledger entries; otherwise return the maximum file id."""
    file_stats = entries.groupBy("filename").agg(
        count("*").alias("n_entries"),
        bool_and(is_valid_entry()).alias("values_allowed"),
        F.max("file_id").alias("file_id"),
    )
    is_invalid = (col("n_entries") > 1) | ~col("values_allowed")
    n_invalid, max_file_id = file_stats.agg(
        count_if(is_invalid), F.max("file_id")
    ).first()
    if n_invalid:
        raise ConstraintError("ledger entries", file_stats.where(is_invalid))
    return max_file_id or 0


def admit_windows(
    windows: DataFrame, ledger: DataFrame, last_id: int, now: Column
) -> AdmittedWindows:
    """Validate windows, look up their file ids and assign window ids greater than ``last_id``.

    Input rows have ``filename``, ``label`` and the features, either for a single ``window_index``
    or packed in arrays. Each file reserves an id range, which avoids sorting the windows.
    Raises ``ConstraintError`` if any window is invalid.
    """
    is_packed = isinstance(windows.schema[FEATURES[0]].dataType, ArrayType)
    span = col("last_index").cast("long") - col("first_index")
    first_id = generate_surrogate_key(
        last_id, spread=["file_id"], order=["file_id"], count=span + 1
    )
    is_invalid = array_size("broken_rules") > 0
    files = validate_window_batches(
        unpack_features(windows) if is_packed else windows, ledger
    )
    files, (any_invalid, *id_bounds) = materialize_with_metrics(
        files.withColumn("first_id", first_id),
        F.max(is_invalid),
        F.min("file_id"),
        F.max(col("first_id") + span * ID_BUCKETS),
    )
    if any_invalid:
        raise ConstraintError("windows", files.where(is_invalid))

    id_ranges = files.select("filename", "file_id", "first_index", "first_id")
    windows = windows.drop("file_id")
    if is_packed:
        joined = unpack_features(windows.join(id_ranges, "filename"))
    else:
        joined = lookup_join(windows, id_ranges, "filename", "window_index")
    offset = col("window_index").cast("long") - col("first_index")
    output = joined.withColumns(
        {"window_id": col("first_id") + offset * ID_BUCKETS, "created_at": now}
        | {name: finite_or_null(name) for name in FEATURES}
    )
    return AdmittedWindows(
        output.to(StructType.fromDDL(WINDOWS_SCHEMA)),
        files.select("file_id"),
        *id_bounds,
    )
