"""Store constraint checks that return DataFrames of violations. Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from spindlewatch.functions.columns import any_of, position_bitmask
from spindlewatch.operators.joins import lookup_join, merge_totals
from spindlewatch.schemas import (
    ALLOWED_VALUES,
    CONDITIONS,
    REQUIRED_COLUMNS,
    UNIQUE_KEYS,
)

# Required columns of an incoming ledger entry, mapped to their allowed values, if restricted.
LEDGER_RULES = {
    name: ALLOWED_VALUES.get(name)
    for name in REQUIRED_COLUMNS["source_files"]
    if name not in ("file_id", "created_at")
}


def is_valid_entry() -> Column:
    """Check that a ledger entry or status report has no missing or disallowed required values."""
    return ~any_of(map(_violates_ledger_rule, LEDGER_RULES))


def find_entry_violations(entries: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``column_name``, ``rule`` and ``bad_value`` for each distinct violation."""
    violations = [
        when(
            _violates_ledger_rule(name),
            struct(
                lit(name).alias("column_name"),
                when(isnull(name), "missing").otherwise("not_allowed").alias("rule"),
                col(name).cast("string").alias("bad_value"),
            ),
        )
        for name in LEDGER_RULES
    ]
    invalid_entries = entries.where(~is_valid_entry())
    return invalid_entries.select(
        key, inline(array_compact(array(*violations)))
    ).distinct()


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur more than once, ignoring keys that contain nulls."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).count()
    return counts.where(col("count") > 1).drop("count")


def find_staged_violations(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per staged window and violated rule."""
    keys = ["batch_id", "filename", "window_index"]
    windows = staged.select("row_id", *keys, "label")
    unknown_files = (
        windows.select("filename")
        .dropna()
        .distinct()
        .join(ledger, "filename", "left_anti")
    )

    def select_violations(invalid_keys: DataFrame, rule: str) -> DataFrame:
        matches = lookup_join(
            windows, invalid_keys, invalid_keys.columns, "row_id", "left_semi"
        )
        return matches.select("row_id", lit(rule).alias("rule"), *keys)

    checks = _window_violation_conditions()
    return (
        windows.where(any_of(checks.values()))
        .select(
            "row_id", explode(_matching_condition_names(checks)).alias("rule"), *keys
        )
        .unionByName(
            select_violations(find_duplicate_keys(windows, keys), "repeated_key")
        )
        .unionByName(select_violations(unknown_files, "unknown_file"))
    )


def validate_window_batches(
    windows: DataFrame, ledger: DataFrame, batch: str | None = None
) -> DataFrame:
    """Return ``file_id``, ``n_rows`` and ``broken_rules`` per file, or per file and ``batch``.

    ``first_index`` and ``last_index`` give the window index range. The rules are the same as in
    ``find_staged_violations``. Duplicate indexes are detected with bitmaps, so the check takes one
    scan and shuffles one row per 64 windows.
    """
    keys = ["filename", batch] if batch else ["filename"]
    index = col("window_index")
    checks = {
        rule: bool_or(check) for rule, check in _window_violation_conditions().items()
    }
    checks["repeated_key"] = isnotnull("filename") & (
        count(index) > bit_count(bit_or(position_bitmask(index)))
    )
    batch_stats = (
        windows.groupBy(*keys, shiftright(index, 6))
        .agg(
            count("*").alias("n_rows"),
            F.min(index).alias("first_index"),
            F.max(index).alias("last_index"),
            *(check.alias(rule) for rule, check in checks.items()),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_index").alias("first_index"),
            F.max("last_index").alias("last_index"),
            *(bool_or(rule).alias(rule) for rule in checks),
        )
    )
    file_ids = ledger.select("filename", "file_id")
    if batch:
        batch_stats = lookup_join(batch_stats, file_ids, "filename", batch, "left")
    else:
        batch_stats = batch_stats.join(file_ids, "filename", "left")
    violated = {rule: col(rule) for rule in checks}
    violated["unknown_file"] = isnotnull("filename") & isnull("file_id")
    return batch_stats.withColumn(
        "broken_rules", _matching_condition_names(violated)
    ).drop(*checks)


def audit_integrity(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the violating rows per ``table_name`` and ``constraint_name``.

    Every row with a duplicate key is counted. As in SQL, a null violates only its column's
    ``required`` rule.
    """
    n = col("count")

    def sum_counts(name: str, group_counts: DataFrame) -> DataFrame:
        return group_counts.agg(coalesce(F.sum(n), lit(0)).alias(name))

    def audit_table(table: str, df: DataFrame, *extra_counts: DataFrame) -> DataFrame:
        required = REQUIRED_COLUMNS[table]
        checks = {f"{name}_required": isnull(name) for name in required} | {
            f"{name}_allowed": ~col(name).isin(*ALLOWED_VALUES[name])
            for name in required
            if name in ALLOWED_VALUES
        }
        duplicate_counts = (
            sum_counts(
                f"{'_'.join(key)}_unique",
                df[key].dropna().groupBy(*key).count().where(n > 1),
            )
            for key in UNIQUE_KEYS[table]
        )
        invalid_counts = df.agg(
            *(count_if(check).alias(name) for name, check in checks.items())
        )
        counts = merge_totals(
            invalid_counts, *duplicate_counts, *extra_counts
        ).withColumn("table_name", lit(table))
        return counts.unpivot("table_name", None, "constraint_name", "n_violations")

    per_file = windows.groupBy("file_id").count().dropna()
    orphans = sum_counts(
        "file_id_in_ledger", per_file.join(ledger, "file_id", "left_anti")
    )
    return audit_table("source_files", ledger).union(
        audit_table("signal_windows", windows, orphans)
    )


def _violates_ledger_rule(name: str) -> Column:
    allowed = LEDGER_RULES[name]
    return isnull(name) | ~col(name).isin(*allowed) if allowed else isnull(name)


def _window_violation_conditions() -> dict[str, Column]:
    """Return the row-level violation conditions for incoming windows, keyed by rule name."""
    return {
        "missing_filename": isnull("filename"),
        "missing_index": isnull("window_index"),
        "missing_label": isnull("label"),
        "bad_label": ~col("label").isin(*CONDITIONS),
    }


def _matching_condition_names(checks: Mapping[str, Column]) -> Column:
    return array_compact(array(*(when(check, name) for name, check in checks.items())))
