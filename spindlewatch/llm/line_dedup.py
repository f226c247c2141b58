"""Incremental, reversible line deduplication across documents.

An index records which documents contain each line, maintains exact reference counts, and stores
duplicate lines in sharded cuckoo filters. Most lines are unique and are rejected by the filters, so
only the remaining candidates are joined to the counts. Documents can be inserted and deleted at any
time. Source text is never modified in place, so a dropped line is restored once the documents that
took precedence for it are deleted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from spindlewatch.llm.cuckoo import CuckooFilter
from spindlewatch.llm.frames import (
    ROW_KEY,
    Batches,
    checkpoint,
    checkpoint_with_total,
    map_batches,
    restore_column_names,
    set_aside,
    slice_batches,
    with_row_key,
)
from spindlewatch.llm.words import to_utf8_bytes
from spindlewatch.operators.joins import prefiltered_left_join, lookup_join
from spindlewatch.sources.tables import empty_dataframe
from spindlewatch.storage import save_all

# A line's key is a 128-bit digest: the high half selects the shard, the low half is the filter key.
LINE_KEY = ["high", "low"]
LINES_SCHEMA = "owner long, variant long, line int, high long, low long"
FILTERS_SCHEMA = "shard long, fingerprints binary"
TABLES = ("references", "counts", "filters")
SETTINGS = ("n_shards", "min_length", "shard_keys")

KEYS_PER_SHARD = 1 << 20
MAX_BROADCAST_BYTES = 1 << 26
PROBE_SALTS = 64
PROBE_SLICE_BYTES = 1 << 24


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index; ``insert`` and ``delete`` return a new instance.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_length`` code points are neither indexed nor dropped.

    ``references`` has one row per key and ``owner`` document. ``counts`` holds each key's document
    count (``n_docs``) and minimum document ID (``first_doc``). ``filters`` has one row per shard,
    covering the keys found in two or more documents. Each filter is built by a single task, so the
    shard count doubles whenever the average number of keys per shard exceeds ``shard_keys``.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_length: int
    shard_keys: int = KEYS_PER_SHARD

    def __post_init__(self):
        if self.n_shards < 1 or self.shard_keys < 1:
            raise ValueError("an index needs a shard, and a shard room for a key")

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        n_shards: int | None = None,
        min_length: int = 10,
        shard_keys: int = KEYS_PER_SHARD,
    ) -> "LineIndex":
        """Create an empty index, with one shard per shuffle partition by default."""
        return cls(
            empty_dataframe(spark, "high long, low long, owner long"),
            empty_dataframe(spark, "high long, low long, n_docs long, first_doc long"),
            empty_dataframe(spark, FILTERS_SCHEMA),
            n_shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
            min_length,
            shard_keys,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in TABLES), **settings
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that a later job can ``load`` it."""
        settings = self.counts.sparkSession.range(1).select(
            *(lit(getattr(self, name)).alias(name) for name in SETTINGS)
        )
        save_all(
            {"settings": settings} | {name: getattr(self, name) for name in TABLES},
            path,
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index, skipping rows with a null ``doc_id``.

        Rows with the same ``doc_id``, within or across calls, are treated as one document, so
        inserts are idempotent.
        """
        incoming_refs = self._lines(docs).select(*LINE_KEY, "owner").distinct()
        new_refs = checkpoint(
            incoming_refs.join(self.references, [*LINE_KEY, "owner"], "left_anti")
        )
        counts = (
            self.counts.withColumn("before", col("n_docs"))
            .unionByName(_references_to_counts(new_refs).withColumn("before", lit(0)))
            .groupBy(LINE_KEY)
            .agg(*_count_aggregates(), F.sum("before").alias("before"))
        )
        return self._updated(self.references.unionByName(new_refs), counts)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``; unknown and null IDs are ignored."""
        doc_ids = docs.select(col("doc_id").alias("owner")).distinct()
        remaining_refs = checkpoint(self.references.join(doc_ids, "owner", "left_anti"))
        affected_keys = checkpoint(
            self.references.join(doc_ids, "owner", "left_semi")
            .select(LINE_KEY)
            .distinct()
        )
        refs_to_recount = lookup_join(
            remaining_refs, affected_keys, LINE_KEY, xxhash64("owner"), "left_semi"
        )
        old_counts = self.counts.withColumn("before", col("n_docs"))
        new_counts = (
            old_counts.join(affected_keys, LINE_KEY, "left_semi")
            .select(*LINE_KEY, "before")
            .join(
                _references_to_counts(refs_to_recount)
                .groupBy(LINE_KEY)
                .agg(*_count_aggregates()),
                LINE_KEY,
                "left",
            )
            .fillna({"n_docs": 0})
        )
        return self._updated(
            remaining_refs,
            old_counts.join(affected_keys, LINE_KEY, "left_anti").unionByName(
                new_counts
            ),
        )

    def deduplicate(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Remove cross-document duplicate lines from each row's text.

        Returns the ``keep`` columns, the remaining ``text``, the original line count ``n_lines``
        and ``n_dropped``. An output column replaces any ``keep`` column of the same name.

        When a line appears in two or more indexed documents, only the one with the smallest ID
        retains it, including all of its occurrences. Null text counts as one empty line and stays
        null. Duplicate rows get identical results, and no lines are dropped from rows with a null
        ``doc_id``. Text may be of any length, and empty input produces empty output.
        """
        docs, passthrough_cols = set_aside(docs, keep)
        candidates = checkpoint(self._probe(docs, max_broadcast_bytes))
        duplicate_counts = self.counts.where(col("n_docs") > 1)
        lines_to_drop = (
            lookup_join(candidates, duplicate_counts, LINE_KEY, "variant")
            .where(col("owner") != col("first_doc"))
            .groupBy(*ROW_KEY)
            .agg(collect_set("line").alias("dropped"))
        )
        lines = split(coalesce("text", lit("")), "\n")
        dropped_indices = coalesce("dropped", array().cast("array<int>"))
        retained_indices = array_except(
            sequence(lit(0), size("lines") - 1), dropped_indices
        )
        deduped_text = array_join(
            transform(retained_indices, lambda index: get("lines", index)), "\n"
        )
        deduped_docs = (
            prefiltered_left_join(
                with_row_key(docs, *passthrough_cols),
                checkpoint(lines_to_drop),
                *ROW_KEY,
            )
            # Use a generator to prevent the optimizer from re-splitting the text for every line.
            .withColumn("lines", explode(array(lines))).select(
                *passthrough_cols,
                when(isnull("dropped"), col("text"))
                .otherwise(deduped_text)
                .alias("text"),
                size("lines").cast("long").alias("n_lines"),
                size(dropped_indices).cast("long").alias("n_dropped"),
            )
        )
        return restore_column_names(deduped_docs, keep)

    def _updated(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        """Return an updated index. ``counts`` must hold each key's previous count in ``before``."""
        was_duplicate = col("before") > 1
        is_duplicate = col("n_docs") > 1
        counts, n_duplicate_keys = checkpoint_with_total(counts, count_if(is_duplicate))
        n_shards = self.n_shards
        stored_filters = self.filters
        while n_duplicate_keys > n_shards * self.shard_keys:
            n_shards = 2 * n_shards
            stored_filters = empty_dataframe(counts.sparkSession, FILTERS_SCHEMA)
        shard = pmod("high", lit(n_shards)).alias("shard")
        keys = counts.where(was_duplicate | is_duplicate).select(
            shard, "low", was_duplicate.alias("was"), is_duplicate.alias("now")
        )
        filters = (
            keys.groupBy("shard")
            .cogroup(stored_filters.groupBy("shard"))
            .applyInArrow(_update_filter, FILTERS_SCHEMA)
        )
        return replace(
            self,
            references=references,
            counts=counts.where(col("n_docs") > 0).drop("before"),
            filters=checkpoint(filters),
            n_shards=n_shards,
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        min_length = self.min_length
        return map_batches(
            _select_keyed_texts(docs),
            lambda batches: (
                lines.columns for lines in _hash_lines(batches, min_length)
            ),
            LINES_SCHEMA,
        )

    def _probe(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return candidate duplicates: the lines that match their shard's filter.

        Filters are broadcast when small enough. Otherwise, lines are shuffled by shard and salt,
        and each filter is replicated per salt to avoid skew from very common lines.
        """
        n_shards = self.n_shards
        min_length = self.min_length
        total_filter_bytes = (
            self.filters.agg(F.sum(length("fingerprints"))).first()[0] or 0
        )
        if total_filter_bytes <= max_broadcast_bytes:
            filter_rows = self.filters.collect()
            filter_tables = {
                shard: CuckooFilter.from_bytes(data).table
                for shard, data in filter_rows
            }
            broadcast_tables = docs.sparkSession.sparkContext.broadcast(filter_tables)

            def probe_batches(batches: Batches) -> Iterator[list]:
                for lines in _hash_lines(batches, min_length):
                    yield _probe_filters(
                        lines, broadcast_tables.value, n_shards
                    ).columns

            return map_batches(_select_keyed_texts(docs), probe_batches, LINES_SCHEMA)

        salts = explode(sequence(lit(0), lit(PROBE_SALTS - 1)))
        partition_cols = {
            "shard": pmod("high", lit(n_shards)),
            "salt": pmod("variant", lit(PROBE_SALTS)),
        }
        partitioned_rows = (
            self._lines(docs)
            .withColumns(partition_cols)
            .unionByName(
                self.filters.withColumn("salt", salts), allowMissingColumns=True
            )
            .repartition("shard", "salt")
            .sortWithinPartitions("shard", isnull("fingerprints"))
        )
        return map_batches(
            partitioned_rows,
            lambda batches: _probe_sorted_shards(batches, n_shards),
            LINES_SCHEMA,
        )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return with_row_key(docs).where(isnotnull("doc_id")).select(*ROW_KEY, "text")


def _references_to_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *LINE_KEY, lit(1).alias("n_docs"), col("owner").alias("first_doc")
    )


def _count_aggregates() -> tuple:
    return F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc")


def _hash_lines(batches: Batches, min_length: int) -> Batches:
    for batch in slice_batches(batches, size=PROBE_SLICE_BYTES):
        row_indices, line_indices, digests = [], [], []
        for row_index, text in enumerate(to_utf8_bytes(batch["text"])):
            for line_index, line in enumerate(text.lower().split(b"\n")):
                normalized = line.strip()
                if (
                    len(normalized) >= 4 * min_length
                    or len(normalized.decode(errors="replace")) >= min_length
                ):
                    row_indices.append(row_index)
                    line_indices.append(line_index)
                    digests.append(blake2b(normalized, digest_size=16).digest())
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        row_keys = batch.select(ROW_KEY).take(pa.array(row_indices, pa.int32()))
        columns = [*row_keys.columns, pa.array(line_indices, pa.int32()), high, low]
        yield pa.record_batch(columns, names=[*ROW_KEY, "line", *LINE_KEY])


def _probe_filters(
    lines: pa.RecordBatch, filter_tables: dict[int, np.ndarray], n_shards: int
) -> pa.RecordBatch:
    shard_ids = lines["high"].to_numpy() % n_shards
    low = lines["low"].to_numpy()
    sort_order = np.argsort(shard_ids)
    unique_shards, offsets = np.unique(shard_ids[sort_order], return_index=True)
    match_mask = np.zeros(len(lines), np.bool_)
    for shard, row_indices in zip(
        unique_shards.tolist(), np.split(sort_order, offsets[1:])
    ):
        if shard in filter_tables:
            match_mask[row_indices] = CuckooFilter(filter_tables[shard]).contains(
                low[row_indices]
            )
    return lines.filter(match_mask)


def _probe_sorted_shards(batches: Batches, n_shards: int) -> Iterator[list]:
    """Probe rows sorted by shard. Each shard's filter row must precede its lines."""
    filter_tables: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.filter(batch["fingerprints"].is_valid()).to_pylist():
            filter_tables[row["shard"]] = CuckooFilter.from_bytes(
                row["fingerprints"]
            ).table
        lines = batch.filter(batch["fingerprints"].is_null()).select(
            [*ROW_KEY, "line", *LINE_KEY]
        )
        yield _probe_filters(lines, filter_tables, n_shards).columns
        filter_tables = dict(list(filter_tables.items())[-1:])


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter, rebuilding it if it is missing or overflows."""
    low, was_duplicate, is_duplicate = (
        keys[name].to_numpy() for name in ("low", "was", "now")
    )
    cuckoo_filter = (
        CuckooFilter.from_bytes(stored["fingerprints"][0].as_py())
        if len(stored)
        else None
    )
    if cuckoo_filter:
        cuckoo_filter.delete(low[was_duplicate & ~is_duplicate])
    if not (cuckoo_filter and cuckoo_filter.insert(low[is_duplicate & ~was_duplicate])):
        cuckoo_filter = CuckooFilter.of(low[is_duplicate])
    return pa.table(
        {"shard": [shard[0].as_py()], "fingerprints": [cuckoo_filter.table.tobytes()]}
    )
