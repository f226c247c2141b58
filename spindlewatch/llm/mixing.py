"""Mix sources to target weights on a low-discrepancy schedule, using only Spark built-in functions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The schedule maps the van der Corput sequence onto the sources' cumulative shares, so
any contiguous range of slots contains every source roughly in proportion. A source's n-th block is
then assigned to its n-th slot.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, cycle
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    getbit,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from spindlewatch.llm.frames import ROW_KEY, checkpoint, with_row_key
from spindlewatch.llm.words import WHITESPACE

# The plan has one row per source and is broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
PLAN_SCHEMA = (
    "source string, lane int, source_size long, target double, quota long, n_epochs int, "
    "low long, high long"
)

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mix:
    """A planned mix: ``documents`` with sizes and targets, and the ``pieces`` sampled from them.

    A piece is a span of ``n_words`` words starting at ``first_word``, for one ``epoch``. The mix is
    ordered by ``slot``, which is not contiguous, and then by ``position`` within the slot.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count, including repeats, as ``taken``."""
        sampled_counts = self.pieces.groupBy(*ROW_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.documents.join(sampled_counts, list(ROW_KEY), "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``, sliced from the ``docs`` used to build the mix."""
        fields = ("slot", "position", "epoch", "first_word", "n_words")
        doc_pieces = self.pieces.groupBy(*ROW_KEY).agg(
            collect_list(struct(*fields)).alias("cuts")
        )
        words = regexp_extract_all("text", lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0)

        def with_text(piece: Column) -> Column:
            span = F.slice(
                "words", piece.first_word.cast("int") + 1, piece.n_words.cast("int")
            )
            return piece.withField("text", array_join(span, ""))

        row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("doc_id"))
        return (
            _with_source_row_key(docs)
            .withColumn("copy", row_number)
            .where(col("copy") == 1)
            .join(doc_pieces, list(ROW_KEY))
            # Using explode prevents the optimizer from re-tokenizing the text for every piece.
            .select("doc_id", "source", "cuts", explode(array(words)).alias("words"))
            .select("doc_id", "source", inline(transform("cuts", with_text)))
        )


def repeating_weights(*pattern: float) -> Callable[[list[Source]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the corpus word count, allocated across ``source`` values.

    ``weights`` is a mapping, or a function that takes the sources in code point order, nulls last.
    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed by weight.
    Each source contributes its target rounded to a whole word; only its last block may be partial.

    Null sources and null ``doc_id`` values are treated as regular values. Documents without words
    and sources without weight contribute nothing. Rows are deduplicated on id, source and text.
    Text length is unlimited, an empty input produces an empty mix, and other columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(f"[^{WHITESPACE}]+")), lit(0)).cast("long")
    doc_sizes = _with_source_row_key(docs).select(
        *ROW_KEY, "doc_id", "source", size.alias("size")
    )
    doc_sizes = checkpoint(doc_sizes.distinct())

    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_by_weight(
        sizes, weights, Fraction(volume) * sum(sizes.values()), max_epochs
    )
    plan, n_blocks = _build_plan(docs.sparkSession, sizes, targets, block_words)

    broadcast_plan = broadcast(plan.withColumnRenamed("source", "planned"))
    documents = doc_sizes.join(broadcast_plan, col("source").eqNullSafe(col("planned")))
    blocks = _split_into_blocks(
        documents, block_words, sum(sizes.values()).bit_length() // 3 + 1, seed
    )
    return Mix(
        documents, blocks.join(_schedule_blocks(plan, n_blocks), ["lane", "block"])
    )


def allocate_by_weight(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, processing sources in the order they hit the epoch cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _with_source_row_key(docs: DataFrame) -> DataFrame:
    return with_row_key(docs, identity=("text", "source"))


def _build_plan(
    spark: SparkSession,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_words: int,
) -> tuple[DataFrame, int]:
    """Return one row per source with its point range ``[low, high)``, and the total block count."""
    quotas = [round(targets[source]) for source in sizes]
    boundaries = list(
        accumulate((-(-quota // block_words) for quota in quotas), initial=0)
    )
    rows = [
        {
            "source": source,
            "lane": source_index,
            "source_size": size,
            "target": float(targets[source]),
            "quota": quotas[source_index],
            "n_epochs": math.ceil(targets[source] / max(size, 1)),
            "low": boundaries[source_index],
            "high": boundaries[source_index + 1],
        }
        for source_index, (source, size) in enumerate(sizes.items())
    ]
    plan_array = from_json(lit(json.dumps(rows)), f"array<struct<{PLAN_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(plan_array)), boundaries[-1]


def _schedule_blocks(plan: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` a source index (``lane``) and a rank within that source (``block``).

    Bit reversal maps the first 2**k slots one-to-one onto 2**k points, so every source gets exactly
    the number of slots it needs. Points beyond the last source's range are unused.
    """
    bits = max(n_blocks - 1, 1).bit_length()
    point = reduce(
        add,
        (
            getbit("id", lit(k)).cast("long") * (1 << (bits - 1 - k))
            for k in range(bits)
        ),
    )
    slots = plan.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), point.alias("x")
    )

    # Group the points into about MAX_SOURCES bins to turn the range join into an equi-join.
    bin_bits = max(bits - MAX_SOURCES.bit_length(), 0)
    low = col("low")
    high = col("high")
    x = col("x")
    bins = sequence(shiftright(low, bin_bits), shiftright(high - 1, bin_bits))
    ranges = plan.where(high > low).select(
        "lane", low, high, explode(bins).alias("cell")
    )
    in_range = (shiftright(x, bin_bits) == col("cell")) & (x >= low) & (x < high)
    assigned = slots.join(broadcast(ranges), in_range).select(
        "slot",
        "lane",
        shiftright("slot", bits // 2).alias("bucket"),
        lit(1).alias("size"),
    )
    return _with_start_offsets(assigned, "slot").select(
        "slot", "lane", col("start").alias("block")
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, bucket_bits: int, seed: int
) -> DataFrame:
    """Shuffle documents and split them by ``lane`` and ``block``, up to each source's quota."""
    epochs = sequence(lit(0), col("n_epochs") - 1)
    sort_key = xxhash64(lit(seed), "epoch", *ROW_KEY)
    bucket = col("epoch").cast("long") * (1 << bucket_bits) + shiftright(
        sort_key, 64 - bucket_bits
    )
    epoch_docs = (
        documents.where((col("size") > 0) & (col("quota") > 0))
        .select(*ROW_KEY, "lane", "size", "quota", explode(epochs).alias("epoch"))
        .withColumns({"draw": sort_key, "bucket": bucket})
    )
    start, end = col("start"), col("end")
    spanned_blocks = expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        _with_start_offsets(epoch_docs, "draw", *ROW_KEY)
        .withColumn("end", least(start + col("size"), "quota"))
        .where(start < end)
        .withColumn("block", explode(spanned_blocks))
        .select(
            *ROW_KEY,
            "lane",
            "block",
            "epoch",
            (piece_start - block_start).alias("position"),
            (piece_start - start).alias("first_word"),
            (least(end, block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def _with_start_offsets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per ``lane``.

    Rows are ordered by ``bucket`` and ``order_cols``. Buckets are summed independently, so only
    their totals go through a single task per lane.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    source_window = Window.partitionBy("lane").orderBy("bucket").rowsBetween(*frame)
    bucket_window = (
        Window.partitionBy("lane", "bucket").orderBy(*order_cols).rowsBetween(*frame)
    )
    bucket_offsets = (
        df.groupBy("lane", "bucket")
        .agg(F.sum("size").alias("size"))
        .select(
            "lane",
            "bucket",
            (F.sum("size").over(source_window) - col("size")).alias("base"),
        )
    )
    return (
        df.withColumn("start", F.sum("size").over(bucket_window) - col("size"))
        .join(bucket_offsets, ["lane", "bucket"])
        .withColumn("start", col("base") + col("start"))
    )
