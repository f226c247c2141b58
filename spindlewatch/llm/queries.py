"""Predefined corpus queries over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256
digests.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from spindlewatch.llm.decontamination import find_contamination
from spindlewatch.llm.line_dedup import LineIndex
from spindlewatch.llm.lm_scoring import Vocabulary, fit_language_model, score_texts
from spindlewatch.llm.mixing import Mix, mix_sources, repeating_weights
from spindlewatch.llm.near_dedup import CirculantMinHash, find_near_duplicate_groups
from spindlewatch.llm.secret_scan import (
    CREDENTIAL_KIND,
    SECRET_PATTERNS,
    build_attack_dictionary,
    scan_secrets,
)
from spindlewatch.llm.suffix_dedup import remove_repeats
from spindlewatch.llm.surrogates import replace_personal_data
from spindlewatch.llm.top_k import quantize, top_k_search
from spindlewatch.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from spindlewatch.sources.tables import table_path

log = logging.getLogger(__name__)

SURROGATE_KEY_SETTING = "spark.spindlewatch.surrogates.secret"


def read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` document folds as held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0).alias("held_out")
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix 150% of the corpus word count, with repeating weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, repeating_weights(3, 1, 2), volume=1.5, max_epochs=2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of 20% of the documents."""
    return ToxicityModel.fit(docs, labels.where(~held_out(5)))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return build_standard_mix(read(spark, sf_dir)).usage()


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    keep_cols = ("doc_id", "held_out")
    docs = read(spark, sf_dir).select("doc_id", "text", held_out(10))
    vocabulary = Vocabulary.count(docs.where("not held_out"))
    encoded = vocabulary.encode(docs, keep_cols)
    model = fit_language_model(encoded.where("not held_out"), vocabulary)
    train_tokens = lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(encoded, vocabulary, model, keep_cols)
    return scored.select(
        *keep_cols, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's ``SECRET_PATTERNS`` matches and list all secret ``spans``.

    A pattern's span covers the full match, so an assignment's span starts at the key name.
    """
    docs = read(spark, sf_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind_rank = array_position(
            lit([*SECRET_PATTERNS, CREDENTIAL_KIND]), finding.kind
        )
        start = finding.match_start.alias("start")
        end = finding.end.alias("end")
        return struct(start, kind_rank, end, finding.kind.alias("kind"))

    def format_spans(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        spans = transform(
            sorted_spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(spans, ",")

    return scan_secrets(docs, build_attack_dictionary(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        _sha256(format_spans(filter_by_kind(*SECRET_PATTERNS)), "base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_max("findings.log10_guesses").alias("max_log10_guesses"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether its label was held out."""
    docs = read(spark, sf_dir)
    scored = train_toxicity_model(docs, read(spark, sf_dir, "labels")).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5), "score", predicted)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding."""
    embeddings = read(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates using 3-word shingles and a Jaccard similarity threshold of 0.85."""
    minhash = CirculantMinHash(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read(spark, sf_dir), minhash)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    return remove_repeats(read(spark, sf_dir), min_length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256(col("kept"), "kept_sha256"),
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates",
            SURROGATE_KEY_SETTING,
        )
    pseudonymized = replace_personal_data(read(spark, sf_dir), key.encode())
    return pseudonymized.withColumn("n_surrogates", size("surrogates").cast("long"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing shared lines from all but their first document."""
    docs = read(spark, sf_dir)
    deduped = LineIndex.empty(spark).insert(docs).deduplicate(docs)
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(coalesce("text", lit("")), "kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    contamination = find_contamination(
        read(spark, sf_dir), read(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _sha256(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(name)
