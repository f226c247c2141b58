"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. Empty input produces empty output. Rows with null or empty text or a null ``doc_id``
pass through unless toxic or contaminated; duplicate rows are kept until the near-duplicate stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from spindlewatch.llm.decontamination import find_contamination
from spindlewatch.llm.line_dedup import LineIndex
from spindlewatch.llm.near_dedup import drop_near_duplicates
from spindlewatch.llm.queries import read, build_standard_mix, train_toxicity_model
from spindlewatch.llm.toxicity import TOXICITY_THRESHOLD
from spindlewatch.llm.words import WHITESPACE
from spindlewatch.session import build_session
from spindlewatch.storage import new_folder_path, save, working_scope

PACKED_COLUMNS = ("row", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents it scores as toxic."""
    model = train_toxicity_model(read(spark, sf_dir), read(spark, sf_dir, "labels"))
    return _unpack_rows(
        model.score(_pack_rows(docs), PACKED_COLUMNS).where(
            col("score") < TOXICITY_THRESHOLD
        )
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, and drop documents left blank by this."""
    deduped = (
        LineIndex.empty(spark).insert(docs).deduplicate(_pack_rows(docs), keep=["row"])
    )
    is_unchanged = col("n_dropped") == 0
    deduped = deduped.where(is_unchanged | col("text").rlike(f"[^{WHITESPACE}]"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        deduped = deduped.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_rows(deduped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    annotated = find_contamination(
        _pack_rows(docs), read(spark, sf_dir, "benchmark"), keep=PACKED_COLUMNS
    )
    return _unpack_rows(annotated.where(col("n_hit") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the standard mix, to be read in ``slot``, ``position`` order."""
    return build_standard_mix(docs).texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each stage's output under the shared directory."""
    staging_dir = new_folder_path(spark, "corpus")
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        with working_scope():
            docs = save(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack pass-through columns into a ``row`` struct to avoid collisions with operator columns."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    save(run(build_session(), options.tables), options.output)
