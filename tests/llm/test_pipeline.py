"""Test the corpus pipeline. The documents, toxic terms and benchmark are all synthetic."""

import pytest

import corpus_pipeline
from spindlewatch.sources.tables import table_path
from spindlewatch.storage import materialize
from tests.llm.corpora import corpus, edge_case_rows, random_text, table

EXTRA_FIELDS = ", source string, n_chars long"
FOOTER = "all rights reserved"
QUESTION = random_text(12, 4000)
INJECTED_TEXTS = {
    300: f"{random_text(80, 300)} grokwit snarfler",
    301: f"{random_text(80, 301)}\n{FOOTER}",
    302: f"{random_text(80, 302)}\n{FOOTER}",
    303: random_text(40, 1),
    304: f"{random_text(40, 2)} ba",
    305: f"{random_text(30, 305)} {QUESTION}",
}


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    rows = [(i, text, "ab"[i % 2] if i else None, len(text or "")) for i, text in rows]
    corpus(spark, rows, EXTRA_FIELDS).write.parquet(table_path(data_dir, "documents"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (i, random_text(40, i) + " grokwit snarfler" * (i % 5 == 0)) for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    data_dir = str(tmp_path)
    docs_df = write_tables(
        spark,
        data_dir,
        [*rows, *INJECTED_TEXTS.items(), *edge_case_rows()],
        labels,
        [(1, QUESTION)],
    )

    dropped_ids, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids[name] = {
            i for (i,) in input_df[["doc_id"]].exceptAll(docs_df[["doc_id"]]).collect()
        }
    assert dropped_ids == {
        "toxicity": {*range(0, 200, 5), 300},
        "line_dedup": {303},
        "near_dedup": {304, 1004},
        "decontamination": {305},
    }
    cleaned_rows = docs_df.collect()
    assert [row.doc_id for row in cleaned_rows if FOOTER in (row.text or "")] == [301]
    assert all(
        row.n_chars == len(row.text or "") and row.score == "ignored"
        for row in cleaned_rows
    )

    pieces = corpus_pipeline.mix_to_weights(spark, docs_df, data_dir).collect()
    n_words = sum(len((row.text or "").split()) for row in cleaned_rows)
    assert sum(len(piece.text.split()) for piece in pieces) == pytest.approx(
        1.5 * n_words, abs=2
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
