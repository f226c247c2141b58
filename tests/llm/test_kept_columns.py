"""Tests that operators support passthrough columns with any name. All text is synthetic."""

import pytest
from pyspark.sql.functions import lit

from spindlewatch.llm.decontamination import find_contamination
from spindlewatch.llm.line_dedup import LineIndex
from spindlewatch.llm.lm_scoring import Vocabulary, fit_language_model, score_texts
from spindlewatch.llm.secret_scan import scan_secrets
from spindlewatch.llm.suffix_dedup import remove_repeats
from spindlewatch.llm.surrogates import replace_personal_data
from spindlewatch.llm.toxicity import SAMPLE_SCHEMA, ToxicityModel
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, corpus, sort_rows, table

ROWS = [
    (1, "write to ann@example.org\nfirst"),
    (2, "write to ann@example.org\nsecond"),
    (3, None),
]
EXTRA_COLUMN_NAMES = [
    "N_Lines",
    "likelihood",
    "more_gain",
    "shelves",
    "item_ids",
    "back`tick",
]
# Exclude "serial" and "symbols": the encoding step outputs them before language model scoring.
COLUMN_NAMES = [
    *(name for name in CONFLICTING_COLUMN_NAMES if name not in ("serial", "symbols")),
    "a.b c",
    *EXTRA_COLUMN_NAMES,
]


def contamination(docs, keep):
    benchmark = table(
        docs.sparkSession, [("q", "write to")], "item_id string, text string"
    )
    return find_contamination(docs, benchmark, keep=keep)


def shared_lines(docs, keep):
    return LineIndex.empty(docs.sparkSession).insert(docs).deduplicate(docs, keep)


def language_model(docs, keep):
    vocabulary = Vocabulary.count(docs)
    encoded = vocabulary.encode(docs, keep)
    model = fit_language_model(
        encoded.coalesce(1), vocabulary, n_states=2, iterations=0
    )
    return score_texts(encoded, vocabulary, model, keep)


def secrets(docs, keep):
    return scan_secrets(docs, keep=keep)


def repeats(docs, keep):
    return remove_repeats(docs, 20, keep)


def personal_data(docs, keep):
    return replace_personal_data(docs, b"key", keep)


def toxicity(docs, keep):
    return ToxicityModel.fit_sample(SAMPLE_SCHEMA.empty_table()).score(docs, keep)


@pytest.mark.parametrize(
    "operator",
    [
        contamination,
        shared_lines,
        language_model,
        secrets,
        repeats,
        personal_data,
        toxicity,
    ],
)
def test_preserves_passthrough_columns_unless_shadowed_by_output(spark, operator):
    docs = corpus(spark, ROWS).withColumns(
        dict.fromkeys(EXTRA_COLUMN_NAMES, lit("ignored"))
    )
    base_df = operator(docs, ["doc_id"])
    wide_df = operator(docs, [*COLUMN_NAMES, "doc_id"])
    passthrough_cols = [
        name for name in COLUMN_NAMES if name.lower() not in base_df.columns
    ]
    assert wide_df.columns == [*passthrough_cols, *base_df.columns]
    expected = (
        (*["ignored"] * len(passthrough_cols), *row) for row in base_df.collect()
    )
    assert sort_rows(map(tuple, wide_df.collect())) == sort_rows(expected)


def test_rewritten_text_replaces_passthrough_text(spark):
    cleaned = shared_lines(corpus(spark, ROWS), ["doc_id", "text"])
    assert cleaned.where("doc_id = 2").collect() == [(2, "second", 2, 1)]
