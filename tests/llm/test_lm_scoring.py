import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.lm_scoring import (
    END,
    RARE,
    Vocabulary,
    fit_language_model,
    score_texts,
)
from spindlewatch.llm.markov import SYMBOL, HiddenMarkovModel
from tests.llm.corpora import corpus, edge_case_rows, random_text
from tests.support.frames import get_executed_plan

RNG = np.random.default_rng(1)
MODEL = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3)
)
SEQUENCES = [[2], [0, 3, 1, 1, 2], [1, 0, 3], [3, 3, 0]]


def pack_sequences(sequences):
    return pa.array([np.array(sequence, SYMBOL).tobytes() for sequence in sequences])


def path_probabilities(sequence):
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transition[transition] for transition in pairwise(path))
        * math.prod(MODEL.emission[pair] for pair in zip(path, sequence))
        for path in product(range(3), repeat=len(sequence))
    }


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(path_probabilities(sequence).values())) for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(pack_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = np.zeros((3, 1 + 3 + 4))
    for sequence in SEQUENCES:
        path_probs = path_probabilities(sequence)
        for path, joint_prob in path_probs.items():
            transitions = [(a, 1 + b) for a, b in pairwise(path)]
            for event in [
                (path[0], 0),
                *transitions,
                *((s, 4 + x) for s, x in zip(path, sequence)),
            ]:
                expected[event] += joint_prob / sum(path_probs.values())
    assert MODEL.expected_counts(pack_sequences(SEQUENCES), 256) == pytest.approx(
        expected, abs=1e-5
    )
    assert MODEL.expected_counts(pack_sequences(SEQUENCES), 2)[
        :, 4:
    ].sum() == pytest.approx(12)


@pytest.mark.parametrize("n_training", [0, 44])
def test_scores_match_reference_on_edge_case_rows(spark, n_training):
    rows = [
        *(
            (i, random_text(80, i).upper() if i % 3 else random_text(80, i))
            for i in range(40)
        ),
        *edge_case_rows(),
    ]
    rows.append((7000, "never SEEN before"))
    vocabulary = Vocabulary.count(
        corpus(spark, rows[:n_training]), max_emitted=20, n_listed=90
    )
    encoded_df = vocabulary.encode(corpus(spark, rows), ["text"])
    model = fit_language_model(
        encoded_df.limit(n_training), vocabulary, n_states=3, iterations=1
    )
    scored_rows = score_texts(encoded_df, vocabulary, model, ["text"]).collect()

    counts = Counter(token for _, text in rows[:n_training] for token in tokens(text))
    top_words = sorted(counts.keys() - {b""}, key=lambda word: (-counts[word], word))[
        :20
    ]
    symbols = {b"": END} | {
        word: index for index, word in enumerate(top_words, start=2)
    }
    total = counts.total() + 0.1 * (len(counts) + 1)
    rare_total = sum(n + 0.1 for word, n in counts.items() if word not in symbols) + 0.1
    assert len(scored_rows) == len(rows) and vocabulary.n_tokens == counts.total()
    for row in scored_rows:
        doc_tokens = tokens(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / total) for t in doc_tokens)
        )
        hmm_score = model.log10_likelihoods(
            pack_sequences([[symbols.get(token, RARE) for token in doc_tokens]])
        )[0]
        rare_word_score = sum(
            math.log10((counts[t] + 0.1) / rare_total)
            for t in doc_tokens
            if t not in symbols
        )
        assert row.score == pytest.approx(hmm_score + rare_word_score)


def test_salts_join_key_skewed_only_in_scored_texts(spark, without_broadcasts):
    vocabulary = Vocabulary.count(
        corpus(spark, [(1, "ba ba ba de")]), max_emitted=1, n_listed=1
    )
    encoded_df = vocabulary.encode(
        corpus(spark, [(i, f"de new{i} de") for i in range(300)])
    )
    scored_df = score_texts(
        encoded_df, vocabulary, fit_language_model(encoded_df, vocabulary, iterations=0)
    )
    assert "_salt" in get_executed_plan(scored_df)
    rows = scored_df.collect()
    total = 5 + 0.1 * (3 + 1)
    assert sorted((row.doc_id, row.n_known) for row in rows) == [
        (i, 3) for i in range(300)
    ]
    expected = 3 * math.log10(1.1 / total) + math.log10(0.1 / total)
    assert [row.base_score for row in rows] == pytest.approx([expected] * 300)


def test_empty_input_returns_no_scores(spark):
    vocabulary = Vocabulary.count(corpus(spark, []))
    encoded_df = vocabulary.encode(corpus(spark, []))
    model = fit_language_model(encoded_df, vocabulary, iterations=1)
    assert score_texts(encoded_df, vocabulary, model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    scored = queries.language_model_scores(spark, tables).toPandas()
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15
    assert (held_out.score > held_out.base_score).mean() > 0.9
