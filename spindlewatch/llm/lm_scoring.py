"""Score texts with a hidden Markov language model and a smoothed unigram baseline.

Texts are tokenized on whitespace, with A-Z lowercased and an end token appended. Each state emits
a frequent word, the end token or a rare-word symbol, whose probability is split among the rare
words by relative frequency. Both models therefore share the same event space: every training token
plus one out-of-vocabulary (OOV) token.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from spindlewatch.llm.frames import (
    annotate,
    checkpoint,
    build_list_array,
    restore_column_names,
    set_aside,
)
from spindlewatch.llm.markov import SYMBOL, HiddenMarkovModel
from spindlewatch.llm.words import Words, get_top_words, count_words
from spindlewatch.operators.joins import lookup_join

END, RARE, FIRST_WORD = 0, 1, 2
SMOOTHING = 0.1
ENCODED_SCHEMA = (
    "symbols binary, n_tokens long, n_known long, n_rare long, gain double, rare_gain double, "
    "unlisted array<struct<word: binary, times: int>>"
)
ENCODING_SLICE_BYTES = 1 << 22
SCORING_SLICE_BYTES = 1 << 25
# Each run of 2**SALT_RUN_BITS consecutive texts shares a salt, so it looks up each word only once.
SALT_RUN_BITS = 16


@dataclass(frozen=True)
class Vocabulary:
    """Exact ``counts`` of all training words; the most frequent (``listed``) are broadcast.

    The first ``n_emitted`` listed words each get their own symbol. ``n_tokens`` and ``n_types``
    are the total and distinct training token counts, including end tokens.
    """

    counts: DataFrame
    listed: pa.Table
    n_emitted: int
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        max_emitted: int = 30_000,
        min_count: int = 5,
        n_listed: int = 1 << 18,
    ) -> "Vocabulary":
        """Count words in ``docs``, including duplicate rows. ``n_listed`` only affects speed."""
        if not 0 <= max_emitted <= min(n_listed, np.iinfo(SYMBOL).max - FIRST_WORD):
            raise ValueError("the emitted words must be listed, and fit in 16 bits")
        counts_df = checkpoint(count_words(docs))
        n_words, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
        top_words = get_top_words(counts_df, n_listed)
        n_texts = docs.count()
        n_emitted = min(
            int(np.count_nonzero(top_words["n"].to_numpy() >= min_count)), max_emitted
        )
        n_tokens = (n_words or 0) + n_texts
        n_types = n_distinct + (n_texts > 0)
        return cls(counts_df, top_words, n_emitted, n_texts, n_tokens, n_types)

    def symbol_masses(self) -> np.ndarray:
        """Return the smoothed count of each symbol. The OOV token counts towards ``RARE``."""
        emitted_counts = self.listed["n"].to_numpy()[: self.n_emitted]
        rare_tokens = self.n_tokens - self.n_texts - emitted_counts.sum()
        rare_types = self.n_types - (self.n_texts > 0) - self.n_emitted
        return (
            np.append(
                [self.n_texts, rare_tokens + SMOOTHING * rare_types], emitted_counts
            )
            + SMOOTHING
        )

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Encode and checkpoint texts as symbols for ``fit_language_model`` and ``score_texts``.

        Each row also holds aggregates over its listed words, and the unlisted words that still
        need a lookup. The ``ENCODED_SCHEMA`` fields and the ``serial`` row id replace ``keep``
        columns of the same name.
        """
        ranks = {
            word: rank for rank, word in enumerate(self.listed["word"].to_pylist())
        }
        gains = np.append(_log10_gain(self.listed["n"].to_numpy()), 0)
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast((ranks, gains))
        n_emitted, n_texts = self.n_emitted, self.n_texts
        encoded_df = annotate(
            docs,
            lambda texts: _encode(texts, *broadcast_vocab.value, n_emitted, n_texts),
            ENCODED_SCHEMA,
            keep,
            slice_bytes=ENCODING_SLICE_BYTES,
        )
        return checkpoint(
            encoded_df.withColumn("serial", monotonically_increasing_id())
        )


def fit_language_model(
    encoded_df: DataFrame, vocabulary: Vocabulary, **options
) -> HiddenMarkovModel:
    """Train on all rows of ``encoded_df``, passing ``options`` to ``HiddenMarkovModel.fit``."""
    symbol_counts = vocabulary.symbol_masses()
    return HiddenMarkovModel.fit(
        encoded_df, symbol_counts / symbol_counts.sum(), **options
    )


def score_texts(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    model: HiddenMarkovModel,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each text's log10 probability under the unigram and hidden Markov models.

    Returns the ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` (unigram) and ``score``
    (HMM). Output columns replace ``keep`` columns of the same name.

    Every row is scored, including duplicates and rows with a null ``doc_id``. A null or empty text
    consists of just the end token. Texts can be any length, and empty input produces empty output.
    """
    encoded_df, passthrough_cols = set_aside(
        encoded_df, keep, [*StructType.fromDDL(ENCODED_SCHEMA).names, "serial"]
    )
    scoring_cols = ("serial", "n_tokens", "n_known", "n_rare", "gain", "rare_gain")
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(vars(model))
    likelihoods_df = annotate(
        encoded_df,
        lambda symbols: [
            HiddenMarkovModel(**broadcast_params.value).log10_likelihoods(symbols)
        ],
        "likelihood double",
        [*dict.fromkeys((*passthrough_cols, *scoring_cols))],
        inputs=("symbols",),
        slice_bytes=SCORING_SLICE_BYTES,
    )
    # Salt the join to avoid skew: a word too rare in training to be listed may still appear in
    # most of the scored texts.
    unlisted_df = encoded_df.select("serial", inline("unlisted"))
    salt = xxhash64(shiftright("serial", SALT_RUN_BITS))
    unlisted_stats_df = (
        lookup_join(unlisted_df, vocabulary.counts, "word", salt)
        .groupBy("serial")
        .agg(
            F.sum("times").alias("more_known"),
            F.sum(col("times") * log10(1 + col("n") / SMOOTHING)).alias("more_gain"),
        )
    )
    oov_log_prob = -math.log10(vocabulary.n_tokens / SMOOTHING + vocabulary.n_types + 1)
    oov_log_prob_given_rare = -math.log10(vocabulary.symbol_masses()[RARE] / SMOOTHING)
    unlisted_gain = coalesce("more_gain", lit(0.0))
    rare_words_log_prob = (
        col("n_rare") * oov_log_prob_given_rare + col("rare_gain") + unlisted_gain
    )
    scored_df = likelihoods_df.join(unlisted_stats_df, "serial", "left").select(
        *passthrough_cols,
        "n_tokens",
        (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
        (col("n_tokens") * oov_log_prob + col("gain") + unlisted_gain).alias(
            "base_score"
        ),
        (col("likelihood") + rare_words_log_prob).alias("score"),
    )
    return restore_column_names(scored_df, keep)


def _log10_gain(count: np.ndarray | int) -> np.ndarray:
    """Return the log10 probability ratio of a token with this count to an OOV token."""
    return np.log10(1 + count / SMOOTHING)


def _encode(
    texts: pa.Array,
    ranks: dict[bytes, int],
    gains: np.ndarray,
    n_emitted: int,
    n_texts: int,
) -> tuple:
    words = Words.find(texts)
    word_ids, distinct_words = words.numbered()
    token_ranks = np.array(
        [ranks.get(word, len(ranks)) for word in distinct_words.to_pylist()], int
    )[word_ids]
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    is_rare = token_ranks >= n_emitted
    is_unlisted = token_ranks == len(ranks)
    token_gains = gains[token_ranks]

    symbols = np.where(is_rare, RARE, token_ranks + FIRST_WORD).astype(SYMBOL)
    end_token = np.array(END, SYMBOL).tobytes()
    row_word_keys, term_counts = np.unique(
        row_indices[is_unlisted] << 32 | word_ids[is_unlisted], return_counts=True
    )
    return (
        [
            sequence.tobytes() + end_token
            for sequence in np.split(symbols, words.offsets[1:-1])
        ],
        words.counts + 1,
        np.bincount(row_indices[~is_unlisted], minlength=len(texts)) + (n_texts > 0),
        np.bincount(row_indices[is_rare], minlength=len(texts)),
        np.bincount(row_indices, token_gains, len(texts)) + _log10_gain(n_texts),
        np.bincount(row_indices, token_gains * is_rare, len(texts)),
        build_list_array(
            np.searchsorted(row_word_keys >> 32, np.arange(len(texts) + 1)),
            word=distinct_words.take(row_word_keys & 0xFFFFFFFF),
            times=term_counts,
        ),
    )
