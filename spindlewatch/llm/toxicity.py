"""Score toxicity with a bidirectional recurrent network over characters and words.

A text is cut into overlapping windows of words, all of which are scored, and it is as toxic as its
worst window. Training therefore needs only a label per document.

A word enters the network as its own embedding, the mean embedding of its character trigrams, and
the evidence that the training texts give about it, its beginning and its ending. That evidence
(after Wang and Manning, 2012) lets a few hundred labels do what embeddings alone need thousands
for.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64
from xxhash import xxh3_64_intdigest

from spindlewatch.llm.frames import Batches, annotate, map_batches, slice_batches
from spindlewatch.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from spindlewatch.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    enumerate_segments,
    lengths_to_offsets,
)

TOXICITY_THRESHOLD = 0.5

EMBEDDING_ROWS = 32_749
EMBEDDING_DIM = 8
# The parts of a word that gather evidence: all of it, its first bytes and its last.
SUBWORD_SLICES = (slice(None), slice(4), slice(-4, None))
# Evidence starts from this many imagined documents with the overall share of toxic ones.
PRIOR_DOCUMENTS = 4
WINDOW_BATCH_SIZE = 512
SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})


@dataclass(frozen=True)
class TrainingConfig:
    """Sizes of the network and of its training run.

    Of each class, at most ``sample_documents`` and ``sample_bytes`` are drawn to train on.
    """

    window: int = 32
    stride: int = 24
    n_hidden: int = 8
    sample_documents: int = 4000
    sample_bytes: int = 1 << 23
    n_steps: int = 300
    clean_per_step: int = 12
    toxic_per_step: int = 4
    rate: float = 0.02
    embedding_rate: float = 0.1
    label_noise: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and no longer than the window"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """The network's ``weights``, and the ``evidence`` of word parts with the sorted ``keys``."""

    weights: Weights
    keys: np.ndarray
    evidence: np.ndarray
    window: int
    stride: int

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, plan: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train on the documents whose ``labels.toxic`` is 0 or 1, in a repeatable way.

        Other labels, null ids and texts without words are ignored. Equal texts count once, and a
        document with both labels is toxic. Unless both classes occur, all scores stay below 0.5.
        """

        def train(batches: Batches) -> Iterator[list]:
            if batches := list(batches):
                sample = pa.Table.from_batches(batches)
                yield [[pickle.dumps(vars(cls.fit_sample(sample, plan)))]]

        trained = map_batches(
            _sample_training_data(docs, labels, plan), train, "model binary"
        ).collect()
        if not trained:
            return cls.fit_sample(SAMPLE_SCHEMA.empty_table(), plan)
        return cls(**pickle.loads(trained[0].model))

    @classmethod
    def fit_sample(
        cls, sample: pa.Table, plan: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train in this process. ``fit`` does that in a task, so no text is collected."""
        texts = _TokenizedTexts.read(sample)
        toxic = sample["toxic"].to_numpy()
        counts = _PartCounts.gather(texts, toxic)
        evidence = counts.evidence(counts.clean, counts.toxic)
        weights = _train(texts, toxic, counts, plan)
        telling = evidence > 0
        return cls(
            weights, counts.keys[telling], evidence[telling], plan.window, plan.stride
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Per row: ``keep`` and a ``score`` from 0 to 1 that depends on the text alone.

        A null text or one without words scores 0. Repeated rows and null ids are scored as usual.
        Texts may have any length, an empty table stays empty, and ``score`` replaces a kept column
        of that name.
        """
        shared = docs.sparkSession.sparkContext.broadcast(vars(self))
        return annotate(
            docs,
            lambda texts: [ToxicityModel(**shared.value).predict(texts)],
            "score double",
            keep,
        )

    def predict(self, batch: pa.Array) -> np.ndarray:
        texts = _TokenizedTexts.read(pa.table({"text": batch}))
        known = pc.index_in(
            _hash_subwords(texts.words).ravel(), pa.array(self.keys)
        ).fill_null(-1)
        evidence = np.append(self.evidence, np.float32(0))[known.to_numpy()].reshape(
            -1, len(SUBWORD_SLICES)
        )
        reading = ForwardPass(
            self.weights, _Spelling.of(texts.words).inputs(self.weights, evidence)
        )
        windows, row = _build_windows(
            texts.tokens, texts.offsets, len(evidence), self.window, self.stride
        )
        worst = np.full(len(batch), -np.inf)
        np.maximum.at(worst, row, _compute_logits(reading, windows))
        return sigmoid(worst)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Text ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, which index the distinct ``words``."""

    tokens: np.ndarray
    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Self:
        parts, counts = [], []
        for part in slice_batches(table.to_batches()):
            words = Words.find(pc.utf8_lower(part["text"]), LETTER_OR_DIGIT)
            parts.append(pa.DictionaryArray.from_arrays(*words.numbered()))
            counts.extend(words.counts)
        tokens = pa.chunked_array(
            parts, pa.dictionary(pa.int32(), pa.binary())
        ).combine_chunks()
        return cls(
            tokens.indices.to_numpy(), tokens.dictionary, lengths_to_offsets(counts)
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


@dataclass(frozen=True)
class _Spelling:
    """The embedding rows of some words and, one after the other, of their trigrams."""

    words: np.ndarray
    trigrams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spelling":
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(
            b" ".join([b"", *words.to_pylist(), b""]), np.uint8
        ).astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != ord(" ")]
        whole = np.add.reduceat(codes * codes, lengths_to_offsets(lengths)[:-1])
        return cls(whole % EMBEDDING_ROWS, codes % EMBEDDING_ROWS, lengths)

    def inputs(self, weights: Weights, evidence: np.ndarray) -> np.ndarray:
        """A row per word, and one of padding."""
        trigrams = weights["trigrams"].take(self.trigrams, axis=0)
        characters = np.add.reduceat(trigrams, lengths_to_offsets(self.lengths)[:-1])
        characters /= self.lengths[:, None]
        rows = np.hstack(
            [weights["words"][self.words], characters, evidence], dtype=np.float32
        )
        return np.pad(rows, ((0, 1), (0, 0)))

    def descend(self, weights: Weights, step: np.ndarray) -> None:
        """Move the embeddings so that the ``inputs`` fall by ``step``."""
        moved = step[:-1].any(axis=1)
        words, characters, _ = np.split(
            step[:-1][moved], [EMBEDDING_DIM, 2 * EMBEDDING_DIM], 1
        )
        lengths = self.lengths[moved]
        np.subtract.at(weights["words"], self.words[moved], words)
        each = np.repeat(characters / lengths[:, None], lengths, axis=0).astype(
            np.float32
        )
        np.subtract.at(
            weights["trigrams"], self.trigrams[np.repeat(moved, self.lengths)], each
        )


@dataclass(frozen=True)
class _PartCounts:
    """In how many ``clean`` and ``toxic`` texts each key occurs, and each word's ``parts``."""

    keys: np.ndarray
    parts: np.ndarray
    clean: np.ndarray
    toxic: np.ndarray
    toxic_share: float

    @classmethod
    def gather(cls, texts: _TokenizedTexts, labels: np.ndarray) -> "_PartCounts":
        keys, parts = np.unique(_hash_subwords(texts.words), return_inverse=True)
        counts = np.zeros((2, len(keys)), np.float32)
        for index, label in enumerate(labels):
            counts[label, np.unique(parts[texts[index]])] += 1
        return cls(keys, parts, *counts, float(labels.sum() + 1) / (len(labels) + 2))

    def evidence(self, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """How far the log odds of toxicity rise, less a standard error; at least 0."""
        toxic = toxic + PRIOR_DOCUMENTS * self.toxic_share
        clean = clean + PRIOR_DOCUMENTS * (1 - self.toxic_share)
        rise = np.log(toxic / clean * (1 / self.toxic_share - 1))
        return np.maximum(rise - np.sqrt(1 / toxic + 1 / clean), 0)

    def evidence_of_others(self, words: np.ndarray, label: int) -> np.ndarray:
        """The evidence for a text's words without that text, as an unseen text would get it."""
        parts = self.parts[words]
        return self.evidence(self.clean[parts] - (1 - label), self.toxic[parts] - label)


def _hash_subwords(words: pa.Array) -> np.ndarray:
    spelled = words.to_pylist()
    keys = (
        xxh3_64_intdigest(w[part], seed)
        for w in spelled
        for seed, part in enumerate(SUBWORD_SLICES)
    )
    return np.fromiter(keys, np.uint64).reshape(-1, len(SUBWORD_SLICES))


def _build_windows(
    tokens: np.ndarray, offsets: np.ndarray, padding: int, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover all tokens, as a matrix of time by window, and each window's text."""
    lengths = np.diff(offsets)
    row, index = enumerate_segments(
        -(-np.maximum(lengths - size, 0) // stride) + (lengths > 0)
    )
    places = offsets[row] + index * stride + np.arange(size)[:, None]
    return (
        np.where(places < offsets[row + 1], tokens.take(places, mode="clip"), padding),
        row,
    )


def _compute_logits(reading: ForwardPass, windows: np.ndarray) -> np.ndarray:
    starts = range(0, windows.shape[1], WINDOW_BATCH_SIZE)
    parts = (
        reading.logits(windows[:, start : start + WINDOW_BATCH_SIZE])
        for start in starts
    )
    return np.concatenate([[], *parts])


def _train(
    texts: _TokenizedTexts,
    labels: np.ndarray,
    counts: _PartCounts,
    plan: TrainingConfig,
) -> Weights:
    """In each step, read all windows of a few texts and learn from the worst window of each."""
    random = np.random.default_rng(plan.seed)
    weights = init_weights(
        2 * EMBEDDING_DIM + len(SUBWORD_SLICES), plan.n_hidden, random
    )
    for name in ("words", "trigrams"):
        weights[name] = np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32)
    clean, toxic = (
        np.flatnonzero((labels == k) & (np.diff(texts.offsets) > 0)) for k in (0, 1)
    )
    optimizer = Adam(weights)
    for step in range(plan.n_steps if len(clean) and len(toxic) else 0):
        batch = [
            *random.choice(clean, plan.clean_per_step),
            *random.choice(toxic, plan.toxic_per_step),
        ]
        words, tokens = zip(
            *(np.unique(texts[index], return_inverse=True) for index in batch)
        )
        evidence = np.vstack([*map(counts.evidence_of_others, words, labels[batch])])
        spelling = _Spelling.of(texts.words.take(np.concatenate(words)))
        reading = ForwardPass(weights, spelling.inputs(weights, evidence))

        numbered = np.concatenate(
            [*map(np.add, tokens, lengths_to_offsets([*map(len, words)]))]
        )
        offsets = lengths_to_offsets([*map(len, tokens)])
        windows, row = _build_windows(
            numbered, offsets, len(evidence), plan.window, plan.stride
        )
        worst = np.lexsort((_compute_logits(reading, windows), row))[
            np.cumsum(np.bincount(row)) - 1
        ]
        errors = _compute_loss_gradients(
            sigmoid(reading.logits(windows[:, worst])), labels[batch], plan
        )
        gradients, d_inputs = reading.gradients(errors / len(batch))
        pace = 1 - step / plan.n_steps
        optimizer.step(gradients, plan.rate * pace)
        spelling.descend(weights, d_inputs * (plan.embedding_rate * pace))
    return weights


def _compute_loss_gradients(
    scores: np.ndarray, labels: np.ndarray, plan: TrainingConfig
) -> np.ndarray:
    """The log loss's slope by logit if a share of the labels is wrong.

    Without that allowance, a few harmless texts labelled toxic teach the network to chase noise.
    """
    agreement = np.where(labels, 1 - plan.label_noise, plan.label_noise).astype(
        np.float32
    )
    return scores - scores * agreement / (
        scores * agreement + (1 - scores) * (1 - agreement)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, plan: TrainingConfig
) -> DataFrame:
    """One partition with the labelled documents that come first by a hash of their id."""
    known = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id")
    draw = [xxhash64(lit(plan.seed), "doc_id"), "doc_id"]
    clean, toxic = (
        known.where(col("toxic") == label).orderBy(draw).limit(plan.sample_documents)
        for label in (0, 1)
    )
    so_far = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(*draw, "text")
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .where(octet_length("text") <= plan.sample_bytes)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn("bytes", so_far)
        .where(col("bytes") <= plan.sample_bytes)
        .repartition(1)
        .sortWithinPartitions("toxic", "bytes", "doc_id")
        .select(SAMPLE_SCHEMA.names)
    )
