"""A hidden Markov model over symbol sequences, with distributed Baum-Welch training.

Sequences are stored as 16-bit integers in the binary ``symbols`` column. The forward and backward
passes are vectorized across sequences and rescaled at each time step (Rabiner, 1989) to prevent
underflow at any sequence length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from spindlewatch.llm.frames import Batches, map_batches, slice_batches
from spindlewatch.llm.words import lengths_to_offsets, to_utf8_bytes

SYMBOL = np.dtype("<u2")
MAX_STATES = 64
TRAINING_SLICE_BYTES = 1 << 20
# Weight of the global symbol frequencies in each state's emissions, to avoid zero probabilities.
BACKOFF = 0.02
INITIAL_PERSISTENCE = 0.95


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its ``initial`` state, ``transition`` and ``emission`` probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences_df: DataFrame,
        frequencies: np.ndarray,
        n_states: int = 8,
        iterations: int = 6,
        segment: int = 256,
        seed: int = 0,
    ) -> "HiddenMarkovModel":
        """Train on all sequences, initializing emissions from randomly perturbed ``frequencies``.

        Long sequences are split into consecutive chunks of ``segment`` symbols for training. If
        the input is empty, every state's emission distribution equals ``frequencies``.
        """
        if not 0 < n_states <= MAX_STATES:
            raise ValueError(f"a model has 1 to {MAX_STATES} states")
        noise = np.random.default_rng(seed).lognormal(size=(n_states, len(frequencies)))
        transitions = (
            INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - INITIAL_PERSISTENCE) / n_states
        )
        model = cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalise_counts(noise * frequencies),
        )
        for _ in range(iterations):
            counts = model._corpus_counts(sequences_df, segment)
            initial_counts, transitions, emission_counts = np.split(
                counts, [1, 1 + n_states], axis=1
            )
            emission = (1 - BACKOFF) * _normalise_counts(
                emission_counts + frequencies
            ) + BACKOFF * frequencies
            model = cls(
                _normalise_counts(initial_counts[:, 0] + 1),
                _normalise_counts(transitions + 1 / n_states),
                emission,
            )
        return model

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Compute the exact log10 likelihood of each full sequence with the forward algorithm."""
        symbols, offsets = _unpack_sequences(sequences)
        order, n_active = _sort_by_length(np.diff(offsets))
        starts = offsets[order]
        log_likelihoods = np.zeros(len(order))
        prior = np.repeat(self.initial[:, None], len(order), axis=1)
        for step, n in enumerate(n_active):
            alpha = prior[:, :n] * self.emission.take(
                symbols[starts[:n] + step], axis=1
            )
            scale = alpha.sum(axis=0)
            log_likelihoods[:n] += np.log10(scale)
            prior = self.transition.T @ (alpha / scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, sequences: pa.Array, segment: int) -> np.ndarray:
        """Compute the expected initial, transition and emission counts per state (the E-step)."""
        symbols, offsets = _unpack_sequences(sequences)
        starts = np.concatenate(
            [np.arange(start, end, segment) for start, end in pairwise(offsets)]
        )
        order, n_active = _sort_by_length(np.diff(starts, append=len(symbols)))
        starts = starts[order]
        observations = [
            symbols[starts[:n] + step].astype(np.intp)
            for step, n in enumerate(n_active)
        ]
        transition = self.transition.astype(np.float32)
        emission = self.emission.astype(np.float32)

        alphas = []
        evidence = []
        prior = self.initial[:, None].astype(np.float32)
        for step_symbols in observations:
            emission_probs = emission.take(step_symbols, axis=1)
            alpha = prior[:, : len(step_symbols)] * emission_probs
            scale = 1 / alpha.sum(axis=0)
            alphas.append(alpha * scale)
            evidence.append(emission_probs * scale)
            prior = transition.T @ alphas[-1]

        # Backward pass: multiplying by beta in place turns each alpha into a posterior and
        # incorporates later observations into the evidence.
        transition_weights = np.zeros(transition.shape)
        for step in range(len(observations) - 1, 0, -1):
            prev_alpha = alphas[step - 1][:, : n_active[step]]
            transition_weights += prev_alpha @ evidence[step].T
            beta = transition @ evidence[step]
            prev_alpha *= beta
            evidence[step - 1][:, : n_active[step]] *= beta

        flat_observations = np.concatenate(observations)
        emission_counts = [
            np.bincount(flat_observations, posterior, emission.shape[1])
            for posterior in np.hstack(alphas)
        ]
        return np.column_stack(
            [alphas[0].sum(axis=1), transition_weights * transition, emission_counts]
        )

    def _corpus_counts(self, sequences_df: DataFrame, segment: int) -> np.ndarray:
        """Sum ``expected_counts`` within each partition, then aggregate across partitions."""
        n_states, n_symbols = self.emission.shape
        shape = (n_states, 1 + n_states + n_symbols)
        broadcast_params = sequences_df.sparkSession.sparkContext.broadcast(vars(self))

        def compute_partial_counts(batches: Batches) -> Iterator[list]:
            model = HiddenMarkovModel(**broadcast_params.value)
            total = np.zeros(shape)
            for batch in slice_batches(
                batches, "symbols", TRAINING_SLICE_BYTES * 8 // n_states
            ):
                total += model.expected_counts(batch["symbols"], segment)
            events = np.flatnonzero(total.any(axis=0))
            yield [events, *total[:, events]]

        state_cols = [f"state_{index}" for index in range(n_states)]
        schema = ", ".join(["event int", *(f"{name} double" for name in state_cols)])
        nonempty_df = sequences_df.select("symbols").where(length("symbols") > 0)
        partial_counts_df = map_batches(nonempty_df, compute_partial_counts, schema)
        event_totals = (
            partial_counts_df.groupBy("event").agg(*map(F.sum, state_cols)).toArrow()
        )
        broadcast_params.destroy()
        counts = np.zeros(shape)
        counts[:, event_totals["event"].to_numpy()] = [
            column.to_numpy() for column in event_totals.columns[1:]
        ]
        return counts


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = to_utf8_bytes(sequences)
    lengths = [len(sequence) // SYMBOL.itemsize for sequence in packed]
    return np.frombuffer(b"".join(packed), SYMBOL), lengths_to_offsets(lengths)


def _sort_by_length(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return indices sorted by descending length and the active sequence count per time step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
