"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016), in NumPy.

The network takes ``windows``, a (time, window) matrix of row indices into ``inputs``. The last row
of ``inputs`` is padding: it leaves the hidden state unchanged and is masked out of attention.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]

UPDATE, RESET, CANDIDATE = range(3)
# Time step order for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))
SATURATION_LIMIT = 50.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights so that every window starts with a low score."""

    def normal(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "input": normal(n_inputs, 2, 3, n_inputs, n_hidden),
        "recurrent": normal(n_hidden, 2, 3, n_hidden, n_hidden),
        "bias": np.zeros((2, 3, 1, n_hidden), np.float32),
        "attention": normal(2 * n_hidden, 2 * n_hidden, n_hidden),
        "context": normal(n_hidden, n_hidden),
        "output": np.zeros(2 * n_hidden, np.float32),
        "offset": np.full(1, -2, np.float32),
    }


class ForwardPass:
    """A forward pass that computes window ``logits`` and caches activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self.weights, self.inputs = weights, inputs
        self.drive = inputs @ weights["input"] + weights["bias"]
        self.drive[:, UPDATE, -1] = SATURATION_LIMIT

    def logits(self, windows: np.ndarray) -> np.ndarray:
        weights = self.weights
        states = np.empty((*windows.shape, 2, self.drive.shape[-1]), self.drive.dtype)
        self.windows, self.steps = windows, ([], [])
        for direction, order in enumerate(DIRECTIONS):
            state = np.zeros_like(states[0, :, direction])
            for t in range(len(windows))[order]:
                x_proj = self.drive[direction].take(windows[t], axis=1)
                h_proj = state @ weights["recurrent"][direction]
                update, reset = sigmoid(x_proj[:CANDIDATE] + h_proj[:CANDIDATE])
                candidate = np.tanh(x_proj[CANDIDATE] + reset * h_proj[CANDIDATE])
                self.steps[direction].append(
                    (t, state, update, reset, candidate, h_proj[CANDIDATE])
                )
                states[t, :, direction] = state = candidate + update * (
                    state - candidate
                )

        self.states = states.reshape(*windows.shape, -1)
        self.keys = np.tanh(self.states @ weights["attention"])
        padding_mask = windows == len(self.inputs) - 1
        attn_scores = np.where(padding_mask, -np.inf, self.keys @ weights["context"])
        attn_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention = attn_scores / attn_scores.sum(axis=0)
        self.values = self.states @ weights["output"]
        self.pooled = (self.attention * self.values).sum(axis=0)
        return self.pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through the last ``logits`` call and return weight and input gradients."""
        weights = self.weights
        d_values = self.attention * d_logits
        d_attn_scores = d_values * (self.values - self.pooled)
        d_keys = d_attn_scores[..., None] * weights["context"] * (1 - self.keys**2)
        d_states = (
            d_values[..., None] * weights["output"] + d_keys @ weights["attention"].T
        )
        d_states = d_states.reshape(*self.windows.shape, 2, -1)

        d_recurrent = np.zeros_like(weights["recurrent"])
        d_x_proj = np.empty((2, 3, *d_states[:, :, 0].shape), d_states.dtype)
        for direction, steps in enumerate(self.steps):
            d_state = 0
            for t, state, update, reset, candidate, h_proj in reversed(steps):
                d_state = d_state + d_states[t, :, direction]
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_update = d_state * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * h_proj * reset * (1 - reset)
                d_x_proj[direction, :, t] = d_update, d_reset, d_candidate
                d_h_proj = np.stack([d_update, d_reset, d_candidate * reset])
                d_recurrent[direction] += state.T @ d_h_proj
                d_state = d_state * update + (
                    d_h_proj @ weights["recurrent"][direction].mT
                ).sum(axis=0)

        input_ids = self.windows.ravel()
        d_x_proj = d_x_proj.reshape(2, 3, len(input_ids), -1)
        d_inputs = np.zeros_like(self.inputs)
        np.add.at(
            d_inputs, input_ids, (d_x_proj @ weights["input"].mT).sum(axis=(0, 1))
        )
        return {
            "input": self.inputs[input_ids].T @ d_x_proj,
            "recurrent": d_recurrent,
            "bias": d_x_proj.sum(axis=2, keepdims=True),
            "attention": np.tensordot(self.states, d_keys, ((0, 1), (0, 1))),
            "context": np.tensordot(d_attn_scores, self.keys),
            "output": np.tensordot(d_values, self.states),
            "offset": d_logits.sum(keepdims=True),
        }, d_inputs


@dataclass
class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    weights: Weights
    moments: dict[str, tuple] = field(default_factory=dict)
    n_steps: int = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - 0.999**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            self.moments[name] = mean, mean_sq
            self.weights[name] -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
