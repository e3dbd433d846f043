"""A bidirectional GRU with attention pooling, including backpropagation and an Adam optimiser.

Arrays use a batch-last layout so that each gate is a contiguous block. Both directions are stacked on one axis so that
a single matrix multiplication updates them together.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, attention_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Each direction's matrices stack the reset gate, update gate and candidate by row."""

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "input_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "keys": sample_normal(attention_size, 2 * hidden_size),
        "query": sample_normal(attention_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over a batch of sequences. Computes `logits` and caches activations for backpropagation.

    `inputs` has shape (steps, batch, features), and `mask` is true for the steps that can be attended to.
    """

    def __init__(
        self, weights: Mapping[str, np.ndarray], inputs: np.ndarray, mask: np.ndarray
    ) -> None:
        n_steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        input_proj = weights["input"] @ self._inputs.mT + weights["input_bias"]
        self._states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
        self._steps = []
        for step, state in enumerate(self._states[:-1]):
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[step, :, : 2 * hidden_size]
                + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[step, :, 2 * hidden_size :]
                + reset * hidden_proj[:, 2 * hidden_size :]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            self._steps.append(
                (reset, update, candidate, hidden_proj[:, 2 * hidden_size :])
            )

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["keys"] @ self._both)
        scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._pooled = np.einsum("tb,thb->hb", self.attention, self._both)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to the logits, returning the weight and input gradients."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("hb,thb->tb", d_pooled, self._both)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - self._keys**2)
        d_concat_states = (
            self.attention[:, None] * d_pooled + weights["keys"].T @ d_keys
        )
        d_states = np.stack(
            [d_concat_states[:, :hidden_size], d_concat_states[::-1, hidden_size:]],
            axis=1,
        )

        d_input_proj = np.empty(
            (*d_states.shape[:2], 3 * hidden_size, len(d_logits)), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state_next = 0
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_states[step] + d_state_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state_next = (
                d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        d_inputs = d_input_proj.mT @ weights["input"]
        return {
            "input": (d_input_proj @ self._inputs).sum(axis=0),
            "input_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "keys": (d_keys @ self._both.mT).sum(axis=0),
            "query": np.einsum("tab,tb->a", self._keys, d_scores),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
