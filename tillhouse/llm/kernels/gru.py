"""Forward and backward passes of a bidirectional GRU with attention pooling, with one logit per window of embeddings.

Arrays have shape (step, direction, feature, window), so each time step needs only a few large operations.
"""

from collections.abc import Callable

import numpy as np

from tillhouse.llm.kernels.ftrl import softmax

Weights = dict[str, np.ndarray]
# Maps the gradient of the logits to the gradients of the weights and inputs.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.tanh(logits * 0.5) * 0.5 + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(hidden_size, 2 * hidden_size),
        "context": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return window logits and a backward function. ``inputs`` is (step, feature, window); ``mask`` marks words."""
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states, gru_backward = _gru_forward(weights, bidirectional_inputs)
    hidden_size = states.shape[2]
    outputs = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ outputs)
    attention = softmax(np.where(mask, weights["context"] @ keys, -np.inf), axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_keys = weights["context"][:, None] * d_scores * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_step_logits + weights["attention"].T @ d_keys
        )
        gradients, d_inputs = gru_backward(
            np.stack(
                [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
            )
        )
        gradients["attention"] = (d_keys @ outputs.mT).sum(axis=0)
        gradients["context"] = (d_scores * keys).sum(axis=(0, 2))
        gradients["output"] = (d_step_logits * outputs).sum(axis=(0, 2))
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["bias"], backward


def _gru_forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    hidden_size = weights["recurrent"].shape[-1]
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    cache = []
    for step, step_inputs in enumerate(inputs):
        x_proj = weights["input"] @ step_inputs + weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        update, reset, candidate_h_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            h_proj[:, -hidden_size:],
        )
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * candidate_h_proj)
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((update, reset, candidate_h_proj, candidate))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_x_proj = np.empty(
            (len(inputs), 2, 3 * hidden_size, inputs.shape[-1]), inputs.dtype
        )
        d_h_proj, d_h_next = np.empty_like(d_x_proj), 0
        for step, (update, reset, candidate_h_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_states[step] + d_h_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_h_proj[step]
            )
            d_h_next = d_state * update + weights["recurrent"].mT @ d_h_proj[step]
        gradients = {
            "input": (d_x_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
        }
        return gradients, weights["input"].mT @ d_x_proj

    return states[1:], backward


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
