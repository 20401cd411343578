"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs are windows of vectors, shaped (step, window, feature). Both directions are computed together
along a separate axis. The gates use a constant input feature instead of bias terms. Padding is all
zeros, including that feature, so it leaves a zero hidden state unchanged and does not affect results.
"""

from typing import NamedTuple

import numpy as np

from masthead.llm.adam import Weights


class ForwardPass(NamedTuple):
    """One logit per window, and the intermediate activations cached for ``backward``."""

    logits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    recurrences: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights.

    Gate weights are stacked by gate (update, reset, candidate), then by direction.
    """
    shapes = {
        "input": (3, 2, input_size, hidden_size),
        "recurrent": (3, 2, hidden_size, hidden_size),
        "key": (2 * hidden_size, hidden_size),
        "query": (hidden_size, 1),
        "output": (2 * hidden_size, 1),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()} | {
        "bias": np.zeros(1, np.float32)
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def forward(weights: Weights, windows: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run the forward pass. ``mask`` marks non-padding steps; each window needs at least one."""
    inputs = np.stack([windows, windows[::-1]], axis=1)
    gates = inputs[:, None] @ weights["input"]
    recurrences = np.empty_like(gates[:, 0])
    states = np.zeros((len(windows) + 1, *gates.shape[2:]), gates.dtype)
    for step, (state, step_gates) in enumerate(zip(states, gates)):
        recurrence = state @ weights["recurrent"]
        step_gates[:2] = sigmoid(step_gates[:2] + recurrence[:2])
        update, reset, candidate = step_gates
        np.tanh(candidate + reset * recurrence[2], out=candidate)
        np.add(state, update * (candidate - state), out=states[step + 1])
        recurrences[step] = recurrence[2]

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)
    keys = np.tanh(outputs @ weights["key"])
    scores = np.where(mask, (keys @ weights["query"])[..., 0], -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (outputs @ weights["output"])[..., 0]).sum(axis=0) + weights[
        "bias"
    ]
    return ForwardPass(
        logits, inputs, gates, recurrences, states, outputs, keys, attention
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients for the weights and input windows."""
    d_values = (cache.attention * d_logits)[..., None]
    pooled = (cache.logits - weights["bias"])[:, None]
    d_scores = d_values * (cache.outputs @ weights["output"] - pooled)
    d_keys = d_scores * weights["query"].T * (1 - cache.keys**2)
    d_outputs = d_values * weights["output"].T + d_keys @ weights["key"].T
    d_forward, d_reverse = np.split(d_outputs, 2, axis=-1)

    d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)
    d_gates = np.empty_like(cache.gates)
    d_recurrences = np.empty_like(cache.gates)
    d_state = 0
    for step in reversed(range(len(cache.gates))):
        update, reset, candidate = cache.gates[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * cache.recurrences[step] * reset * (1 - reset)
        d_gates[step] = d_update, d_reset, d_candidate
        d_recurrences[step] = d_update, d_reset, d_candidate * reset
        d_state_per_gate = d_recurrences[step] @ _transpose(weights["recurrent"])
        d_state = d_state * (1 - update) + d_state_per_gate.sum(axis=0)

    gradient_factors = {
        "input": (cache.inputs[:, None], d_gates),
        "recurrent": (cache.states[:-1, None], d_recurrences),
        "key": (cache.outputs, d_keys),
        "query": (cache.keys, d_scores),
        "output": (cache.outputs, d_values),
    }
    gradients = {
        name: (_transpose(x) @ d).sum(axis=0)
        for name, (x, d) in gradient_factors.items()
    }
    d_inputs = (d_gates @ _transpose(weights["input"])).sum(axis=1)
    return (
        gradients | {"bias": d_logits.sum(keepdims=True)},
        d_inputs[:, 0] + d_inputs[::-1, 1],
    )


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
