"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a window."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Symbol used to right-pad a window to its full length.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters. The gate axis is ordered reset, update, candidate."""

    embedding: np.ndarray  # direction, gate, symbol, unit
    recurrence: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


def initial_weights(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Weights:
    """Return random initial weights, with the update gates biased towards zero so that hidden states persist."""
    shapes = (
        (2, 3, PADDING + 1, hidden_size),
        (2, 3, hidden_size, hidden_size),
        (2, num_labels, hidden_size),
        (num_labels, 1),
    )
    weights = Weights(
        *(
            rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(np.float32)
            for shape in shapes
        )
    )
    weights.embedding[:, 1] -= 2
    return weights


def label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, window) for symbols of shape (position, window)."""
    return _output_probabilities(
        weights, [_forward_pass(weights, direction, symbols) for direction in range(2)]
    )


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-byte cross-entropy loss and its gradient. Each byte's target is its window's label."""
    tapes: list[list] = [[], []]
    states = [
        _forward_pass(weights, direction, symbols, tapes[direction])
        for direction in range(2)
    ]
    logit_grads = _output_probabilities(weights, states)
    window_indices = np.arange(len(labels))
    loss_weights = ((symbols != PADDING) / np.count_nonzero(symbols != PADDING)).astype(
        logit_grads.dtype
    )
    loss = -float(
        np.sum(np.log(logit_grads[labels, :, window_indices] + 1e-30) * loss_weights.T)
    )

    logit_grads[labels, :, window_indices] -= 1
    logit_grads = (logit_grads * loss_weights).reshape(len(logit_grads), -1)
    gradient = Weights(*map(np.zeros_like, weights))
    gradient.bias[:, 0] = logit_grads.sum(axis=1)
    for direction in range(2):
        gradient.readout[direction] = logit_grads @ states[direction].reshape(
            symbols.size, -1
        )
        state_grads = (logit_grads.T @ weights.readout[direction]).reshape(
            states[direction].shape
        )
        _backward_pass(
            weights, direction, symbols, tapes[direction], state_grads, gradient
        )
    return loss, gradient


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.03,
) -> Weights:
    """Train on labelled windows using Adam, with gradient norm clipping and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(hidden_size, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        _, gradient = loss_and_gradient(
            weights, symbols[:, batch_indices], labels[batch_indices]
        )
        norm = max(1.0, sum(float(np.vdot(grad, grad)) for grad in gradient) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return weights


def _forward_pass(
    weights: Weights, direction: int, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states for one direction, with shape (position, window, unit).

    If `tape` is given, the activations needed by `_backward_pass` are appended to it.
    """
    embedding = weights.embedding[direction]
    recurrence = weights.recurrence[direction]
    states = np.empty((*symbols.shape, embedding.shape[-1]), embedding.dtype)
    state = np.zeros_like(states[0])
    for position in range(len(symbols))[_DIRECTIONS[direction]]:
        gates = embedding.take(symbols[position], axis=1)
        hidden_proj = state @ recurrence
        gates[:2] += hidden_proj[:2]
        _sigmoid_in_place(gates[:2])
        reset, update, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((position, state, gates, hidden_proj[2]))
        delta = candidate - state
        delta *= update
        state = np.add(state, delta, out=states[position])
    return states


def _backward_pass(
    weights: Weights,
    direction: int,
    symbols: np.ndarray,
    tape: list,
    state_grads: np.ndarray,
    gradient: Weights,
) -> None:
    """Run backpropagation through time for one direction, updating `gradient` in place."""
    transposed = weights.recurrence[direction].transpose(0, 2, 1).copy()
    gate_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    state_grad = np.zeros_like(state_grads[0])
    for position, prev_state, (reset, update, candidate), hidden_proj in reversed(tape):
        state_grad += state_grads[position]
        candidate_grad = state_grad * update * (1 - candidate**2)
        reset_grad = candidate_grad * hidden_proj * reset * (1 - reset)
        update_grad = state_grad * (candidate - prev_state) * update * (1 - update)
        gate_grads[:, position] = hidden_proj_grad = np.array(
            [reset_grad, update_grad, candidate_grad]
        )
        hidden_proj_grad[2] *= reset
        gradient.recurrence[direction] += prev_state.T @ hidden_proj_grad
        state_grad = state_grad * (1 - update) + (hidden_proj_grad @ transposed).sum(
            axis=0
        )
    unique_symbols = np.unique(symbols)
    one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(state_grad.dtype)
    gradient.embedding[direction][:, unique_symbols] = one_hot @ gate_grads.reshape(
        3, symbols.size, -1
    )


def _output_probabilities(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    seq_len, num_windows, hidden_size = states[0].shape
    scores = weights.bias + sum(
        readout @ hidden.reshape(-1, hidden_size).T
        for readout, hidden in zip(weights.readout, states)
    )
    scores = np.exp(scores - scores.max(axis=0))
    return (scores / scores.sum(axis=0)).reshape(-1, seq_len, num_windows)


def _sigmoid_in_place(values: np.ndarray) -> None:
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.reciprocal(values, out=values)
