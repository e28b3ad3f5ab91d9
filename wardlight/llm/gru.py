"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte in a batch of windows.

A batch is an array of bytes with shape (position, window), padded with ``PADDING``. Padding saturates the update
gate, so it leaves the hidden state unchanged and receives no gradient.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION_LOGIT = 40.0
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class BidirectionalGRU(NamedTuple):
    """Network weights, indexed first by direction. Each byte's row of ``inputs`` includes the gate bias."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(
    hidden_size: int, n_labels: int, rng: np.random.Generator, dtype=np.float32
) -> BidirectionalGRU:
    input_weights = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
    # Bias the update gate towards keeping the state so gradients propagate far back from the start of training.
    input_weights[:, _UPDATE] += np.linspace(0, 3, hidden_size)
    input_weights[:, _UPDATE, PADDING] = _GATE_SATURATION_LOGIT
    other_weights = (
        rng.normal(0, hidden_size**-0.5, shape)
        for shape in ((2, 3, hidden_size, hidden_size), (2, n_labels, hidden_size))
    )
    return BidirectionalGRU(
        *(weights.astype(dtype) for weights in (input_weights, *other_weights))
    )


def predict_probabilities(network: BidirectionalGRU, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window). Padded positions are zero."""
    logits = np.zeros(
        (len(windows), network.outputs.shape[1], windows.shape[1]),
        network.outputs.dtype,
    )
    for direction, order in enumerate(_DIRECTION_SLICES):
        for step_logits, step in zip(
            logits[order], _forward_pass(network, direction, windows[order])
        ):
            step_logits += network.outputs[direction] @ step.after.T
    return _softmax(logits, windows)


def loss_and_gradient(
    network: BidirectionalGRU, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, BidirectionalGRU]:
    """Compute the mean cross-entropy loss for per-byte labels, and its gradient by backpropagation through time."""
    steps_by_direction = [
        list(_forward_pass(network, direction, windows[order]))
        for direction, order in enumerate(_DIRECTION_SLICES)
    ]
    states = np.array(
        [
            [step.after for step in steps[order]]
            for steps, order in zip(steps_by_direction, _DIRECTION_SLICES)
        ]
    )
    probabilities = _softmax(
        (network.outputs[:, None] @ states.swapaxes(2, 3)).sum(axis=0), windows
    )
    valid_mask = windows != PADDING
    one_hot_labels = (
        labels[:, None] == np.arange(network.outputs.shape[1])[:, None]
    ) & valid_mask[:, None]
    grad_logits = (probabilities - one_hot_labels) / int(valid_mask.sum())

    gradient = BidirectionalGRU(*map(np.zeros_like, network))
    gradient.outputs[:] = (grad_logits @ states).sum(axis=1)
    for direction, order in enumerate(_DIRECTION_SLICES):
        grad_states = grad_logits[order].swapaxes(1, 2) @ network.outputs[direction]
        _backpropagate(
            network,
            direction,
            windows[order],
            steps_by_direction[direction],
            grad_states,
            gradient,
        )
    return -float(np.log(probabilities[one_hot_labels] + 1e-30).mean()), gradient


def train(
    network: BidirectionalGRU,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> BidirectionalGRU:
    """Train on ``n_steps`` (windows, labels) batches with Adam, gradient clipping and linear learning rate decay."""
    network = BidirectionalGRU(*map(np.copy, network))
    first_moments = list(map(np.zeros_like, network))
    second_moments = list(map(np.zeros_like, network))
    for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
        _, gradient = loss_and_gradient(network, windows, labels)
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in gradient) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _forward_pass(
    network: BidirectionalGRU, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_bytes in windows:
        gates = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        update, reset = _sigmoid_in_place(
            np.add(gates[:_CANDIDATE], hidden_proj[:_CANDIDATE], out=gates[:_CANDIDATE])
        )
        candidate = (
            2 * _sigmoid_in_place(gates[_CANDIDATE] + reset * hidden_proj[_CANDIDATE])
            - 1
        )
        step = _Step(
            state,
            update,
            reset,
            hidden_proj[_CANDIDATE],
            candidate,
            candidate + update * (state - candidate),
        )
        state = step.after
        yield step


def _backpropagate(
    network: BidirectionalGRU,
    direction: int,
    windows: np.ndarray,
    steps: list[_Step],
    grad_states: np.ndarray,
    gradient: BidirectionalGRU,
) -> None:
    """Add one direction's contribution to ``gradient``, given the hidden state gradients from the output layer."""
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_carry = 0
    for position in reversed(range(len(steps))):
        step = steps[position]
        grad_gates = grad_inputs[:, position]
        grad_hidden = grad_states[position] + grad_carry
        grad_gates[_CANDIDATE] = (
            grad_hidden * (1 - step.update) * (1 - step.candidate**2) / 2
        )
        grad_gates[_UPDATE] = (
            grad_hidden
            * (step.before - step.candidate)
            * step.update
            * (1 - step.update)
        )
        grad_gates[_RESET] = (
            grad_gates[_CANDIDATE] * step.recalled * step.reset * (1 - step.reset)
        )
        grad_hidden_proj = grad_gates.copy()
        grad_hidden_proj[_CANDIDATE] *= step.reset
        gradient.recurrent[direction] += step.before.T @ grad_hidden_proj
        grad_carry = grad_hidden * step.update + (
            grad_hidden_proj @ network.recurrent[direction].swapaxes(1, 2)
        ).sum(axis=0)
    byte_ids = windows.ravel().astype(np.intp)
    for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
        gradient.inputs[direction, gate, :, unit] = np.bincount(
            byte_ids, grad_inputs[gate, ..., unit].ravel(), PADDING + 1
        )


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    weights = np.exp(logits, out=logits)
    weights *= ((windows != PADDING) / weights.sum(axis=1))[:, None]
    return weights
