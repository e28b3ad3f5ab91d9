"""The scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989), over one block of symbols.

State 0 is the document boundary. Only this state emits the end symbol, so its row of the transition matrix is the
initial state distribution, and concatenated documents form a single Markov chain that resets at every boundary.

For NumPy vectorization, the sequence is reshaped into equal-length lanes that are processed in lockstep. Each lane's
transfer matrix is computed first and used to propagate the state distribution to the next lane. Every lane then
starts from its exact distribution, so the results match the sequential algorithm for documents of any length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

END_SYMBOL = 0
_PADDING = -1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM weights: ``transition[i, j]`` for moving from state i to j, ``emission[i, s]`` for symbol s in state i."""

    transition: np.ndarray
    emission: np.ndarray


def log10_probabilities(model: HiddenMarkovModel, symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's log10 probability given the preceding symbols, for a sequence of complete documents."""
    emission_probs = _emission_by_step(model.emission, _reshape_to_lanes(symbols))
    _, scale = _forward(
        model.transition,
        emission_probs,
        _compute_transfer_matrices(model.transition, emission_probs),
    )
    return np.log10(scale.T.ravel()[: len(symbols)])


def add_expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, counts: HiddenMarkovModel
) -> float:
    """Add the expected transition and emission counts to ``counts`` in place and return the log10 likelihood."""
    lanes = _reshape_to_lanes(symbols)
    valid_mask = lanes != _PADDING
    transition = model.transition.astype(np.float32)
    emission_probs = _emission_by_step(model.emission.astype(np.float32), lanes)
    transfer_matrices = _compute_transfer_matrices(transition, emission_probs)
    posterior, scale = _forward(transition, emission_probs, transfer_matrices)
    prev_lane_probs = np.column_stack(
        (np.arange(len(transition)) == 0, posterior[-1, :, :-1])
    )

    backward = (
        transition
        @ _propagate_across_lanes(
            np.ones(len(transition)), transfer_matrices[::-1].transpose(0, 2, 1)
        )[:, ::-1]
    )
    backward /= (backward * posterior[-1]).sum(axis=0)
    for step in reversed(range(len(lanes))):
        weighted_backward = emission_probs[step] * backward / scale[step]
        prev_forward = posterior[step - 1] if step else prev_lane_probs
        counts.transition[:] += transition * (
            prev_forward @ (weighted_backward * valid_mask[step]).T
        )
        posterior[step] *= backward
        backward = transition @ weighted_backward

    shifted_symbols = lanes.ravel() - _PADDING
    for state, emission_counts in enumerate(counts.emission):
        emission_counts += np.bincount(
            shifted_symbols, posterior[:, state].ravel(), len(emission_counts) + 1
        )[1:]
    return float(np.log10(scale[valid_mask], dtype=np.float64).sum())


def _reshape_to_lanes(symbols: np.ndarray) -> np.ndarray:
    """Reshape the symbols to (step, lane), padding the last lane."""
    n_steps = math.isqrt(len(symbols)) + 1
    padded = np.pad(
        symbols.astype(np.intp), (0, -len(symbols) % n_steps), constant_values=_PADDING
    )
    return np.ascontiguousarray(padded.reshape(-1, n_steps).T)


def _emission_by_step(emission: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Return emission probabilities with shape (step, state, lane). Padding has probability 1, so it has no effect."""
    by_symbol = np.vstack((emission.T, np.ones(len(emission), emission.dtype)))
    return np.ascontiguousarray(
        np.ascontiguousarray(by_symbol).take(lanes, axis=0).transpose(0, 2, 1)
    )


def _compute_transfer_matrices(
    transition: np.ndarray, emission_probs: np.ndarray
) -> np.ndarray:
    """Compute the matrix mapping each lane's incoming state distribution to its outgoing one, up to a scale factor."""
    _, n_states, n_lanes = emission_probs.shape
    product = np.repeat(
        np.eye(n_states, dtype=emission_probs.dtype)[:, :, None], n_lanes, axis=2
    )
    for weights in emission_probs:
        product *= (weights / product.sum(axis=(0, 1)))[:, None, :]
        product = (transition.T @ product.reshape(n_states, -1)).reshape(product.shape)
    return product.transpose(2, 0, 1)


def _propagate_across_lanes(
    initial: np.ndarray, transfer_matrices: np.ndarray
) -> np.ndarray:
    """Return ``initial`` and the normalized results of applying the matrices in turn, with shape (state, lane)."""
    vectors = [initial]
    for matrix in transfer_matrices[:-1]:
        next_vector = matrix @ vectors[-1]
        vectors.append(next_vector / next_vector.sum())
    return np.array(vectors, transfer_matrices.dtype).T


def _forward(
    transition: np.ndarray, emission_probs: np.ndarray, transfer_matrices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filtered state distribution after each symbol and its scale factor (the symbol's probability)."""
    filtered = np.empty_like(emission_probs)
    scale = np.empty_like(emission_probs[:, 0])
    predicted = _propagate_across_lanes(transition[0], transfer_matrices)
    for step, weights in enumerate(emission_probs):
        joint = predicted * weights
        scale[step] = joint.sum(axis=0)
        predicted = transition.T @ np.divide(joint, scale[step], out=filtered[step])
    return filtered, scale
