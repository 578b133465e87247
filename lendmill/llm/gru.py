"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are the columns of a byte matrix, so each time step is vectorized over all windows and both directions. Shapes
use T for positions, B for windows, H for hidden units and K for classes. A leading axis of size 3 indexes the reset
gate, update gate and candidate state, and an axis of size 2 indexes the direction.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lendmill.llm.adam import Adam

# The padding byte. It never occurs in UTF-8, and it keeps the update gate closed.
PADDING = 0xFF
CLOSED_GATE_LOGIT = -100

# The norm at which a gradient is clipped.
GRADIENT_CLIP_THRESHOLD = 1.0


class Network(NamedTuple):
    """The network's weights, or their gradients.

    Attributes:
        inputs: (3, 2 * 256, H), input weights per byte, for the forward and then the backward direction.
        recurrent: (3, 2, H, H), recurrent weights applied to the previous hidden state.
        outputs: (2, K, H), weights that project each direction's hidden state to class logits.
        bias: (K, 1), output bias.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class StepActivations(NamedTuple):
    """One step's (2, B, H) activations. ``before`` is the prior state, ``recalled`` the candidate's recurrent input."""

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize random weights, with memory timescales ranging from about two to about twenty bytes."""
    inputs = rng.normal(0, 0.3, (3, 2 * 256, hidden_size))
    inputs[1] -= np.linspace(0, 3, hidden_size)
    inputs[1, PADDING::256] = CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, 0.1, (2, num_classes, hidden_size))
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        )
    )


def probabilities(
    network: Network, windows: np.ndarray, state: np.ndarray | None = None
) -> np.ndarray:
    """Return (T, K, B) class probabilities for (T, B) windows, starting from the initial hidden ``state``."""
    return _compute_class_probabilities(
        network,
        (step.state for step in _forward_pass(network, windows, windows, state)),
        windows.shape,
    )


def compute_context_state(
    network: Network, left_context: np.ndarray, right_context: np.ndarray
) -> np.ndarray | None:
    """Compute the (2, B, H) initial hidden state from the context bytes on either side of each window."""
    state = None
    for step in _forward_pass(network, left_context, right_context):
        state = step.state
    return state


def compute_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Compute the cross-entropy gradient by backpropagation through time, given (T, B) labels and loss weights."""
    steps = list(_forward_pass(network, windows, windows))
    d_logits = _compute_class_probabilities(
        network, (step.state for step in steps), windows.shape
    )
    d_logits[np.arange(len(windows))[:, None], labels, np.arange(windows.shape[1])] -= 1
    d_logits *= weights[:, None]
    d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)

    d_recurrent_weights = np.zeros_like(network.recurrent)
    d_output_weights = np.zeros_like(network.outputs)
    d_state, d_gate_inputs = 0, []
    for step, d_step_logits in zip(reversed(steps), d_logits_by_direction[::-1]):
        d_output_weights += d_step_logits @ step.state
        d_state = d_state + _transpose(d_step_logits) @ network.outputs
        d_candidate = d_state * step.update * (1 - step.candidate**2)
        d_update = (
            d_state * (step.candidate - step.before) * step.update * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_gate_inputs.append(np.stack([d_reset, d_update, d_candidate]))
        d_recurrent_inputs = np.stack([d_reset, d_update, d_candidate * step.reset])
        d_recurrent_weights += _transpose(step.before) @ d_recurrent_inputs
        d_state = d_state * (1 - step.update) + (
            d_recurrent_inputs @ _transpose(network.recurrent)
        ).sum(axis=0)

    num_gates, num_rows, hidden_size = network.inputs.shape
    indices = _get_input_indices(windows, windows)[::-1].ravel()
    d_units = np.transpose(d_gate_inputs, (1, 4, 0, 2, 3)).reshape(
        num_gates * hidden_size, -1
    )
    d_input_weights = np.reshape(
        [np.bincount(indices, d_unit, num_rows) for d_unit in d_units],
        (num_gates, hidden_size, num_rows),
    )
    return Network(
        _transpose(d_input_weights),
        d_recurrent_weights,
        d_output_weights,
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, ...]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the network in place with Adam. Each batch is a tuple of arguments for ``compute_gradient``."""
    optimizer = Adam(network, steps, learning_rate)
    for batch in itertools.islice(batches, steps):
        grads = compute_gradient(network, *batch)
        clip_divisor = max(
            1,
            sum(np.square(grad).sum() for grad in grads) ** 0.5
            / GRADIENT_CLIP_THRESHOLD,
        )
        optimizer.step(grad / clip_divisor for grad in grads)


def _get_input_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return the (T, 2, B) row indices into ``Network.inputs`` for each time step and direction."""
    return np.stack([forward, backward[::-1]], axis=1) + np.array([[0], [256]])


def _forward_pass(
    network: Network,
    forward: np.ndarray,
    backward: np.ndarray,
    state: np.ndarray | None = None,
) -> Iterator[StepActivations]:
    if state is None:
        state = np.zeros(
            (2, forward.shape[1], network.inputs.shape[2]), network.inputs.dtype
        )
    for indices in _get_input_indices(forward, backward):
        gate_inputs = network.inputs.take(indices, axis=1)
        recurrent_inputs = state @ network.recurrent
        gate_inputs[:2] += recurrent_inputs[:2]
        reset, update = _sigmoid_in_place(gate_inputs[:2])
        gate_inputs[2] += reset * recurrent_inputs[2]
        candidate = np.tanh(gate_inputs[2], out=gate_inputs[2])
        prev_state = state
        state = (candidate - state) * update + state
        yield StepActivations(
            prev_state, reset, update, recurrent_inputs[2], candidate, state
        )


def _compute_class_probabilities(
    network: Network, states: Iterator[np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    scores = np.tile(network.bias, (shape[0], 1, shape[1]))
    for position, state in enumerate(states):
        forward, backward = network.outputs @ _transpose(state)
        scores[position] += forward
        scores[-1 - position] += backward
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return np.divide(scores, scores.sum(axis=1, keepdims=True), out=scores)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
