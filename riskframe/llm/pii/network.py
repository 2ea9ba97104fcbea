"""A character-level bidirectional LSTM with a linear-chain CRF output layer, implemented in NumPy.

Arrays are time-major with the batch axis last, so that each step works on contiguous memory.
Both directions are computed together, along an axis of size two. Tags follow the BIO scheme: tag 0 is
outside all spans, and tags ``2k + 1`` and ``2k + 2`` begin and continue a span of kind ``k``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0

_INVALID_TRANSITION_SCORE = -1e4
# Caps the forget gate, so the cell state can't drift beyond the range seen on short training snippets.
_MAX_RETAINED = 0.95


class BiLstmCrf(NamedTuple):
    """The trainable parameters of the network.

    ``cells`` maps a direction's previous output, the symbol's embedding and a bias term to its input, forget and
    output gates and its candidate state. ``readout`` maps each direction's output to emission scores, and
    ``transitions`` scores each transition from one tag (row) to the next (column).
    """

    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray


def init_network(
    n_symbols: int, n_kinds: int, embedding_size: int, hidden_size: int, seed: int
) -> BiLstmCrf:
    """Initialize random weights, with a positive forget-gate bias and invalid BIO transitions masked out."""
    rng = np.random.default_rng(seed)
    n_tags = 1 + 2 * n_kinds
    n_inputs = hidden_size + embedding_size + 1
    cells = rng.normal(0, n_inputs**-0.5, (2, 4 * hidden_size, n_inputs))
    cells[:, hidden_size : 2 * hidden_size, -1] = 1.5
    transitions = np.zeros((n_tags, n_tags))
    for inside_tag in range(2, n_tags, 2):
        transitions[:, inside_tag] = _INVALID_TRANSITION_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    embedding = rng.normal(0, 1, (embedding_size, n_symbols))
    readout = rng.normal(0, 0.1, (2, n_tags, hidden_size))
    return BiLstmCrf(
        *(
            array.astype(np.float32)
            for array in (embedding, cells, readout, transitions)
        )
    )


def best_tags(network: BiLstmCrf, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tag path for each column of symbols."""
    scores = np.zeros(
        (len(symbols), len(network.transitions), symbols.shape[1]),
        network.readout.dtype,
    )
    for step, (_, _, _, output) in enumerate(_lstm_steps(network, symbols)):
        forward_scores, backward_scores = network.readout @ output
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return viterbi(scores, network.transitions)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the paths with the highest total emission and transition score. ``scores`` is overwritten in place."""
    batch_transitions = np.repeat(transitions[:, :, None], scores.shape[2], axis=2)
    candidate_scores = np.empty_like(batch_transitions)
    stays_outside = np.ones(scores.shape[2], bool)
    for step in range(1, len(scores)):
        best_scores = np.add(
            batch_transitions, scores[step - 1, :, None], out=candidate_scores
        ).max(axis=0)
        stays_outside &= (
            best_scores[OUTSIDE_TAG] == candidate_scores[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        scores[step] += best_scores
    # Most paths end in the outside tag, which was its own best predecessor at every step. Only the rest need backtracking.
    tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.int8)
    last_tags = scores[-1].argmax(axis=0)
    to_backtrack = np.flatnonzero(~stays_outside | (last_tags != OUTSIDE_TAG))
    tags[-1, to_backtrack] = next_tags = last_tags[to_backtrack]
    for step in reversed(range(len(scores) - 1)):
        tags[step, to_backtrack] = next_tags = (
            scores[step, :, to_backtrack] + transitions.T[next_tags]
        ).argmax(axis=1)
    return tags


def loss_and_gradients(
    network: BiLstmCrf, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, BiLstmCrf]:
    """Compute the mean negative log-likelihood of the tag paths, and its gradients by backpropagation through time."""
    activations = [
        [array.copy() for array in step] for step in _lstm_steps(network, symbols)
    ]
    inputs, gates, states, outputs = map(np.array, zip(*activations))
    direction_scores = network.readout @ outputs
    loss, d_scores, d_transitions = _crf_loss(
        direction_scores[:, 0] + direction_scores[::-1, 1], network.transitions, tags
    )
    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_outputs = network.readout.mT @ d_direction_scores

    n_steps, _, hidden_size, batch_size = outputs.shape
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_states = np.tanh(states)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    output_derivatives = output_gate * (1 - tanh_states * tanh_states)
    gate_derivatives = [
        candidate * input_gate * (1 - input_gate),
        prev_states * forget_gate * (1 - forget_gate / _MAX_RETAINED),
        tanh_states * output_gate * (1 - output_gate),
        input_gate * (1 - candidate * candidate),
    ]
    d_gates = np.stack(gate_derivatives, axis=2)
    d_inputs = np.empty_like(inputs)
    d_state = d_recurrent = np.zeros_like(states[0])
    for step in reversed(range(n_steps)):
        d_output = d_outputs[step] + d_recurrent
        d_state = d_state + d_output * output_derivatives[step]
        for gate, d_upstream in enumerate((d_state, d_state, d_output, d_state)):
            d_gates[step, :, gate] *= d_upstream
        d_inputs[step] = network.cells.mT @ d_gates[step].reshape(2, -1, batch_size)
        d_state = d_state * forget_gate[step]
        d_recurrent = d_inputs[step, :, :hidden_size]

    d_embedded = d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
    n_symbols = network.embedding.shape[1]
    d_embedding = np.array(
        [
            np.bincount(symbols.ravel(), row.ravel(), n_symbols)
            for row in d_embedded.swapaxes(0, 1)
        ]
    )
    d_cells = (d_gates.reshape(gates.shape) @ inputs.mT).sum(axis=0)
    return loss, BiLstmCrf(
        d_embedding,
        d_cells,
        (d_direction_scores @ outputs.mT).sum(axis=0),
        d_transitions,
    )


def _lstm_steps(
    network: BiLstmCrf, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each time step's inputs, gates, cell state and output. The next step overwrites these buffers."""
    hidden_size = network.readout.shape[2]
    batch_size = symbols.shape[1]
    dtype = network.cells.dtype
    inputs = np.ones((2, network.cells.shape[2], batch_size), dtype)
    gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
    state = np.zeros((2, hidden_size, batch_size), dtype)
    output = np.zeros((2, hidden_size, batch_size), dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
    weights = network.cells.copy()
    sigmoid_gates = gates[:, : 3 * hidden_size]
    weights[:, : 3 * hidden_size] /= 2
    for step in range(len(symbols)):
        inputs[:, :hidden_size] = output
        for direction, position in enumerate((step, -1 - step)):
            network.embedding.take(
                symbols[position],
                axis=1,
                out=inputs[direction, hidden_size:-1],
                mode="clip",
            )
        np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        forget_gate *= _MAX_RETAINED
        state *= forget_gate
        state += np.multiply(input_gate, candidate, out=output)
        np.multiply(np.tanh(state, out=output), output_gate, out=output)
        yield inputs, gates, state, output


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its emission and transition gradients (expected minus observed counts) by forward-backward."""
    n_steps, n_tags, batch_size = scores.shape
    shifted_scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted_scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, batch_size))
    for step in range(n_steps):
        unnormalized = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scales[step]
    weighted_backward = exp_scores / scales
    for step in reversed(range(1, n_steps)):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]

    one_hot_tags = tags[:, None, :] == np.arange(n_tags)[:, None]
    observed_transitions = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    expected_transitions = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - shifted_scores[one_hot_tags].sum()
        - (transitions * observed_transitions).sum()
    )
    d_scores = ((forward * backward - one_hot_tags) / batch_size).astype(scores.dtype)
    return (
        loss / batch_size,
        d_scores,
        (expected_transitions - observed_transitions) / batch_size,
    )
