"""A character-level bidirectional LSTM with a linear-chain CRF output layer, in NumPy.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging" (2015). Arrays have
shape (time, units, windows), so each time step is vectorised over a batch of windows.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

EMBEDDING_DIM = 7
HIDDEN_DIM = 8
OUTSIDE_TAG = 0

WINDOW_SIZE = 320
WINDOW_MARGIN = 24

_VOCAB_SIZE = 128
_WINDOWS_PER_BATCH = 1024
_DIRECTIONS = ((0, slice(None)), (1, slice(None, None, -1)))
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.digits + string.ascii_uppercase).encode(),
    ("0" * 10 + string.ascii_lowercase).encode(),
)


class Tagger(NamedTuple):
    """Model weights. `cells` maps [input, hidden state, 1] to each direction's LSTM gates."""

    embedding: np.ndarray
    cells: np.ndarray
    emission: np.ndarray
    transitions: np.ndarray


class _TimeStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    earlier_memory: np.ndarray
    squashed: np.ndarray
    state: np.ndarray


def encode_symbols(text: str) -> bytes:
    """Encode each code point as one lowercase ASCII byte, with `0` for digits, `?` for non-ASCII."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE)


def fit_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_entity_types: int,
    num_steps: int = 400,
    batch_size: int = 48,
) -> Tagger:
    """Train a tagger with Adam to maximise the likelihood of `tags` given the rows of `symbols`.

    Tags range from `OUTSIDE_TAG` to `num_entity_types`. Training is deterministic. If the data has
    no labelled spans, the resulting model tags nothing.
    """
    rng = np.random.default_rng(0)
    weights = _init_weights(num_entity_types + 1, rng)
    if not tags.any():
        return Tagger(*map(np.zeros_like, weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_idx = rng.integers(len(symbols), size=batch_size)
        _, grads = loss_and_gradient(weights, symbols[batch_idx].T, tags[batch_idx].T)
        clip_scale = 1 / max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)) / 5)
        lr = (
            0.04
            * min(1, 2.05 - 2 * step / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return weights


def tag_texts(
    tagger: Tagger, texts: Sequence[str]
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's spans, the maximal runs of one entity tag, as (start, stop, tag).

    Texts are decoded in windows that overlap by twice `WINDOW_MARGIN`. Predictions in the margins
    are discarded, so every character is tagged with context on both sides. Spans are extracted
    after stitching the windows together, so they may cross any number of windows.
    """
    stride = WINDOW_SIZE - 2 * WINDOW_MARGIN
    windows, offsets = [], []
    for text in texts:
        padded = b" " * WINDOW_MARGIN + encode_symbols(text) + b" " * WINDOW_SIZE
        offsets.append(len(windows) * stride)
        windows += (
            padded[pos : pos + WINDOW_SIZE] for pos in range(0, len(text), stride)
        )
    symbols = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW_SIZE)
    stitched = np.zeros((len(symbols), stride), np.int8)
    for batch_start in range(0, len(symbols), _WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        best_tags = viterbi(
            _compute_emissions(tagger, symbols[batch_slice].T), tagger.transitions
        )
        stitched[batch_slice] = best_tags[WINDOW_MARGIN:-WINDOW_MARGIN].T

    for text, offset in zip(texts, offsets, strict=True):
        tags = stitched.ravel()[offset : offset + len(text)]
        boundaries = (
            np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
            if tags.any()
            else []
        )
        yield [
            (start, stop, int(tags[start]))
            for start, stop in pairwise(boundaries)
            if tags[start]
        ]


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the most likely tag sequences, with shape (time, windows). Overwrites `emissions`."""
    scores = emissions
    transition_scores = transitions[:, :, None]
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transition_scores).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.int8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        tags[t] = (scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(axis=0)
    return tags


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean negative log-likelihood per window and its gradient for all weights."""
    traces = [
        list(_read(tagger, direction, symbols[order]))
        for direction, order in _DIRECTIONS
    ]
    states = [
        np.stack([step.state for step in traces[direction]])[order]
        for direction, order in _DIRECTIONS
    ]
    emissions = sum(
        tagger.emission[direction] @ states[direction] for direction, _ in _DIRECTIONS
    )
    loss, grad_emissions, grad_transitions = _crf_gradient(
        emissions, tagger.transitions, tags
    )

    grads = Tagger(*map(np.zeros_like, tagger))
    grads.transitions[:] = grad_transitions
    for direction, order in _DIRECTIONS:
        grads.emission[direction] = np.tensordot(
            grad_emissions, states[direction], ([0, 2], [0, 2])
        )
        grad_states = tagger.emission[direction].T @ grad_emissions[order]
        grad_weights, grad_inputs = _backprop_through_time(
            tagger.cells[direction], traces[direction], grad_states
        )
        grads.cells[direction] = grad_weights
        for dim, grad in enumerate(grads.embedding):
            grad += np.bincount(
                symbols[order].ravel(), grad_inputs[:, dim].ravel(), _VOCAB_SIZE
            )
    return loss, grads


def _init_weights(num_tags: int, rng: np.random.Generator) -> Tagger:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    cells = sample_normal(0.2, 2, 4 * HIDDEN_DIM, EMBEDDING_DIM + HIDDEN_DIM + 1)
    cells[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] = np.linspace(0, 1.5, HIDDEN_DIM)
    transitions = 2 * np.eye(num_tags, dtype=np.float32)
    return Tagger(
        sample_normal(0.5, EMBEDDING_DIM, _VOCAB_SIZE),
        cells,
        sample_normal(0.2, 2, num_tags, HIDDEN_DIM),
        transitions,
    )


def _read(tagger: Tagger, direction: int, symbols: np.ndarray) -> Iterator[_TimeStep]:
    """Run the LSTM in one direction. Sigmoids are rescaled tanhs, so one call covers all gates."""
    weights = tagger.cells[direction]
    num_windows = symbols.shape[1]
    hidden = cell = np.zeros((HIDDEN_DIM, num_windows), weights.dtype)
    bias = np.ones((1, num_windows), weights.dtype)
    for step_symbols in np.ascontiguousarray(symbols):
        inputs = np.concatenate(
            [tagger.embedding.take(step_symbols, axis=1, mode="clip"), hidden, bias]
        )
        gates = (weights @ inputs).reshape(4, HIDDEN_DIM, num_windows)
        np.tanh(gates, out=gates)
        sigmoids = gates[:3]
        sigmoids += 1
        sigmoids *= 0.5
        input_gate, forget_gate, output_gate, candidate = gates
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        yield _TimeStep(inputs, gates, prev_cell, tanh_cell, hidden)


def _compute_emissions(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    scores = np.zeros(
        (len(symbols), len(tagger.transitions), symbols.shape[1]), np.float32
    )
    for direction, order in _DIRECTIONS:
        for score, step in zip(
            scores[order], _read(tagger, direction, symbols[order]), strict=True
        ):
            score += tagger.emission[direction] @ step.state
    return scores


def _backprop_through_time(
    weights: np.ndarray, trace: Sequence[_TimeStep], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to the LSTM weights and the embedded inputs."""
    inputs, gates, prev_cell, tanh_cell, _ = map(np.stack, zip(*trace, strict=True))
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    gate_derivatives = 2 * gates * (1 - gates)
    gate_derivatives[:, 3] = 1 - candidate**2
    grad_gates = gate_derivatives * np.stack(
        [candidate, prev_cell, tanh_cell, input_gate], axis=1
    )
    dhidden_dcell = output_gate * (1 - tanh_cell**2)

    recurrent_weights = weights[:, EMBEDDING_DIM:-1].T
    grad_hidden = grad_cell = np.zeros_like(grad_states[0])
    for t in range(len(trace) - 1, -1, -1):
        grad_hidden = grad_hidden + grad_states[t]
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
        grad_gates[t] *= (grad_cell, grad_cell, grad_hidden, grad_cell)
        grad_hidden = recurrent_weights @ grad_gates[t].reshape(4 * HIDDEN_DIM, -1)
        grad_cell = grad_cell * forget_gate[t]
    grad_gates = grad_gates.reshape(len(trace), 4 * HIDDEN_DIM, -1)
    return (
        np.tensordot(grad_gates, inputs, ([0, 2], [0, 2])),
        weights[:, :EMBEDDING_DIM].T @ grad_gates,
    )


def _crf_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients with the forward-backward algorithm, rescaled per step."""
    length, num_tags, num_windows = emissions.shape
    exp_emissions = np.exp(emissions, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.empty((length, 1, num_windows))
    for t in range(length):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_emissions /= scale
    for t in range(length - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(float)
    observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scale).sum()
        - (one_hot * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    grad_emissions = ((forward * backward - one_hot) / num_windows).astype(
        emissions.dtype
    )
    return (
        loss / num_windows,
        grad_emissions,
        (expected_counts - observed_counts) / num_windows,
    )
