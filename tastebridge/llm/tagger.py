"""A character-level BiLSTM-CRF sequence tagger (Huang, Xu and Yu 2015), implemented in NumPy.

The network runs on every character of a corpus, so it is small and uses piecewise-linear activations rather than
exponentials. Arrays use a batch-last layout, and both directions are computed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Symbol ids: ASCII, followed by one id for all non-ASCII characters and one for padding.
OTHER, PADDING, SYMBOLS = 128, 129, 130
# BIO tagging: tag 0 is outside any span; kind k has begin tag 2k + 1 and inside tag 2k + 2.
OUTSIDE = 0

_FORBIDDEN_SCORE = -1e4


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training runs ``steps`` Adam updates, each on ``batch`` sequences of ``length`` characters."""

    embedding_size: int = 7
    hidden_size: int = 8
    steps: int = 500
    batch: int = 48
    length: int = 80
    learning_rate: float = 0.03
    seed: int = 0


def encode(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), OTHER).astype(
        np.uint8
    )


@dataclass(frozen=True)
class Tagger:
    """Model weights. Per direction, ``cell`` maps (embedding, 1, hidden state) to three gates and a cell candidate."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    cell: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.cell,
            self.readout,
            self.tag_bias,
            self.transitions,
        ]

    @classmethod
    def untrained(cls, kinds: Sequence[str], config: TrainingConfig) -> Tagger:
        """Initialise random weights, with similar embeddings within each class: digits, uppercase and lowercase."""
        rng = np.random.default_rng(config.seed)
        embed_dim = config.embedding_size
        hidden_dim = config.hidden_size
        num_tags = 2 * len(kinds) + 1
        char_class = np.arange(SYMBOLS)
        for first, last in ("09", "AZ", "az"):
            char_class[ord(first) : ord(last) + 1] = ord(first)
        char_class[OTHER] = ord("a")
        embedding = rng.normal(0, 1, (embed_dim, SYMBOLS))[:, char_class] + rng.normal(
            0, 0.05, (embed_dim, SYMBOLS)
        )
        cell = rng.normal(0, 0.08, (2, 4 * hidden_dim, embed_dim + 1 + hidden_dim))
        cell[:, :, embed_dim] = np.repeat([0.4, 0.75, 0.6, 0.0], hidden_dim)
        transitions = np.zeros((num_tags, num_tags))
        for inside_tag in range(2, num_tags, 2):
            transitions[:, inside_tag] = _FORBIDDEN_SCORE
            transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
        weights = [
            embedding,
            cell,
            rng.normal(0, 0.5, (2, num_tags, hidden_dim)),
            np.zeros((num_tags, 1)),
            transitions,
        ]
        return cls(
            tuple(kinds),
            *(np.ascontiguousarray(array, np.float32) for array in weights),
        )

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return scores (time, tag, batch) for symbols (time, batch). ``cache`` collects activations for backprop."""
        seq_len, batch_size = symbols.shape
        embed_dim = len(self.embedding)
        hidden_dim = self.readout.shape[2]
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1).astype(np.intp)
        scores = np.tile(self.tag_bias, (seq_len, 1, batch_size))
        inputs = np.zeros((2, embed_dim + 1 + hidden_dim, batch_size), scores.dtype)
        inputs[:, embed_dim] = 1
        hidden_state = inputs[:, embed_dim + 1 :]
        cell_state = np.zeros((2, hidden_dim, batch_size), scores.dtype)
        gates = np.empty((2, 4, hidden_dim, batch_size), scores.dtype)
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        for step in range(seq_len):
            for dir_idx in (0, 1):
                self.embedding.take(
                    bidir_symbols[step, dir_idx],
                    axis=1,
                    out=inputs[dir_idx, :embed_dim],
                    mode="clip",
                )
                np.dot(
                    self.cell[dir_idx],
                    inputs[dir_idx],
                    out=gates[dir_idx].reshape(-1, batch_size),
                )
                gates[dir_idx, :3].clip(0, 1, out=gates[dir_idx, :3])
                candidate[dir_idx].clip(-1, 1, out=candidate[dir_idx])
            prev_cell_state = cell_state
            cell_state = input_gate * candidate
            cell_state += forget_gate * prev_cell_state
            cell_state.clip(-1, 1, out=cell_state)
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), prev_cell_state, cell_state))
            np.multiply(output_gate, cell_state, out=hidden_state)
            forward, backward = self.readout @ hidden_state
            scores[step] += forward
            scores[~step] += backward
        return scores

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best tag sequences (time, batch) and each tag's emission score margin over ``OUTSIDE``."""
        scores = self.emissions(symbols)
        scores -= scores[:, :1].copy()
        candidate_indices = np.flatnonzero(_may_contain_span(scores, self.transitions))
        tags = np.zeros(symbols.shape, np.uint8)
        margins = np.zeros(symbols.shape, scores.dtype)
        if len(candidate_indices):
            scores = scores.take(candidate_indices, axis=2)
            tags[:, candidate_indices] = best_tags = viterbi(scores, self.transitions)
            margins[:, candidate_indices] = np.take_along_axis(
                scores, best_tags[:, None], axis=1
            )[:, 0]
        return tags, margins

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood of ``tags``, in the order of :attr:`weights`."""
        cache = []
        d_scores, d_transitions = _crf_gradients(
            self.emissions(symbols, cache), self.transitions, tags
        )
        inputs, gates, prev_cell_state, cell_state = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        embed_dim = len(self.embedding)
        batch_size = symbols.shape[1]

        d_bidir_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_states = self.readout.transpose(0, 2, 1) @ d_bidir_scores
        gates_unclipped = (np.abs(gates) < 1) & (gates != 0)
        d_gates = (
            np.stack([candidate, prev_cell_state, cell_state, input_gate], axis=2)
            * gates_unclipped
        )
        cell_state_unclipped = (np.abs(cell_state) < 1).astype(cell_state.dtype)
        d_inputs = np.zeros((len(cache) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell_state = np.zeros_like(cell_state[0])
        cell_transposed = np.ascontiguousarray(self.cell.transpose(0, 2, 1))
        for step in reversed(range(len(cache))):
            d_hidden_state = (
                d_hidden_states[step] + d_inputs[step + 1, :, embed_dim + 1 :]
            )
            d_cell_state = (
                d_cell_state + d_hidden_state * output_gate[step]
            ) * cell_state_unclipped[step]
            for gate, upstream in enumerate(
                (d_cell_state, d_cell_state, d_hidden_state, d_cell_state)
            ):
                d_gates[step, :, gate] *= upstream
            np.matmul(
                cell_transposed,
                d_gates[step].reshape(2, -1, batch_size),
                out=d_inputs[step],
            )
            d_cell_state *= forget_gate[step]

        d_embedded = d_inputs[:-1, 0, :embed_dim] + d_inputs[-2::-1, 1, :embed_dim]
        d_embedding = np.array(
            [
                np.bincount(symbols.flat, d_embedded[:, i].flat, SYMBOLS)
                for i in range(embed_dim)
            ]
        )
        d_cell = (
            d_gates.reshape(len(cache), 2, -1, batch_size) @ inputs.swapaxes(2, 3)
        ).sum(axis=0)
        d_readout = (d_bidir_scores @ (output_gate * cell_state).swapaxes(2, 3)).sum(
            axis=0
        )
        return [
            d_embedding,
            d_cell,
            d_readout,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for sequences whose best path is provably all ``OUTSIDE``, given scores relative to that tag.

    Taking the best tag and incoming transition for each character gives an upper bound on the gain of any run of tags.
    """
    relative = transitions - transitions[OUTSIDE, OUTSIDE]
    enter = relative[OUTSIDE, 1:, None]
    stay = relative[1:, 1:].max(axis=0)[:, None]
    leave = relative[1:, OUTSIDE].max()
    run_score = best_score = scores[0, 1:].max(axis=0)
    for tag_scores in scores[1:, 1:]:
        run_score = np.maximum(
            (tag_scores + enter).max(axis=0),
            run_score + (tag_scores + stay).max(axis=0),
        )
        best_score = np.maximum(best_score, run_score)
    return (best_score + leave > 0) | (run_score > 0)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag sequences (time, batch) for scores (time, tag, batch), breaking ties by lowest tag id."""
    path_scores = scores.copy()
    for step in range(1, len(scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.intp)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        tags[step] = (path_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts with the scaled forward-backward algorithm."""
    unary = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    pairwise = np.exp(transitions, dtype=np.float64)
    forward = unary.copy()
    backward = np.ones_like(unary)
    normalisers = np.empty_like(unary[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= pairwise.T @ forward[step - 1]
        normalisers[step] = forward[step].sum(axis=0)
        forward[step] /= normalisers[step]
    unary /= normalisers
    for step in reversed(range(1, len(scores))):
        backward[step - 1] = pairwise @ (unary[step] * backward[step])
    observed = np.eye(len(pairwise))[tags].swapaxes(1, 2)
    expected_transitions = pairwise * (
        forward[:-1] @ (unary * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_transitions = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    return (forward * backward - observed).astype(
        scores.dtype
    ), expected_transitions - observed_transitions


def train(
    examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Fit a tagger for the span kinds that occur in the examples. Training is deterministic."""
    kinds = sorted({span.kind for example in examples for span in example.spans})
    if not kinds:
        raise ValueError("the examples hold no labelled span")
    symbols, tags = _concat_examples(examples, kinds)
    tagger = Tagger.untrained(kinds, config)
    rng = np.random.default_rng(config.seed)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in tagger.weights
    ]
    for step in range(1, config.steps + 1):
        batch_indices = (
            np.arange(config.length)[:, None]
            + rng.integers(len(tags), size=config.batch)
        ) % len(tags)
        gradients = tagger.gradients(symbols[batch_indices], tags[batch_indices])
        grad_norm = (
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)) + 1e-12
        )
        learning_rate = config.learning_rate * min(1.0, 2.05 - 2 * step / config.steps)
        for weight, gradient, (first_moment, second_moment) in zip(
            tagger.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient / grad_norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / grad_norm) - second_moment)
            # Gates saturate outside a unit-wide input range, so their weights use a lower learning rate.
            step_size = learning_rate / 3 if weight is tagger.cell else learning_rate
            weight -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return tagger


def _concat_examples(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples into flat symbol and tag arrays, with 1 to 8 padding symbols after each."""
    symbols, tags = [], []
    for index, (text, spans) in enumerate(examples):
        symbols.append(
            np.append(encode(text), np.full(1 + index % 8, PADDING, np.uint8))
        )
        tags.append(np.full(len(symbols[-1]), OUTSIDE, np.uint8))
        for kind, start, end in spans:
            tags[-1][start : min(end, len(text))] = 2 * kinds.index(kind) + 2
            tags[-1][start : min(start + 1, end, len(text))] = 2 * kinds.index(kind) + 1
    return np.concatenate(symbols), np.concatenate(tags)
