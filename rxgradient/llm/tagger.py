"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Batches are time-major: character ids have shape (time, window) and scores (time, tag, window). Both
LSTM directions are computed together, stacked on a leading axis. Tag 0 marks text outside any span,
and tag ``n`` marks the inside of a span of type ``kinds[n - 1]``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

from rxgradient.llm.training import Weights, minimise_with_adam

# Each ASCII character has its own embedding, and all other characters share the last one.
VOCAB_SIZE = 129

_GET_NETWORK_WEIGHTS = itemgetter("embedding", "gates", "output")


def encode_chars(text: str) -> np.ndarray:
    """Encode ``text`` as one vocabulary id per code point."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), VOCAB_SIZE - 1
    ).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF model, defined by the span types it detects and its weights."""

    kinds: Sequence[str]
    weights: Weights

    @classmethod
    def untrained(
        cls, kinds: Sequence[str], embedding_dim: int, hidden_size: int, seed: int
    ) -> "Tagger":
        normal = np.random.default_rng(seed).normal
        num_tags = len(kinds) + 1
        weights = {
            "embedding": normal(0, 0.3, (embedding_dim, VOCAB_SIZE)),
            "gates": normal(
                0, 0.15, (2, 4 * hidden_size, embedding_dim + hidden_size + 1)
            ),
            "output": normal(0, 0.2, (2, num_tags, hidden_size + 1)),
            "transitions": np.zeros((num_tags, num_tags)),
        }
        # Initialise digits with similar embeddings, and likewise letters, so that rare characters
        # behave like common ones of the same class.
        for in_class in (str.isdigit, str.isalpha):
            class_mask = [in_class(chr(code)) for code in range(VOCAB_SIZE - 1)] + [
                in_class("é")
            ]
            weights["embedding"][:, class_mask] += normal(0, 0.7, (embedding_dim, 1))
        weights["gates"][:, hidden_size : 2 * hidden_size, -1] = 0.5
        return cls(
            tuple(kinds), {name: w.astype(np.float32) for name, w in weights.items()}
        )

    def fit(
        self, char_ids: np.ndarray, tags: np.ndarray, steps: int, seed: int
    ) -> None:
        """Train on random windows of one long tagged sequence, sampling half of them around spans."""
        rng = np.random.default_rng(seed)
        span_positions = np.flatnonzero(tags)
        length = 96
        half_batch = 24

        def compute_gradient() -> Weights:
            starts = rng.choice(span_positions, half_batch) - rng.integers(
                length // 4, 3 * length // 4, half_batch
            )
            indices = np.arange(length)[:, None] + np.append(
                starts, rng.integers(0, len(tags), half_batch)
            )
            return self.gradient(
                char_ids.take(indices, mode="wrap"), tags.take(indices, mode="wrap")
            )

        minimise_with_adam(
            self.weights,
            compute_gradient,
            steps if len(span_positions) else 0,
            rate=0.02,
        )

    def scores(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores, appending activations for backpropagation to ``cache`` if given."""
        embedding, gate_weights, output_weights = _GET_NETWORK_WEIGHTS(self.weights)
        (length, batch_size), embedding_dim, hidden_size = (
            char_ids.shape,
            len(embedding),
            output_weights.shape[2] - 1,
        )
        # The rows of ``inputs`` hold the character embedding, the hidden state and a constant 1 for
        # the bias. Direction is the second axis, so that each gate is contiguous in memory.
        inputs, gates, cell, scratch = (
            np.zeros((num_rows, 2, batch_size), output_weights.dtype)
            for num_rows in (
                embedding_dim + hidden_size + 1,
                4 * hidden_size,
                hidden_size,
                hidden_size,
            )
        )
        inputs[-1] = 1
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        sigmoid_gates = gates[: 3 * hidden_size]
        hidden = inputs[embedding_dim:-1]
        stacked = [state.swapaxes(0, 1) for state in (inputs, gates, cell)]
        embedded = embedding.T.take(char_ids, axis=0).mT
        scores = np.zeros(
            (length, output_weights.shape[1], batch_size), output_weights.dtype
        )

        for step in range(length):
            inputs[:embedding_dim, 0], inputs[:embedding_dim, 1] = (
                embedded[step],
                embedded[~step],
            )
            np.matmul(gate_weights, stacked[0], out=stacked[1])
            np.tanh(gates, out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            if cache is not None:
                cache.append([state.copy() for state in stacked])
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            np.multiply(output_gate, np.tanh(cell, out=scratch), out=hidden)
            forward_scores, backward_scores = (
                output_weights @ stacked[0][:, embedding_dim:]
            )
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def may_tag(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask that is False for windows where :meth:`decode` cannot find a span.

        In those windows no segment outscores tag 0, even with the best tag and transition throughout.
        """
        relative_transitions = (
            self.weights["transitions"] - self.weights["transitions"][0, 0]
        )
        max_inner = relative_transitions[1:, 1:].max(initial=0)
        max_boundary = max(
            relative_transitions[0, 1:].max(initial=-np.inf),
            relative_transitions[1:, 0].max(initial=-np.inf),
        )
        gains = scores[:, 1:].max(axis=1, initial=-np.inf) - scores[:, 0] + max_inner
        total_gain = gains.sum(axis=0)
        for step in range(1, len(gains)):
            gains[step] += np.maximum(gains[step - 1], 0)
        return (
            np.maximum(
                total_gain, gains.max(axis=0) + max(max_boundary, 2 * max_boundary)
            )
            > max_inner
        )

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding."""
        transitions = self.weights["transitions"]
        path_scores = scores.copy()
        for step in range(1, len(path_scores)):
            path_scores[step - 1] -= path_scores[step - 1, 0].copy()
            path_scores[step] += (
                path_scores[step - 1][:, None] + transitions[:, :, None]
            ).max(axis=0)
        tags = np.zeros((len(path_scores), path_scores.shape[2]), np.uint8)
        tags[-1] = path_scores[-1].argmax(axis=0)
        for step in range(len(path_scores) - 2, -1, -1):
            candidate_scores = path_scores[step] + transitions.take(
                tags[step + 1], axis=1
            )
            tagged_windows = np.flatnonzero(
                candidate_scores.max(axis=0) > candidate_scores[0]
            )
            tags[step, tagged_windows] = candidate_scores[:, tagged_windows].argmax(
                axis=0
            )
        return tags

    def gradient(self, char_ids: np.ndarray, tags: np.ndarray) -> Weights:
        """Compute the gradient of the mean negative log-likelihood by backpropagation through time."""
        cache: list = []
        d_scores, d_transitions = self._crf_gradient(self.scores(char_ids, cache), tags)
        embedding, gate_weights, output_weights = _GET_NETWORK_WEIGHTS(self.weights)
        inputs, gates, prev_cell = (
            np.stack(activations) for activations in zip(*cache)
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell_tanh = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        embedding_dim = len(embedding)

        d_scores = np.stack((d_scores, d_scores[::-1]), axis=1)
        d_hidden_from_scores = output_weights[:, :, :-1].mT @ d_scores
        hidden_wrt_cell = output_gate * (1 - cell_tanh**2)
        d_gates = np.stack(
            (
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cell,
                2 * output_gate * (1 - output_gate) * cell_tanh,
                (1 - candidate**2) * input_gate,
            ),
            axis=2,
        )
        d_inputs = np.empty_like(inputs)
        d_hidden = 0
        d_cell = 0
        for step in reversed(range(len(char_ids))):
            d_hidden = d_hidden + d_hidden_from_scores[step]
            d_cell = d_cell + d_hidden * hidden_wrt_cell[step]
            d_gates[step] *= np.stack((d_cell, d_cell, d_hidden, d_cell), axis=1)
            d_inputs[step] = gate_weights.mT @ d_gates[step].reshape(gates.shape[1:])
            d_hidden = d_inputs[step, :, embedding_dim:-1]
            d_cell = d_cell * forget_gate[step]

        input_ids = np.stack((char_ids, char_ids[::-1]), axis=1).ravel()
        hidden = np.concatenate((output_gate * cell_tanh, inputs[:, :, -1:]), axis=2)
        return {
            "embedding": np.stack(
                [
                    np.bincount(input_ids, d_inputs[:, :, dim].ravel(), VOCAB_SIZE)
                    for dim in range(embedding_dim)
                ]
            ),
            "gates": (d_gates.reshape(gates.shape) @ inputs.mT).sum(axis=0),
            "output": (d_scores @ hidden.mT).sum(axis=0),
            "transitions": d_transitions,
        }

    def _crf_gradient(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed tag and transition counts using forward-backward."""
        exp_transitions = np.exp(self.weights["transitions"].astype(float))
        exp_emissions = np.exp(
            (scores - scores.max(axis=1, keepdims=True)).astype(float)
        )
        alpha = exp_emissions.copy()
        beta = exp_emissions.copy()
        for step in range(1, len(scores)):
            alpha[step] *= exp_transitions.T @ (
                alpha[step - 1] / alpha[step - 1].sum(axis=0)
            )
            beta[~step] *= exp_transitions @ (beta[-step] / beta[-step].sum(axis=0))

        expected = alpha.copy()
        expected[:-1] *= exp_transitions @ beta[1:]
        normaliser = expected.sum(axis=1, keepdims=True)
        observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            float
        )
        d_transitions = (
            exp_transitions * ((alpha / normaliser)[:-1] @ beta[1:].mT)
            - observed[:-1] @ observed[1:].mT
        )
        batch_size = scores.shape[2]
        d_scores = (expected / normaliser - observed) / batch_size
        return d_scores.astype(scores.dtype), d_transitions.sum(axis=0) / batch_size
