"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018), in NumPy.

A bag is a document and its instances are its passages. Bags are stored contiguously in a matrix of
passage features, and ``bag_sizes`` holds the number of passages per bag, which is at least one.
"""

from dataclasses import dataclass

import numpy as np

from rxgradient.llm.arrays import sizes_to_offsets, concat_ranges
from rxgradient.llm.training import Weights, minimise_with_adam, sigmoid

_BAGS_PER_BATCH = 128


@dataclass(frozen=True)
class AttentionModel:
    """Gated-attention classifier holding the training feature means and the network weights."""

    centre: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        hidden: int,
        seed: int,
    ) -> "AttentionModel":
        """Jointly train the encoder, attention and classifier on bag-level labels."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        offsets = sizes_to_offsets(bag_sizes)
        model = cls(
            features.sum(axis=0, dtype=float) / max(1, len(features)),
            {
                "encoder": rng.normal(0, num_features**-0.5, (num_features, hidden)),
                "encoder_bias": np.zeros(hidden),
                "content": rng.normal(0, hidden**-0.5, (hidden, hidden)),
                "gate": rng.normal(0, hidden**-0.5, (hidden, hidden)),
                "attention": rng.normal(0, hidden**-0.5, hidden),
                "classifier": np.zeros(hidden),
                "bias": np.zeros(1),
            },
        )

        def compute_minibatch_gradient() -> Weights:
            bag_indices = rng.integers(0, len(bag_sizes), _BAGS_PER_BATCH)
            batch_features = features[
                concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])
            ]
            grads = model.gradient(
                batch_features, bag_sizes[bag_indices], labels[bag_indices]
            )
            # Skip L2 regularisation for attention, as it would collapse it to mean pooling.
            for name in ("encoder", "classifier"):
                grads[name] += 0.5 / len(bag_sizes) * model.weights[name]
            return grads

        if len(bag_sizes):
            minimise_with_adam(
                model.weights, compute_minibatch_gradient, steps, rate=0.01
            )
        return model

    def predict(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight in its bag."""
        *_, attention, _, probability = self._forward(features, bag_sizes)
        return probability, attention

    def gradient(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean cross-entropy loss over bags."""
        w = self.weights
        encoded, content, gate, attention, pooled, probability = self._forward(
            features, bag_sizes
        )
        error = (probability - labels) / len(bag_sizes)
        weighted_error = np.repeat(error, bag_sizes) * attention
        d_logit = weighted_error * (
            encoded @ w["classifier"] - np.repeat(pooled @ w["classifier"], bag_sizes)
        )
        d_gated = np.outer(d_logit, w["attention"]) * gate
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gate)
        d_encoded = (
            np.outer(weighted_error, w["classifier"]) + d_content @ w["content"].T
        )
        d_encoded = (d_encoded + d_gate @ w["gate"].T) * (1 - encoded**2)
        return {
            "encoder": (features - self.centre).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_logit @ (content * gate),
            "classifier": error @ pooled,
            "bias": error.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        w = self.weights
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh((features - self.centre) @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        logits = (content * gate) @ w["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        probability = sigmoid(pooled @ w["classifier"] + w["bias"])
        return encoded, content, gate, attention, pooled, probability
