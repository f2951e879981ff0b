"""A multiple-instance classifier with gated attention (Ilse et al., "Attention-based Deep Multiple Instance
Learning", 2018): encode each instance, compute attention weights within each bag, and score the weighted mean.
"""

from __future__ import annotations

import numpy as np

from feedmill.llm.texts import lengths_to_offsets
from feedmill.llm.training import Weights


def init_weights(
    num_features: int, rng: np.random.Generator, hidden: int = 24, attention: int = 12
) -> Weights:
    shapes = {
        "encoder": (num_features, hidden),
        "value": (hidden, attention),
        "gate": (hidden, attention),
        "attention": (attention,),
        "output": (hidden,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {**weights, "encoder_bias": np.zeros(hidden), "output_bias": np.zeros(1)}


class AttentionForwardPass:
    """A forward pass over concatenated non-empty bags, exposing per-instance ``attention`` and per-bag ``scores``."""

    def __init__(self, weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._sizes = bag_sizes
        self._starts = lengths_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(
            instances @ weights["encoder"] + weights["encoder_bias"]
        )
        self._values = np.tanh(self._encoded @ weights["value"])
        self._gates = _sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._values * self._gates) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits
            - np.maximum.reduceat(attn_logits, self._starts).repeat(bag_sizes)
        )
        self.attention = exp_logits / self._bag_totals(exp_logits)
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, self._starts
        )
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss between the scores and the bag labels."""
        weights = self._weights
        encoded = self._encoded
        values = self._values
        gates = self._gates
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"]).repeat(self._sizes, axis=0)
        d_attention = np.einsum("ij,ij->i", d_pooled, encoded)
        d_attn_logits = self.attention * (
            d_attention - self._bag_totals(self.attention * d_attention)
        )
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_value = d_gated * gates * (1 - values**2)
        d_gate = d_gated * values * gates * (1 - gates)
        d_encoded = (
            self.attention[:, None] * d_pooled
            + d_value @ weights["value"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": self._instances.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "value": encoded.T @ d_value,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (values * gates),
            "output": d_logit @ self._pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _bag_totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts).repeat(self._sizes)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
