"""Gated attention for multiple instance learning, trained on bag-level labels only.

Implements Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
Each instance is a row of the feature matrix, and bag i spans rows `offsets[i]:offsets[i + 1]`.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from isotherm.llm.columns import sizes_to_offsets, expand_counts

_HIDDEN, _GATES = 32, 16
_BAGS_PER_STEP = 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 2e-4
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardResult(NamedTuple):
    """Per-bag probabilities, per-instance attention weights, and intermediate activations."""

    probability: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    pooled: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    weights: Weights
    centre: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "GatedAttention":
        """Minimize cross-entropy with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        feature_mean = np.float32(features.sum(axis=0) / max(len(features), 1))
        model = cls(_init_weights(features.shape[1], rng), feature_mean)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            sizes = offsets[bags + 1] - offsets[bags]
            bag_indices, positions = expand_counts(sizes)
            instances = features[offsets[bags][bag_indices] + positions]
            gradients = model.gradients(
                instances, sizes_to_offsets(sizes), labels[bags]
            )
            step_size = (
                _LEARNING_RATE * (1 - step / (steps + 1)) / (1 - _MOMENTUM**step)
            )
            for weight, gradient, m, v in zip(
                model.weights, gradients, first_moments, second_moments
            ):
                gradient = gradient + _WEIGHT_DECAY * weight
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SQUARE_MOMENTUM) * (gradient**2 - v)
                weight -= (
                    step_size * m / (np.sqrt(v / (1 - _SQUARE_MOMENTUM**step)) + 1e-4)
                )
        return model

    def judge(self, features: np.ndarray, offsets: np.ndarray) -> ForwardResult:
        """Run the forward pass: encode instances, apply attention pooling, and score each bag."""
        weights = self.weights
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        hidden = np.tanh(
            self._inputs(features) @ weights.encoder + weights.encoder_bias
        )
        content = np.tanh(hidden @ weights.content)
        gate = _sigmoid(hidden @ weights.gate)
        scores = (content * gate) @ weights.attention
        attention = np.exp(scores - np.maximum.reduceat(scores, starts).repeat(sizes))
        attention /= np.add.reduceat(attention, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        probability = _sigmoid(pooled @ weights.output + weights.output_bias)
        return ForwardResult(probability, attention, hidden, content, gate, pooled)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        bag_indices = expand_counts(np.diff(offsets))[0]
        probability, attention, hidden, content, gate, pooled = self.judge(
            features, offsets
        )
        grad_logit = (probability - labels) / len(labels)
        grad_instance_logit = grad_logit[bag_indices] * attention
        grad_scores = grad_instance_logit * (
            (hidden - pooled[bag_indices]) @ weights.output
        )
        grad_gated = np.outer(grad_scores, weights.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_hidden = (1 - hidden**2) * (
            np.outer(grad_instance_logit, weights.output)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        return Weights(
            encoder=self._inputs(features).T @ grad_hidden,
            encoder_bias=grad_hidden.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            attention=grad_scores @ (content * gate),
            output=grad_logit @ pooled,
            output_bias=grad_logit.sum(keepdims=True),
        )

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / 255


def _init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / shape[0] ** 0.5

    return Weights(
        encoder=lecun_normal(num_features, _HIDDEN),
        encoder_bias=np.zeros(_HIDDEN, np.float32),
        content=lecun_normal(_HIDDEN, _GATES),
        gate=lecun_normal(_HIDDEN, _GATES),
        attention=lecun_normal(_GATES),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
