"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded and given a gated attention
weight, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardmill.llm.arrays import concat_ranges, start_offsets

# Adam's moment decay rates (beta1, beta2) and its epsilon, which prevents division by zero.
MOMENTUM, VARIANCE_DECAY, TINY = 0.9, 0.999, 1e-8

# Added to each feature's standard deviation when standardizing, so near-constant training features aren't amplified.
MIN_FEATURE_STD = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and training hyperparameters. Each minibatch contains whole bags, and fewer if they are long."""

    hidden: int = 32
    attention: int = 16
    steps: int = 800
    bags_per_step: int = 64
    passages_per_step: int = 2_000
    learning_rate: float = 0.005
    weight_decay: float = 0.001
    seed: int = 0


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention classifier for bags of passages.

    ``passages`` is a feature matrix with each bag's rows stored contiguously. All ``bag_sizes`` must be at least 1.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        passages: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> AttentionModel:
        """Minimise the bag-level log loss with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.RandomState(config.seed)
        num_features = passages.shape[1]

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        weights = {
            "encoder": init_weights(num_features, config.hidden),
            "encoder_bias": np.zeros(config.hidden),
            "content": init_weights(config.hidden, config.attention),
            "gate": init_weights(config.hidden, config.attention),
            "attention": init_weights(config.attention),
            "output": np.zeros(config.hidden),
            "output_bias": np.zeros(1),
        }
        if not len(bag_sizes):
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        model = cls(passages.mean(0), passages.std(0) + MIN_FEATURE_STD, weights)
        starts = start_offsets(bag_sizes)
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, config.steps + 1):
            bags = rng.randint(len(bag_sizes), size=config.bags_per_step)
            bags = bags[start_offsets(bag_sizes[bags]) < config.passages_per_step]
            gradients = model.gradients(
                passages[concat_ranges(starts[bags], bag_sizes[bags])],
                bag_sizes[bags],
                labels[bags],
            )
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= (1 - VARIANCE_DECAY**step) ** 0.5 / (1 - MOMENTUM**step)
            for name, gradient in gradients.items():
                gradient += config.weight_decay * weights[name]
                first_moments[name] = (
                    MOMENTUM * first_moments[name] + (1 - MOMENTUM) * gradient
                )
                second_moments[name] = (
                    VARIANCE_DECAY * second_moments[name]
                    + (1 - VARIANCE_DECAY) * gradient**2
                )
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + TINY)
                )
        return model

    def predict(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each passage's attention weight within its bag."""
        forward = self._forward(passages, bag_sizes)
        return forward.score, forward.attention

    def gradients(
        self, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag-level log loss with respect to each weight."""
        inputs, encoded, content, gate, attention, pooled, score = self._forward(
            passages, bag_sizes
        )
        weights = self.weights
        d_logit = (score - labels) / len(bag_sizes)
        d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * weights["output"]
        d_energy = attention * (
            d_pooled * (encoded - np.repeat(pooled, bag_sizes, axis=0))
        ).sum(axis=1)
        d_gated = d_energy[:, None] * weights["attention"]
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= encoded > 0
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, passages: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        weights = self.weights
        starts = start_offsets(bag_sizes)
        inputs = (passages - self.centre) / self.spread
        encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(inputs, encoded, content, gate, attention, pooled, score)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
