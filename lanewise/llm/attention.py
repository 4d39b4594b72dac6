"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance ``x`` is encoded as ``h = tanh(x E + e)``. Its attention weight is the softmax, within its bag, of
``(tanh(h V) * sigmoid(h U)) w``. The bag's score is ``sigmoid(z c + b)``, where ``z`` is the
attention-weighted sum of the encodings. All parameters are learnt from bag-level labels only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _ForwardPass(NamedTuple):
    bag_of: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Gated attention network weights. Bags are passed as one instance matrix plus each bag's row offset."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_features: int,
        hidden_dim: int = 32,
        attention_dim: int = 16,
        seed: int = 0,
    ) -> GatedAttention:
        """Initialise a network with a zeroed classifier, so that every bag scores 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(hidden_dim, attention_dim),
            init_weights(hidden_dim, attention_dim),
            init_weights(attention_dim),
        )
        return cls(
            init_weights(n_features, hidden_dim),
            np.zeros(hidden_dim),
            *attention,
            np.zeros(hidden_dim),
            np.zeros(()),
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        bag_ids = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(instances))
        )
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
        attention = exp_logits / np.add.reduceat(exp_logits, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        return _ForwardPass(
            bag_ids,
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.classifier + self.bias),
        )

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        bag_ids, encoded, content, gate, attention, pooled, scores = self.forward(
            instances, offsets
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors[bag_ids]
        d_logits = weighted_errors * ((encoded - pooled[bag_ids]) @ self.classifier)
        d_product = d_logits[:, None] * self.attention
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            weighted_errors[:, None] * self.classifier
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_logits @ (content * gate),
            classifier=errors @ pooled,
            bias=errors.sum(),
        )

    def trained(
        self,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int = 64,
        seed: int = 0,
    ) -> GatedAttention:
        """Return a copy trained with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = GatedAttention(*map(np.array, self))
        means, variances = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(bags), size=batch_size)
            batch = [bags[index] for index in batch_indices]
            offsets = np.cumsum([0, *map(len, batch[:-1])])
            grads = network.gradient(
                np.concatenate(batch, dtype=np.float64), offsets, labels[batch_indices]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - _VARIANCE_MOMENTUM**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for weights, grad, mean, variance in zip(
                network, grads, means, variances, strict=True
            ):
                regularised_grad = grad + _WEIGHT_DECAY * weights
                mean += (1 - _MOMENTUM) * (regularised_grad - mean)
                variance += (1 - _VARIANCE_MOMENTUM) * (regularised_grad**2 - variance)
                weights -= step_size * mean / (np.sqrt(variance) + 1e-8)
        return network
