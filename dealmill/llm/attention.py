"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a group of consecutive instances with a single label. An encoder maps each instance to a vector h. Attention
weights are the softmax of dot(w, tanh(h V) * sigmoid(h U)) within each bag. A logistic output layer scores the bag from
the attention-weighted sum of its vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dealmill.llm.arrays import lengths_to_offsets, ranges
from dealmill.llm.training import sigmoid

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.999


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network. Bag ``b`` is ``instances[offsets[b]:offsets[b + 1]]`` and must not be empty."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, num_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialize a network with uniform attention and a score of 0.5 for every bag."""
        layer_shapes = {
            "encoder": (num_features, _HIDDEN),
            "content": (_HIDDEN, _ATTENTION),
            "gate": (_HIDDEN, _ATTENTION),
        }
        zero_init_sizes = {
            "encoder_bias": _HIDDEN,
            "attention": _ATTENTION,
            "output": _HIDDEN,
            "output_bias": 1,
        }
        weights = {
            name: rng.normal(size=shape) / np.sqrt(shape[0])
            for name, shape in layer_shapes.items()
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        )

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> GatedAttention:
        """Minimize the bag-level log loss using mini-batch AdamW with linear learning rate decay."""
        rng = np.random.default_rng(0)
        model = cls.initial(instances.shape[1], rng)
        if not len(labels):
            return model
        exp_avg, exp_avg_sq = ({name: 0.0 for name in model.weights} for _ in range(2))
        sizes = np.diff(offsets)
        for step in range(1, steps + 1):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bags, counts = np.unique(bags, return_counts=True)
            batch = instances[ranges(offsets[bags], sizes[bags])].astype(np.float64)
            gradients = model.gradients(
                batch,
                lengths_to_offsets(sizes[bags]),
                labels[bags],
                counts / _BAGS_PER_STEP,
            )
            learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
            for name, gradient in gradients.items():
                exp_avg[name] = (
                    _MEAN_MEMORY * exp_avg[name] + (1 - _MEAN_MEMORY) * gradient
                )
                exp_avg_sq[name] = (
                    _SQUARE_MEMORY * exp_avg_sq[name]
                    + (1 - _SQUARE_MEMORY) * gradient**2
                )
                m_hat = exp_avg[name] / (1 - _MEAN_MEMORY**step)
                v_hat = exp_avg_sq[name] / (1 - _SQUARE_MEMORY**step)
                model.weights[name] *= 1 - learning_rate * _WEIGHT_DECAY
                model.weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
        return model

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each bag and the attention weight of each instance within its bag."""
        *_, attention, _, scores = self._forward(instances, offsets)
        return scores, attention

    def gradients(
        self,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        bag_weights: np.ndarray,
    ) -> dict:
        """Compute the gradient of the log loss, weighted by ``bag_weights``, with respect to each model parameter."""
        hidden, content, gate, attention, pooled, scores = self._forward(
            instances, offsets
        )
        weights, sizes = self.weights, np.diff(offsets)
        d_logit = bag_weights * (scores - labels)
        d_instance_logit = np.repeat(d_logit, sizes) * attention
        d_energy = d_instance_logit * (
            hidden @ weights["output"] - np.repeat(pooled @ weights["output"], sizes)
        )
        d_product = np.outer(d_energy, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = (
            np.outer(d_instance_logit, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoding = d_hidden * (1 - hidden**2)
        return {
            "encoder": instances.T @ d_encoding,
            "encoder_bias": d_encoding.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        hidden = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(hidden @ weights["content"])
        gate = sigmoid(hidden @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return (
            hidden,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ weights["output"] + weights["output_bias"]),
        )
