"""Multiple instance learning classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance x is encoded as h = tanh(W x + b), with attention logit w^T (tanh(V h) * sigmoid(U h)). A softmax
over the bag weights the encodings, and a logistic unit scores their sum. Only bag-level labels are required.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackwatch.llm.texts import group_ids_from_bounds

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
# Batch size limits. Bags are never split, so the last bag may take a batch over the instance limit.
_BATCH_BAGS, _BATCH_INSTANCES = 64, 2048
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``score`` have one row per bag; the others have one per instance."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    shapes = (
        (num_features, _HIDDEN_DIM),
        (_HIDDEN_DIM,),
        (_HIDDEN_DIM, _ATTENTION_DIM),
        (_HIDDEN_DIM, _ATTENTION_DIM),
        (_ATTENTION_DIM,),
        (_HIDDEN_DIM,),
    )
    return Weights(
        *(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes), np.zeros(1)
    )


def forward(weights: Weights, instances: np.ndarray, bounds: np.ndarray) -> Activations:
    """Run the forward pass. Bag ``i`` is ``instances[bounds[i]:bounds[i + 1]]`` and must not be empty."""
    bag_ids = group_ids_from_bounds(bounds)
    bag_starts = bounds[:-1]
    hidden = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(hidden @ weights.content)
    gate = _sigmoid(hidden @ weights.gate)
    logits = (content * gate) @ weights.attention
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
    score = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(hidden, content, gate, attention, pooled, score)


def gradient(
    weights: Weights, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    hidden, content, gate, attention, pooled, score = forward(
        weights, instances, bounds
    )
    bag_ids = group_ids_from_bounds(bounds)
    error = (score - labels) / len(labels)
    grad_pooled = np.outer(error[bag_ids], weights.output)
    grad_logits = attention * np.sum(grad_pooled * (hidden - pooled[bag_ids]), axis=1)
    grad_product = np.outer(grad_logits, weights.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_hidden = (
        attention[:, None] * grad_pooled
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_preactivation = grad_hidden * (1 - hidden**2)
    return Weights(
        encoder=instances.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=hidden.T @ grad_content,
        gate=hidden.T @ grad_gate,
        attention=(content * gate).T @ grad_logits,
        output=pooled.T @ error,
        output_bias=error.sum(keepdims=True),
    )


def fit(
    bags: list[np.ndarray], labels: np.ndarray, num_steps: int, seed: int
) -> Weights:
    """Train with Adam on random mini-batches of whole bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags[0].shape[1], rng)
    feature_means = np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    bag_sizes = np.array([len(bag) for bag in bags])
    for step in range(1, num_steps + 1):
        batch = rng.choice(len(bags), min(_BATCH_BAGS, len(bags)), replace=False)
        batch = batch[
            : np.searchsorted(np.cumsum(bag_sizes[batch]), _BATCH_INSTANCES) + 1
        ]
        instances = np.concatenate([bags[bag_id] for bag_id in batch]) - feature_means
        bounds = np.append(0, np.cumsum(bag_sizes[batch]))
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = gradient(weights, instances, bounds, labels[batch])
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights._replace(
        encoder_bias=weights.encoder_bias - feature_means @ weights.encoder
    )
