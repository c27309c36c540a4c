"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk is convolved, max-pooled and scored through
a hidden layer. The length-weighted mean of the chunk scores is then converted to a single
probability for the text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# Chunks overlap by the filter width minus one, so each position is convolved exactly once.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

# UTF-8 never uses this byte.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 64


class NetworkWeights(NamedTuple):
    """Model parameters. Each filter has one weight per kernel offset and byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a non-empty text into overlapping chunks, one per row, padding the last."""
    num_chunks = -(-len(text) // CHUNK_STRIDE)
    padded = text.ljust(
        num_chunks * CHUNK_STRIDE + FILTER_BYTES - 1, bytes([_PADDING_BYTE])
    )
    return np.ndarray(
        (num_chunks, CHUNK_BYTES), np.uint8, padded, strides=(CHUNK_STRIDE, 1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fill_ratio(chunks: np.ndarray) -> np.ndarray:
    return (chunks[:, :CHUNK_STRIDE] != _PADDING_BYTE).mean(axis=1, dtype=np.float32)


def _convolve(network: NetworkWeights, chunks: np.ndarray) -> np.ndarray:
    """Return (position, chunk, filter) feature maps. One-hot inputs reduce products to lookups."""
    bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
    feature_maps = network.filters[0].take(bytes_by_position[:CHUNK_STRIDE], axis=0)
    for offset in range(1, FILTER_BYTES):
        feature_maps += network.filters[offset].take(
            bytes_by_position[offset : offset + CHUNK_STRIDE], axis=0
        )
    return feature_maps


def _build_dense_inputs(pooled: np.ndarray, fill_ratio: np.ndarray) -> np.ndarray:
    # Short and repetitive chunks both activate few filters; the length feature distinguishes them.
    return np.column_stack([pooled, np.log(fill_ratio)])


def _hidden_activations(network: NetworkWeights, inputs: np.ndarray) -> np.ndarray:
    return np.maximum(inputs @ network.hidden + network.hidden_bias, 0)


def predict_logits(network: NetworkWeights, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return one logit per text, computed from all of its chunks."""
    chunks = np.concatenate(texts)
    fill_ratio = _fill_ratio(chunks)
    scores = np.empty(len(chunks))
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        pooled = _convolve(network, chunks[batch]).max(axis=0).astype(np.float64)
        scores[batch] = (
            _hidden_activations(network, _build_dense_inputs(pooled, fill_ratio[batch]))
            @ network.output
        )
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return (
        np.bincount(text_ids, fill_ratio * scores) / np.bincount(text_ids, fill_ratio)
        + network.output_bias
    )


def compute_gradient(
    network: NetworkWeights, texts: Sequence[np.ndarray], labels: np.ndarray
) -> NetworkWeights:
    """Compute the gradient of the mean logistic loss over a batch by backpropagation."""
    chunks = np.concatenate(texts)
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    feature_maps = _convolve(network, chunks)
    fill_ratio = _fill_ratio(chunks)
    pooled = feature_maps.max(axis=0)
    inputs = _build_dense_inputs(pooled, fill_ratio)
    hidden = _hidden_activations(network, inputs)
    chunk_weights = fill_ratio / np.bincount(text_ids, fill_ratio)[text_ids]
    logits = (
        np.bincount(text_ids, chunk_weights * (hidden @ network.output))
        + network.output_bias
    )

    grad_logits = (sigmoid(logits) - labels) / len(texts)
    grad_scores = grad_logits[text_ids] * chunk_weights
    grad_hidden = np.outer(grad_scores, network.output) * (hidden > 0)
    grad_pooled = (grad_hidden @ network.hidden[:FILTERS].T).ravel()
    # Max pooling routes the gradient only to the position of each filter's largest activation.
    max_positions = (feature_maps == pooled).argmax(axis=0)
    grad_filters = np.empty_like(network.filters)
    for offset in range(FILTER_BYTES):
        input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1).astype(
            np.intp
        )
        flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
        grad_filters[offset] = np.bincount(
            flat_indices, grad_pooled, 256 * FILTERS
        ).reshape(256, FILTERS)
    return NetworkWeights(
        grad_filters,
        inputs.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_scores,
        grad_logits.sum(keepdims=True),
    )


def init_network(rng: np.random.Generator) -> NetworkWeights:
    """Initialize a random network with a zero output layer, so every prediction is 0.5."""
    return NetworkWeights(
        rng.normal(0, 0.02, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )


def fit(
    negatives: Sequence[np.ndarray],
    positives: Sequence[np.ndarray],
    steps: int,
    seed: int,
    texts_per_class: int = 16,
    chunks_per_text: int = 6,
    learning_rate: float = 0.02,
    weight_decay: float = 0.1,
    l1_penalty: float = 0.2,
) -> NetworkWeights:
    """Train with AdamW on class-balanced batches, sampling a few chunks from each text.

    ``l1_penalty`` shrinks filter weights towards zero to avoid overfitting to a few examples.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not (negatives and positives):
        return network
    labels = np.repeat([0.0, 1.0], texts_per_class)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled = (
            texts[i]
            for texts in (negatives, positives)
            for i in rng.choice(len(texts), texts_per_class)
        )
        batch = [rng.permutation(text)[:chunks_per_text] for text in sampled]
        lr = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        grads = compute_gradient(network, batch, labels)
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            weights -= lr * (
                exp_avg / (1 - 0.9**step) / denominator + weight_decay * weights
            )
        network.filters[:] -= np.clip(
            network.filters, -lr * l1_penalty, lr * l1_penalty
        )
    return network
