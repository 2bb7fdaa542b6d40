"""A small NumPy convolutional classifier for fixed-length byte windows.

The network applies a byte embedding, convolutions of several widths, max-over-time pooling, and a
softmax output layer (based on Kim, EMNLP 2014).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
# Bytes between window starts. Windows overlap so that the filters cover every byte n-gram.
STRIDE = 64
WINDOW_SIZE = STRIDE + max(FILTER_WIDTHS) - 1
# Pads a window past the end of its text. This byte never occurs in UTF-8.
PAD_BYTE = 0xFF

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows per batch, small enough for the activations to fit in the CPU cache.
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


class ByteCNN(NamedTuple):
    """Model weights. All filters share one matrix, with the narrower ones zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    readout: np.ndarray
    class_biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._convolve(windows[batch])[-1].max(axis=0)
        return self._classify(pooled)[-1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCNN":
        """Return the gradient of the mean cross-entropy loss for each weight array."""
        ngrams, patches, activations = self._convolve(windows)
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.readout.T) * (features > 0)

        # Max pooling backpropagates only to each filter's argmax position.
        max_idx = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        d_filters = np.einsum("wfi,wf->if", patches[max_idx], d_pooled) * _filter_mask()
        d_embedded = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM)
        byte_ids = ngrams[max_idx].ravel()
        d_embeddings = np.stack(
            [np.bincount(byte_ids, d, 256) for d in d_embedded.T], axis=1
        )
        d_readout = features.T @ d_logits
        return ByteCNN(
            d_embeddings, d_filters, d_pooled.sum(0), d_readout, d_logits.sum(0)
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and activations, indexed by position and window."""
        ngrams = sliding_window_view(
            np.ascontiguousarray(windows.T), _MAX_FILTER_WIDTH, axis=0
        )
        patches = self.embeddings.take(ngrams, axis=0).reshape(STRIDE, len(windows), -1)
        activations = patches.reshape(STRIDE * len(windows), -1) @ self.filters
        return ngrams, patches, activations.reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.readout + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int = 0
) -> ByteCNN:
    """Train a network with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    initial_weights = (
        rng.normal(0, 1, (256, _EMBEDDING_DIM)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.01, (mask.shape[1], n_classes)),
        np.zeros(n_classes),
    )
    network = ByteCNN(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_SIZE)
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, gradient, (mean, mean_sq) in zip(network, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_DIM)[:, None] < widths
