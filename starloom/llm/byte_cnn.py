"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a 1D convolution, global max
pooling and a hidden layer. The resulting features are averaged over all chunks to produce one
probability per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

CHUNK_SIZE = 192
# Chunks overlap by more than the kernel width, so every window lies entirely within some chunk.
STRIDE = 176
KERNEL_WIDTH = 6
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 512


def chunk_texts(texts: RaggedArray) -> RaggedArray:
    """Split each text into overlapping chunks of ``CHUNK_SIZE`` bytes.

    The last chunk is aligned to the end of the text. Shorter texts, including empty ones, are
    padded to one full chunk.
    """
    last_starts = np.maximum(texts.lengths - CHUNK_SIZE, 0)
    counts = -(-last_starts // STRIDE) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * STRIDE,
        last_starts.repeat(counts),
    )
    padded = np.append(texts.values, np.full(CHUNK_SIZE, _PAD_BYTE, np.uint8))
    chunks = sliding_window_view(padded, CHUNK_SIZE)[
        starts + texts.offsets[:-1].repeat(counts)
    ]
    chunks[np.arange(CHUNK_SIZE) >= texts.lengths.repeat(counts)[:, None]] = _PAD_BYTE
    return RaggedArray(chunks, lengths_to_offsets(counts))


@dataclass(frozen=True)
class ByteCnn:
    """The model weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, filters: int = 32, units: int = 16
    ) -> ByteCnn:
        """Initialize a model with random filters and a zero output layer, which predicts 0.5."""
        weights = [
            rng.normal(0, 0.3, (KERNEL_WIDTH, 256, filters)),
            np.full(filters, -1.0),
            rng.normal(0, filters**-0.5, (filters, units)),
            np.zeros(units),
            np.zeros(units),
            np.zeros(1),
        ]
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = chunk_texts(texts)
        # Precompute weights per byte pair, so one lookup replaces two lookups and an addition.
        pair_weights = self.filters[0::2, :, None] + self.filters[1::2, None, :]
        pair_weights = pair_weights.reshape(KERNEL_WIDTH // 2, 256 * 256, -1)
        features = []
        for start in range(0, len(chunks.values), _CHUNK_BATCH_SIZE):
            columns = chunks.values[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            pairs = columns[:-1] * 256 + columns[1:]
            pooled = np.full(
                (pairs.shape[1], pair_weights.shape[2]), -np.inf, np.float32
            )
            for pos in range(CHUNK_SIZE - KERNEL_WIDTH + 1):
                activations = pair_weights[0].take(pairs[pos], axis=0)
                for pair_idx in range(1, len(pair_weights)):
                    activations += pair_weights[pair_idx].take(
                        pairs[pos + 2 * pair_idx], axis=0
                    )
                np.maximum(pooled, activations, out=pooled)
            features.append(
                self._features(pooled.astype(np.float64) + self.filter_bias)
            )
        feature_sums = np.add.reduceat(np.concatenate(features), chunks.offsets[:-1])
        return self._probability(feature_sums / chunks.lengths[:, None])

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean log loss gradients. ``chunks`` is indexed by text, chunk and position."""
        n_texts, chunks_per_text, _ = chunks.shape
        windows = sliding_window_view(
            chunks.reshape(-1, CHUNK_SIZE), KERNEL_WIDTH, axis=1
        )
        activations = self.filters[0].take(windows[..., 0], axis=0)
        for kernel_pos in range(1, KERNEL_WIDTH):
            activations += self.filters[kernel_pos].take(
                windows[..., kernel_pos], axis=0
            )
        max_idx = activations.argmax(axis=1)
        pooled = (
            np.take_along_axis(activations, max_idx[:, None], axis=1)[:, 0]
            + self.filter_bias
        )
        features = self._features(pooled)
        mean_features = features.reshape(n_texts, chunks_per_text, -1).mean(axis=1)

        grad_output = (self._probability(mean_features) - labels) / n_texts
        grad_hidden = np.outer(
            grad_output.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (1 - features**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling passes the gradient only to the window with each filter's highest activation.
        max_windows = windows[np.arange(len(windows))[:, None], max_idx]
        grad_filters = np.zeros_like(self.filters)
        indices = (
            np.arange(KERNEL_WIDTH),
            max_windows,
            np.arange(max_idx.shape[1])[:, None],
        )
        np.add.at(
            grad_filters, indices, grad_pooled[..., None].astype(grad_filters.dtype)
        )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            mean_features.T @ grad_output,
            grad_output.sum(keepdims=True),
        ]

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(np.einsum("cf,fu->cu", pooled, self.hidden) + self.hidden_bias)

    def _probability(self, mean_features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((mean_features * self.output).sum(axis=1) + self.output_bias) / 2
        )


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int = 500,
    batch_size: int = 32,
    chunks_per_text: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteCnn:
    """Train a model with Adam. Each example is one text's array of chunks.

    Each step samples a few chunks per text, giving an unbiased estimate of its mean features.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    if not len(examples):
        return model
    chunks = np.concatenate(examples)
    offsets = lengths_to_offsets(np.array([len(example) for example in examples]))
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in model.weights
    ]
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(examples), size=(batch_size, 1))
        chunk_idx = rng.integers(
            offsets[text_idx], offsets[text_idx + 1], (batch_size, chunks_per_text)
        )
        gradients = model.gradients(chunks[chunk_idx], labels[text_idx[:, 0]])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            model.weights, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
    return model
