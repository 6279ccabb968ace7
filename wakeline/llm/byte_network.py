"""A small convolutional network over the UTF-8 bytes of full texts, with backpropagation::

    bytes -> embedding -> 8-byte convolution -> max pooling per chunk -> hidden layer
          -> mean and max pooling over the text's chunks -> one logit

Adjacent chunks overlap by the filter width minus one, so every 8-byte window falls within a chunk.
Max pooling over chunks detects a single bad passage, while mean pooling measures how much of the
text is affected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.batches import RaggedArray
from wakeline.llm.training import sigmoid

WIDTH, STRIDE = 8, 128
CHUNK_LENGTH = STRIDE + WIDTH - 1
N_CHANNELS, N_FILTERS, N_HIDDEN = 8, 32, 32
# Pads texts shorter than a chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Number of chunks convolved at a time, chosen so their activations fit in the CPU cache.
BLOCK_CHUNKS = 96
WEIGHT_STEP = 2**-8


class Chunks(NamedTuple):
    """Fixed-length chunks of a text batch. Text ``i`` spans ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Chunks:
        """Split each text into one or more chunks, aligning the last with the end of the text."""
        lengths = texts.lengths().astype(np.int64)
        counts = np.maximum(-((WIDTH - 1 - lengths) // STRIDE), 1)
        bounds = np.append(0, np.cumsum(counts))
        text_idx = np.repeat(np.arange(len(counts)), counts)
        max_starts = np.maximum(lengths - CHUNK_LENGTH, 0)[text_idx]
        starts = np.minimum(
            (np.arange(bounds[-1]) - bounds[text_idx]) * STRIDE, max_starts
        )
        padded = np.append(texts.values, np.full(CHUNK_LENGTH, PADDING, np.uint8))
        data = sliding_window_view(padded, CHUNK_LENGTH)[
            texts.bounds[text_idx] + starts
        ]
        data[np.arange(CHUNK_LENGTH) >= lengths[text_idx, None]] = PADDING
        return cls(data, bounds)


class ByteNetwork(NamedTuple):
    """Network weights by layer. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, seed: int = 0) -> ByteNetwork:
        """Initialize random weights with a zero output layer, so every prediction starts at 0.5."""
        normal = np.random.default_rng(seed).normal
        layers = (
            normal(0, 0.5, (256, N_CHANNELS)),
            normal(0, 2 / np.sqrt(WIDTH * N_CHANNELS), (WIDTH, N_CHANNELS, N_FILTERS)),
            # A chunk's maximum activation is about two standard deviations above zero.
            np.full(N_FILTERS, -2.2),
            normal(0, np.sqrt(2 / N_FILTERS), (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([layer.ravel() for layer in self])

    def with_weights(self, flat_weights: np.ndarray) -> ByteNetwork:
        """Build a network from a flat weight vector. Inverse of :meth:`flat`."""
        parts = np.split(flat_weights, np.cumsum([layer.size for layer in self[:-1]]))
        return ByteNetwork(
            *(part.reshape(layer.shape) for part, layer in zip(parts, self))
        )

    def rounded(self) -> ByteNetwork:
        """Quantize weights so their products sum exactly, making scores independent of batching."""
        return self.with_weights(np.rint(self.flat() / WEIGHT_STEP) * WEIGHT_STEP)

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks.of(texts)
        max_activations = [
            self._activations(block).max(axis=0).max(axis=1)
            for block in _split_into_blocks(chunks)
        ]
        *_, logits = self._combine(np.concatenate(max_activations), chunks.bounds)
        return sigmoid(logits)

    def gradient(self, texts: RaggedArray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. For tied maxima in a chunk, only one is used."""
        chunks = Chunks.of(texts)
        max_activations, windows = map(
            np.concatenate, zip(*map(self._best_windows, _split_into_blocks(chunks)))
        )
        features, hidden, pooled, logits = self._combine(max_activations, chunks.bounds)

        counts = np.diff(chunks.bounds)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = hidden == pooled[text_idx, N_HIDDEN:]
        grad_max = grad_max / np.add.reduceat(
            is_max, chunks.bounds[:-1], dtype=np.int64
        )
        grad_hidden = (
            (grad_mean / counts[:, None])[text_idx] + is_max * grad_max[text_idx]
        ) * (hidden > 0)
        grad_features = grad_hidden @ self.hidden.T

        # First accumulate gradients for a table of contributions indexed by (position, byte, filter).
        table_idx = (windows + 256 * np.arange(WIDTH)) * N_FILTERS + np.arange(
            N_FILTERS
        )[:, None]
        grad_table = np.bincount(
            table_idx.ravel(), np.repeat(grad_features, WIDTH), WIDTH * 256 * N_FILTERS
        )
        grad_table = grad_table.reshape(WIDTH, 256, N_FILTERS)
        return ByteNetwork(
            embedding=(grad_table @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=self.embedding.T @ grad_table,
            filter_bias=grad_features.sum(axis=0),
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _activations(self, block: np.ndarray) -> np.ndarray:
        """Compute convolution activations, indexed by ``[phase, chunk, step, filter]``.

        Each window starts at offset ``phase + WIDTH * step`` in its chunk. Windows with the same
        phase are contiguous, so they can be reshaped into a matrix without copying.
        """
        n_steps = STRIDE // WIDTH + 1
        row_size = WIDTH * N_CHANNELS
        padded = np.zeros((len(block) + 1, n_steps * WIDTH), np.uint8)
        padded[:-1, :CHUNK_LENGTH] = block
        embedded = self.embedding.take(padded, axis=0).ravel()
        result = np.empty((WIDTH, len(block) * n_steps, N_FILTERS), embedded.dtype)
        for phase, rows in enumerate(result):
            windows = embedded[phase * N_CHANNELS :][: len(rows) * row_size].reshape(
                -1, row_size
            )
            np.matmul(windows, self.filters.reshape(row_size, N_FILTERS), out=rows)
        return result.reshape(WIDTH, len(block), n_steps, N_FILTERS)[:, :, :-1]

    def _best_windows(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per chunk and the byte window that produced it."""
        activations = self._activations(block)
        chunk_idx = np.arange(len(block))[:, None]
        filter_idx = np.arange(N_FILTERS)
        best_step = activations.max(axis=0).argmax(axis=1)
        phase_activations = activations[:, chunk_idx, best_step, filter_idx]
        starts = phase_activations.argmax(axis=0) + WIDTH * best_step
        return (
            phase_activations.max(axis=0),
            block[chunk_idx[..., None], starts[..., None] + np.arange(WIDTH)],
        )

    def _combine(
        self, max_activations: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the layers after the convolution.

        Returns features and hidden activations per chunk, then pooled activations and logits per text.
        """
        features = max_activations.astype(np.float64) + self.filter_bias
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        means = np.add.reduceat(hidden, bounds[:-1]) / np.diff(bounds)[:, None]
        pooled = np.hstack((means, np.maximum.reduceat(hidden, bounds[:-1])))
        return (
            features,
            hidden,
            pooled,
            (pooled * self.output).sum(axis=1) + self.output_bias,
        )


def _split_into_blocks(chunks: Chunks) -> list[np.ndarray]:
    return np.split(chunks.data, range(BLOCK_CHUNKS, len(chunks.data), BLOCK_CHUNKS))
