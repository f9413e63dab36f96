"""A small byte-level convolutional network for text classification, with backpropagation and training in NumPy.

Each text is split into overlapping chunks. The bytes of a chunk are embedded, convolved, max-pooled per filter and
passed through a hidden layer. A document is represented by max and mean pooling over its chunks, which captures both
a single bad passage and the proportion of such passages. A logistic output unit gives the document's probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sector_uptake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    positions_within_runs,
)
from sector_uptake.llm.texts import utf8_bytes

WIDTH, DIMENSIONS, FILTERS, HIDDEN = 6, 8, 32, 32
# Chunks start one stride apart and overlap by the filter width, so every window is fully contained in some chunk.
STRIDE = 8 * WIDTH
CHUNK = STRIDE + WIDTH
# Padding symbol for texts shorter than one chunk.
PADDING = 256
# Weight quantization step. It makes convolutions exact in float32, so activations don't depend on batch or machine.
_STEP = 1 / 128
# On typical text, a filter's maximum activation is about this multiple of its norm. With that baseline subtracted, a
# repetitive chunk scores low on all filters at once, which the network can learn from few examples.
USUAL_PEAK = 1.15
_CHUNKS_PER_BATCH = 128


class Chunks(NamedTuple):
    """Concatenated text bytes, each chunk's start offset and text end offset, and the chunk count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Chunk each text, aligning the last chunk with its end. An empty text yields one chunk of padding."""
        data, offsets = utf8_bytes(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK, 0)
        counts = 1 + -(-max_starts // STRIDE)
        text_ids = sizes_to_run_ids(counts)
        starts = offsets[text_ids] + np.minimum(
            positions_within_runs(counts) * STRIDE, max_starts[text_ids]
        )
        return cls(
            data if len(data) else np.zeros(1, np.uint8),
            starts,
            offsets[text_ids + 1],
            counts,
        )

    def symbols(self, positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.where(
            positions < ends, self.data.take(positions, mode="clip"), np.int16(PADDING)
        )


class Network(NamedTuple):
    """Network weights. The same structure also holds their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def drawn(cls, rng: np.random.Generator) -> Network:
        """Return a randomly initialized network that outputs a logit of 0 for every text."""
        fan_in = WIDTH * DIMENSIONS
        embedding = rng.normal(0, 0.5, (PADDING + 1, DIMENSIONS))
        layers = rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)), rng.normal(
            0, FILTERS**-0.5, (FILTERS, HIDDEN)
        )
        return cls(
            embedding, *layers, np.zeros(HIDDEN), np.zeros(2 * HIDDEN), np.zeros(())
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        chunks = Chunks.of(texts)
        doc_features = _max_mean_pool(
            self._hidden(self._pooled(chunks)[0]), chunks.counts
        )
        return (doc_features * self.output).sum(axis=1) + self.bias

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean log loss. Max pooling backpropagates only through the argmax window."""
        chunks = Chunks.of(texts)
        pooled, argmax_offsets = self._pooled(chunks, with_winners=True)
        hidden = self._hidden(pooled)
        text_ids = sizes_to_run_ids(chunks.counts)
        doc_features = _max_mean_pool(hidden, chunks.counts)
        grad_logits = (
            probability(doc_features @ self.output + self.bias) - labels
        ) / len(labels)

        is_max = hidden == doc_features[text_ids, :HIDDEN]
        max_share = (
            is_max
            / np.add.reduceat(is_max, sizes_to_offsets(chunks.counts)[:-1])[text_ids]
        )
        output_weights = (
            max_share * self.output[:HIDDEN]
            + self.output[HIDDEN:] / chunks.counts[text_ids, None]
        )
        grad_hidden = grad_logits[text_ids, None] * output_weights * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # The convolution is linear, so it is enough to accumulate gradients per symbol and filter position.
        positions = (chunks.starts[:, None] + argmax_offsets)[:, :, None] + np.arange(
            WIDTH
        )
        slots = chunks.symbols(positions, chunks.ends[:, None, None]).astype(
            np.int64
        ) * WIDTH + np.arange(WIDTH)
        flat_indices = slots * FILTERS + np.arange(FILTERS)[:, None]
        grad_symbols = np.bincount(
            flat_indices.ravel(),
            grad_pooled.repeat(WIDTH),
            (PADDING + 1) * WIDTH * FILTERS,
        )
        grad_symbols = grad_symbols.reshape(PADDING + 1, WIDTH, FILTERS)
        grad_baseline = (
            USUAL_PEAK
            * grad_pooled.sum(axis=0)
            * self.filters
            / np.linalg.norm(self.filters, axis=0)
        )
        return Network(
            np.einsum(
                "swf,wdf->sd",
                grad_symbols,
                self.filters.reshape(WIDTH, DIMENSIONS, FILTERS),
            ),
            np.einsum("swf,sd->wdf", grad_symbols, self.embedding).reshape(
                self.filters.shape
            )
            - grad_baseline,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ doc_features,
            grad_logits.sum(),
        )

    def _pooled(
        self, chunks: Chunks, with_winners: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per chunk, minus its baseline, and optionally the argmax offsets.

        Windows that start ``WIDTH`` apart are contiguous in memory, so each phase is a single matmul with no copy.
        """
        embedding = self.embedding.astype(np.float32)
        filters = self.filters.astype(np.float32)
        pooled = np.empty((len(chunks.starts), FILTERS))
        argmax_offsets = np.empty(pooled.shape if with_winners else 0, np.int64)
        for start in range(0, len(pooled), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            positions = chunks.starts[batch, None] + np.arange(CHUNK)
            symbols = np.append(
                chunks.symbols(positions, chunks.ends[batch, None]), [PADDING] * WIDTH
            )
            vectors = embedding.take(symbols, axis=0)
            size = positions.size
            conv_out = np.empty((WIDTH, size // WIDTH, FILTERS), np.float32)
            for phase in range(WIDTH):
                np.matmul(
                    vectors[phase : phase + size].reshape(-1, WIDTH * DIMENSIONS),
                    filters,
                    out=conv_out[phase],
                )
            conv_out = conv_out.reshape(WIDTH, len(positions), CHUNK // WIDTH, FILTERS)
            # Mask the last window of every phase but the first, as it extends into the next chunk.
            conv_out[1:, :, -1] = -np.inf
            window_max = conv_out.max(axis=0)
            pooled[batch] = window_max.max(axis=1)
            if with_winners:
                windows = window_max.argmax(axis=1)
                phases = np.take_along_axis(conv_out, windows[None, :, None], axis=2)[
                    :, :, 0
                ].argmax(axis=0)
                argmax_offsets[batch] = windows * WIDTH + phases
        return pooled - USUAL_PEAK * np.linalg.norm(filters, axis=0), argmax_offsets

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def probability(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _max_mean_pool(hidden: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = sizes_to_offsets(counts)[:-1]
    return np.hstack(
        [
            np.maximum.reduceat(hidden, starts),
            np.add.reduceat(hidden, starts) / counts[:, None],
        ]
    )


def train(
    class_texts: Sequence[pa.Array],
    steps: int,
    seed: int,
    batch_size: int = 16,
    lr: float = 0.01,
) -> Network:
    """Train with Adam on class-balanced batches. ``class_texts`` holds the texts for label 0, then for label 1.

    Short texts are oversampled in both classes, since they are harder to classify and cheaper to process.
    """
    rng = np.random.default_rng(seed)
    sample_weights = [1 / Chunks.of(texts).counts for texts in class_texts]
    samples = [
        rng.choice(len(w), (steps, batch_size // 2), p=w / w.sum())
        for w in sample_weights
    ]
    network = Network.drawn(rng)
    labels = np.repeat([0.0, 1.0], batch_size // 2)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = pa.concat_arrays(
            [
                texts.take(indices[step - 1])
                for texts, indices in zip(class_texts, samples)
            ]
        )
        step_size = (
            lr
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, exp_avg, exp_avg_sq, grad in zip(
            network, exp_avgs, exp_avg_sqs, network.gradient(batch, labels)
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return Network(*(np.round(weights / _STEP) * _STEP for weights in network))
