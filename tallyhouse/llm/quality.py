"""Document quality classification with a byte-level convolutional neural network.

Each text's UTF-8 bytes are split into overlapping chunks that cover the whole text. Each chunk is
embedded, convolved, max-pooled and passed through a hidden layer. The hidden activations are then
mean- and max-pooled across chunks to produce one probability per text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import sizes_to_offsets
from tallyhouse.llm.training import (
    fit_in_task,
    sample_labelled_docs,
    prior_log_odds,
    sigmoid,
)
from tallyhouse.operators.staging import temporary_stages

#: The overlap exceeds the filter width, so every filter-sized window lies fully within some chunk.
CHUNK_BYTES, CHUNK_STRIDE = 128, 116
EMBEDDING_SIZE = 8
FILTER_WIDTH = 6
FILTERS = 32
HIDDEN_UNITS = 16

_PADDING = 256
_CHUNK_BATCH_SIZE = 32

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityNetwork:
    """A trained classifier. Score a DataFrame with :func:`tallyhouse.llm.training.with_scores`."""

    weights: Weights

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: self.probabilities(texts.to_pylist())

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return the probability that each text is high quality. Empty texts are scored as padding."""
        chunks, offsets = _stack_chunks([_chunk_text(text or "") for text in texts])
        pooled = [
            _convolve(self.weights, batch).max(axis=0)
            for batch in _batch_chunks(chunks)
        ]
        *_, logits = _forward_head(self.weights, np.concatenate(pooled), offsets)
        return sigmoid(logits.astype(np.float64))


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 12 << 20
) -> QualityNetwork:
    """Train a network on a sample of the ``docs`` whose ``doc_id`` has a ``label`` (1 = high quality).

    ``max_rows`` and ``max_bytes`` limit the sample; see :func:`sample_labelled_docs` for exclusions.
    """
    with temporary_stages():
        return fit_in_task(
            sample_labelled_docs(docs, labels, max_rows, max_bytes), fit_network
        )


def fit_network(
    texts: Sequence[str],
    labels: np.ndarray,
    steps: int = 300,
    batch_size: int = 16,
    seed: int = 0,
) -> QualityNetwork:
    """Minimize log loss with Adam on class-balanced mini-batches.

    If either class has no examples, the model predicts the smoothed class prior for every text.
    """
    rng = np.random.default_rng(seed)
    weights = _initial_weights(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output_bias"] += prior_log_odds(labels)
        return QualityNetwork(weights)

    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, batch_size // 2) for rows in class_indices]
        )
        chunks, offsets = _stack_chunks([_chunk_text(texts[row]) for row in batch])
        lr = (
            0.01
            * min(1, 2 * (1 - step / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in _gradients(
            weights, chunks, offsets, labels[batch]
        ).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return QualityNetwork(weights)


def _initial_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    return {
        "embedding": sample_normal(_PADDING + 1, EMBEDDING_SIZE, 0.5),
        "filters": sample_normal(fan_in, FILTERS, fan_in**-0.5),
        "hidden": sample_normal(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
        "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
        "output": np.zeros(2 * HIDDEN_UNITS, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _chunk_text(text: str) -> np.ndarray:
    """Return one row of byte values per chunk. The last chunk is aligned to the end of the text."""
    values = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
    if len(values) < CHUNK_BYTES:
        return np.pad(values, (0, CHUNK_BYTES - len(values)), constant_values=_PADDING)[
            None
        ]
    last_start = len(values) - CHUNK_BYTES
    starts = np.minimum(
        np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start
    )
    return values[starts[:, None] + np.arange(CHUNK_BYTES)]


def _stack_chunks(text_chunks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(text_chunks), sizes_to_offsets(
        [len(chunks) for chunks in text_chunks]
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into small batches so that their feature maps fit in the CPU cache."""
    return [
        chunks[i : i + _CHUNK_BATCH_SIZE]
        for i in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Embed and convolve the chunks, returning feature maps indexed by (position, chunk, filter)."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(weights["filters"]), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    by_position = windows.transpose(1, 0, 2).reshape(-1, windows.shape[2])
    return (by_position @ weights["filters"]).reshape(-1, len(chunks), FILTERS)


def _forward_head(
    weights: Weights, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, and the pooled features and logit per text."""
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
    text_features = np.hstack([means, np.maximum.reduceat(hidden, offsets[:-1])])
    return (
        hidden,
        text_features,
        text_features @ weights["output"] + weights["output_bias"],
    )


def _gradients(
    weights: Weights, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss. Max pooling backpropagates only through the maximum."""
    feature_maps = [_convolve(weights, batch) for batch in _batch_chunks(chunks)]
    pooled = np.concatenate([batch.max(axis=0) for batch in feature_maps])
    max_indices = np.concatenate([batch.argmax(axis=0) for batch in feature_maps])
    hidden, text_features, logits = _forward_head(weights, pooled, offsets)

    counts = np.diff(offsets)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    w_mean, w_max = np.split(weights["output"], 2)
    is_max = hidden == text_features[text_idx, HIDDEN_UNITS:]
    max_share = is_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)[text_idx]
    grad_hidden = grad_logits[text_idx, None] * (
        w_mean / counts[text_idx, None] + w_max * max_share
    )
    grad_preactivation = (grad_hidden * (1 - hidden**2)).astype(pooled.dtype)
    grad_pooled = weights["hidden"] @ grad_preactivation.T

    # The convolution is linear in its one-hot input bytes, so sum gradients by filter, tap and byte.
    windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        np.arange(len(chunks)), max_indices.T
    ]
    vocab_size = len(weights["embedding"])
    bins = (
        np.arange(FILTERS * FILTER_WIDTH).reshape(FILTERS, 1, FILTER_WIDTH) * vocab_size
        + windows
    )
    sums = np.bincount(
        bins.ravel(),
        grad_pooled.repeat(FILTER_WIDTH),
        FILTERS * FILTER_WIDTH * vocab_size,
    )
    sums = sums.reshape(-1, vocab_size)
    return {
        "embedding": sums.T @ weights["filters"].T.reshape(-1, EMBEDDING_SIZE),
        "filters": (sums @ weights["embedding"]).reshape(FILTERS, -1).T,
        "hidden": pooled.T @ grad_preactivation,
        "hidden_bias": grad_preactivation.sum(axis=0),
        "output": text_features.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }
