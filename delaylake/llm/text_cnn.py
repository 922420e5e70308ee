"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): hashed word embeddings, filters of several widths, and max pooling.

Each word vector concatenates three rows of one embedding table: two for the word, to tolerate a hash
collision in either, and one for its stem, so that unseen inflections are recognised.

Max pooling backpropagates to one position per filter, so a randomly initialised model would rarely find
the few words that determine a long text's label. The first embedding dimension is therefore computed from
counts instead of by gradient descent: it is a conservative estimate of the row's log odds ratio for label 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from delaylake.llm.arrays import (
    hash_to_bucket,
    distinct,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from delaylake.llm.batches import iter_slices
from delaylake.llm.optimiser import Adam, shuffled_batches, sigmoid
from delaylake.llm.words import ALPHANUMERIC, Words, span_hashes

_LOOKUPS = 3
_STEM_BYTES = 5
_PADDING_ROW = 0

# Texts are split into overlapping passages, which are convolved in fixed-size blocks.
_PASSAGE_WORDS = 64
_BLOCK_PASSAGES = 64

# Z-score for the lower confidence bound on each embedding row's positive rate.
_CAUTION = 2.0
_MIN_TRAINING_TEXTS = 20

# Initially every filter outputs the largest log odds ratio, which enters the logit with this weight.
_INITIAL_GAIN = 2.0
_BATCH_TEXTS = 32
_MIN_STEPS = 50


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: the embedding table size and the number of ``filters`` for each of the ``widths``."""

    table_rows: int = 2**20
    row_size: int = 4
    widths: Sequence[int] = (1, 2, 3)
    filters: int = 8


class TextCNN:
    """Predicts the probability of label 1 for a text. An untrained model always predicts 0."""

    def __init__(self, shape: NetworkShape = NetworkShape(), seed: int = 0) -> None:
        self._shape = shape
        self._random = np.random.default_rng(seed)
        self.table = np.zeros((shape.table_rows, shape.row_size), np.float32)
        # One kernel per width, with shape (filters, width, word vector size).
        kernel_shapes = [
            (shape.filters, width, _LOOKUPS * shape.row_size) for width in shape.widths
        ]
        self.kernels = [
            self._random.normal(0, 0.1, size).astype(np.float32)
            for size in kernel_shapes
        ]
        for kernel in self.kernels:
            kernel[:, 0, :: shape.row_size] += 1 / _LOOKUPS
        n_filters = shape.filters * len(shape.widths)
        self.filter_biases = np.zeros(n_filters, np.float32)
        self.output_weights = np.full(n_filters, _INITIAL_GAIN / n_filters, np.float32)
        self.output_bias = np.full(1, -np.inf, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        passages, offsets = self._passages(*self._table_rows(texts))
        blocks = (
            passages[start : start + _BLOCK_PASSAGES]
            for start in range(0, len(passages), _BLOCK_PASSAGES)
        )
        pooled = np.hstack(
            [self._convolve(self._vectors(block)).max(axis=1) for block in blocks]
        )
        return sigmoid(
            self._logits(np.maximum.reduceat(pooled, offsets[:-1], axis=1).T)[0].astype(
                np.float64
            )
        )

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 4) -> TextCNN:
        """Train on texts and their boolean labels for ``epochs`` epochs."""
        if labels.all() or not labels.any():
            self.output_bias[:] = np.inf if labels.any() else -np.inf
            return self
        rows, counts = map(
            np.concatenate,
            zip(
                *(self._table_rows(texts[part]) for part in iter_slices(texts)),
                strict=True,
            ),
        )
        offsets = lengths_to_offsets(counts)
        leave_one_out_log_odds = self._start_table(rows, offsets, labels)
        self.output_bias[:] = np.log(_positive_odds(labels)) - _INITIAL_GAIN

        dense_params = [
            *self.kernels,
            self.filter_biases,
            self.output_weights,
            self.output_bias,
        ]
        optimisers = [Adam(params, rate=0.01) for params in dense_params]
        n_steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH_TEXTS)
        for batch in shuffled_batches(len(labels), _BATCH_TEXTS, n_steps, self._random):
            passages, passage_offsets = self._passages(
                rows[concat_ranges(offsets[batch], counts[batch])], counts[batch]
            )
            vectors = self._vectors(passages)
            passage_labels = np.repeat(labels[batch], np.diff(passage_offsets)).astype(
                np.intp
            )
            vectors[:, :, :: self._shape.row_size] = leave_one_out_log_odds[
                passage_labels[:, None, None], passages
            ]
            gradients, table_rows, row_gradients = self.gradients(
                passages, passage_offsets, vectors, labels[batch]
            )
            for optimiser, gradient in zip(optimisers, gradients, strict=True):
                optimiser.step(gradient)
            np.subtract.at(self.table[:, 1:], table_rows, row_gradients[:, 1:])
            self.table[_PADDING_ROW] = 0
        return self

    def gradients(
        self,
        passages: np.ndarray,
        offsets: np.ndarray,
        vectors: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss. Return dense gradients, embedding row indices and row gradients."""
        feature_maps = self._convolve(vectors)
        pooled = feature_maps.max(axis=1)
        argmax_passages = np.stack(
            [
                start + pooled[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        filter_ids = np.arange(len(pooled))
        argmax_positions = feature_maps[filter_ids, :, argmax_passages].argmax(axis=2)
        logits, hidden = self._logits(pooled[filter_ids, argmax_passages])

        errors = (sigmoid(logits) - labels) / len(labels)
        filter_errors = errors[:, None] * self.output_weights * (hidden > 0)
        kernel_gradients = []
        table_rows = []
        row_gradients = []
        for kernel, channels in zip(
            self.kernels, filter_ids.reshape(len(self.kernels), -1), strict=True
        ):
            windows = argmax_passages[:, channels, None], argmax_positions[
                :, channels, None
            ] + np.arange(kernel.shape[1])
            kernel_gradients.append(
                np.einsum("tf,tfwd->fwd", filter_errors[:, channels], vectors[windows])
            )
            table_rows.append(passages[windows].ravel())
            row_gradients.append(
                (filter_errors[:, channels, None, None] * kernel).reshape(
                    -1, self._shape.row_size
                )
            )
        dense_gradients = [
            *kernel_gradients,
            filter_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return (
            dense_gradients,
            np.concatenate(table_rows),
            np.concatenate(row_gradients),
        )

    def _start_table(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Initialise the embedding table and return its first column with one negative or one positive text left out.

        Leave-one-out counts prevent target leakage: a training text is encoded just like an unseen one.
        """
        doc_freqs = np.zeros((2, len(self.table)), np.float32)
        for label, (start, end) in zip(labels, pairwise(offsets), strict=True):
            doc_freqs[int(label), distinct(rows[start:end].ravel())] += 1

        def estimate_log_odds_ratio(left_out: tuple[int, int]) -> np.ndarray:
            negative, positive = np.maximum(
                doc_freqs - np.float32(left_out)[:, None], 0
            )
            # Use the lower bound of the Wilson score interval.
            margin = _CAUTION * np.sqrt(
                positive * negative / np.maximum(positive + negative, 1)
                + _CAUTION**2 / 4
            )
            odds = (positive + _CAUTION**2 / 2 - margin) / (
                negative + _CAUTION**2 / 2 + margin
            )
            return np.log(np.maximum(odds / _positive_odds(labels), 1))

        # Randomly initialise rows with enough training texts. Other rows' weights stay zero until they get a gradient.
        is_frequent = doc_freqs.sum(axis=0) >= _MIN_TRAINING_TEXTS
        self.table[is_frequent] = self._random.normal(
            0, 0.1, (is_frequent.sum(), self._shape.row_size)
        )
        self.table[:, 0] = estimate_log_odds_ratio((0, 0))
        return np.stack(
            [estimate_log_odds_ratio((1, 0)), estimate_log_odds_ratio((0, 1))]
        )

    def _table_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of each word and the word count of each text."""
        words = Words.find(texts, ALPHANUMERIC, lower=True)
        word_hashes = words.hashes()
        stem_hashes = span_hashes(
            words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        hashes = np.stack([word_hashes, word_hashes << 32, mix64(stem_hashes)], axis=1)
        return (1 + hash_to_bucket(hashes, len(self.table) - 1)).astype(
            np.int32
        ), words.counts

    def _passages(
        self, rows: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices with shape (passages, words, lookups) and each text's passage offset.

        Passages overlap so that no window is missed, and every text ends in a window of padding.
        """
        length = _PASSAGE_WORDS + max(self._shape.widths) - 1
        passage_counts = word_counts // _PASSAGE_WORDS + 1
        padded_offsets = lengths_to_offsets(passage_counts * length)
        padded = np.full((padded_offsets[-1], _LOOKUPS), _PADDING_ROW, np.int32)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = rows
        starts = (
            padded_offsets[parent_indices(passage_counts)]
            + concat_ranges(0, passage_counts) * _PASSAGE_WORDS
        )
        return padded.take(
            starts[:, None] + np.arange(length), axis=0
        ), lengths_to_offsets(passage_counts)

    def _vectors(self, passages: np.ndarray) -> np.ndarray:
        return self.table.take(passages, axis=0).reshape(*passages.shape[:2], -1)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the feature maps, with shape (filters, positions, passages)."""
        n_passages = len(vectors)
        by_position = np.ascontiguousarray(vectors.transpose(2, 1, 0)).reshape(
            vectors.shape[2], -1
        )
        feature_maps = np.zeros(
            (len(self.kernels), self._shape.filters, _PASSAGE_WORDS * n_passages),
            vectors.dtype,
        )
        for kernel, feature_map in zip(self.kernels, feature_maps, strict=True):
            for offset in range(kernel.shape[1]):
                feature_map += (
                    kernel[:, offset]
                    @ by_position[
                        :, offset * n_passages : (offset + _PASSAGE_WORDS) * n_passages
                    ]
                )
        return feature_maps.reshape(-1, _PASSAGE_WORDS, n_passages)

    def _logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return hidden @ self.output_weights + self.output_bias, hidden


def _positive_odds(labels: np.ndarray) -> float:
    return int(labels.sum()) / int((~labels).sum())
