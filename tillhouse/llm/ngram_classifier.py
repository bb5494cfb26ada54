"""Logistic regression on hashed word and character n-grams.

Each text is an L2-normalised vector of word unigram, word bigram and character trigram counts,
hashed into a fixed number of buckets. Case and punctuation are preserved as they carry signal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import to_byte_buffer, iter_chunks
from tillhouse.llm.training import Calibration, Sample, cross_calibrate, sigmoid
from tillhouse.llm.words import (
    GOLDEN_RATIO_64,
    split_words,
    window_hashes,
    same_text_mask,
)

# Small enough for one chunk's arrays to fit in the CPU cache.
_FEATURE_CHUNK_BYTES = 128 * 1024

# Sparse feature vector for one text: (bucket indices, values).
Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Features:
    bits: int = 18
    word_widths: tuple[int, ...] = (1, 2)
    character_widths: tuple[int, ...] = (3,)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and value of every non-zero feature, sorted by text."""
        words = split_words(texts)
        code_points, char_text_indices = _code_points(texts)
        keys = [
            *self._cells(words.hashes(), words.owners, self.word_widths),
            *self._cells(code_points, char_text_indices, self.character_widths),
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices = keys >> self.bits
        norms = np.sqrt(np.bincount(text_indices, counts * counts))
        return text_indices, keys & ((1 << self.bits) - 1), counts / norms[text_indices]

    def _cells(
        self, hashes: np.ndarray, text_indices: np.ndarray, widths: tuple[int, ...]
    ):
        """For each width, yield every n-gram's text index and bucket packed into one integer."""
        for width, ngram_hashes in enumerate(
            window_hashes(hashes, max(widths)), start=1
        ):
            if width in widths:
                buckets = (
                    (ngram_hashes * GOLDEN_RATIO_64) >> np.uint64(64 - self.bits)
                ).view(np.int64)
                keys = (text_indices[: len(ngram_hashes)] << self.bits) | buckets
                yield keys[same_text_mask(text_indices, width)]


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return np.frombuffer(utf32_bytes, "<u4").astype(np.uint64), text_indices


@dataclass(frozen=True)
class NgramClassifier:
    features: Features
    weights: np.ndarray
    bias: float
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        margins = np.full(len(texts), self.bias)
        for chunk in iter_chunks(texts, _FEATURE_CHUNK_BYTES):
            text_indices, buckets, values = self.features.of(texts[chunk])
            products = self.weights[buckets] * values
            margins[chunk] += np.bincount(
                text_indices, products, minlength=chunk.stop - chunk.start
            )
        return self.calibration(margins[:, None])


def fit_ngram_classifier(
    sample: Sample, features: Features = Features(), epochs: int = 8, step: float = 2.0
) -> NgramClassifier:
    """Fit with seeded stochastic gradient descent, and calibrate on out-of-fold predictions."""
    vectors = _vectorize(sample.texts, features)

    def fit_sgd(rows: np.ndarray) -> tuple[np.ndarray, float]:
        weights, bias = np.zeros(1 << features.bits), 0.0
        shuffled_rows = np.random.default_rng(0).permutation(np.tile(rows, epochs))
        for row, learning_rate in zip(
            shuffled_rows, np.linspace(step, 0, len(shuffled_rows))
        ):
            buckets, values = vectors[row]
            update = learning_rate * (
                sample.labels[row] - sigmoid((weights[buckets] * values).sum() + bias)
            )
            weights[buckets] += update * values
            bias += update
        return weights, float(bias)

    def predict_held_out_margins(
        train_rows: np.ndarray, held_out_rows: np.ndarray
    ) -> np.ndarray:
        weights, bias = fit_sgd(train_rows)
        held_out = [vectors[row] for row in held_out_rows]
        return np.array(
            [[(weights[buckets] * values).sum() + bias] for buckets, values in held_out]
        )

    weights, bias = fit_sgd(np.arange(len(vectors)))
    calibration = cross_calibrate(sample, predict_held_out_margins)
    return NgramClassifier(features, weights.astype(np.float32), bias, calibration)


def _vectorize(texts: pa.Array, features: Features) -> list[Vector]:
    vectors = []
    for chunk in iter_chunks(texts, _FEATURE_CHUNK_BYTES):
        text_indices, buckets, values = features.of(texts[chunk])
        split_points = np.searchsorted(
            text_indices, np.arange(1, chunk.stop - chunk.start)
        )
        downcast_columns = buckets.astype(np.int32), values.astype(np.float32)
        vectors += zip(*[np.split(column, split_points) for column in downcast_columns])
    return vectors
