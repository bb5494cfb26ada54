"""A text quality classifier based on two compression dictionaries.

One Zstandard dictionary is trained on good text and one on bad. A text is compressed with both,
and the difference of the two sizes, divided by their sum, indicates which class it resembles.
Highly repetitive text benefits from neither dictionary, so its difference is near zero regardless
of content; calibration therefore also uses the compression ratio without a dictionary.

In a long text, the compressor's own history eventually makes the dictionary irrelevant. Texts are
therefore compressed in short, equally weighted segments.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.training import Calibration, Sample, cross_calibrate

THRESHOLD = 0.5


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes
    level: int
    segment_bytes: int

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Return compressors using the bad dictionary, the good dictionary, and no dictionary."""
        return [
            zstandard.ZstdCompressor(
                self.level, zstandard.ZstdCompressionDict(content), write_dict_id=False
            )
            for content in (self.bad, self.good, b"")
        ]

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's normalised size difference and no-dictionary compressed/raw ratio."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        bad, good, baseline = [
            np.array([self._compressed_size(text, compressor) for text in raw])
            for compressor in self.compressors()
        ]
        raw_sizes = np.array([max(len(text), 1) for text in raw])
        return np.column_stack(
            [(bad - good) / (bad + good), np.minimum(baseline / raw_sizes, 1)]
        )

    def _compressed_size(
        self, text: bytes, compressor: zstandard.ZstdCompressor
    ) -> int:
        n_segments = max(1, round(len(text) / self.segment_bytes))
        offsets = [len(text) * i // n_segments for i in range(n_segments + 1)]
        return sum(
            len(compressor.compress(text[start:stop]))
            for start, stop in pairwise(offsets)
        )


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.calibration(self.dictionaries.margins(texts)))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability (0 to 1) that the full text is good. Null is scored as empty."""
        return map_texts(text, self.probabilities, "double")


def fit_classifier(
    sample: Sample,
    dictionary_bytes: int = 256 * 1024,
    level: int = 3,
    segment_bytes: int = 1024,
) -> CompressionClassifier:
    """Train both dictionaries on the sample, and calibrate on out-of-fold margins."""

    def fit_dictionaries(indices: np.ndarray) -> CompressionDictionaries:
        class_texts = [
            sample.texts.take(indices[sample.labels[indices] == label])
            for label in (0, 1)
        ]
        bad, good = [
            _train_dictionary(texts, dictionary_bytes, level) for texts in class_texts
        ]
        return CompressionDictionaries(bad, good, level, segment_bytes)

    def compute_held_out_margins(
        train_idx: np.ndarray, test_idx: np.ndarray
    ) -> np.ndarray:
        return fit_dictionaries(train_idx).margins(sample.texts.take(test_idx))

    dictionaries = fit_dictionaries(np.arange(len(sample.labels)))
    return CompressionClassifier(
        dictionaries, cross_calibrate(sample, compute_held_out_margins)
    )


def _train_dictionary(texts: pa.Array, size: int, level: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    raw = [text for text in texts.cast(pa.large_binary()).to_pylist() if text]
    try:
        dictionary = zstandard.train_dictionary(
            size, raw, k=256, d=6, split_point=1.0, level=level
        )
    except zstandard.ZstdError:
        return b"\n".join(raw)[-size:]
    return dictionary.as_bytes()


def classify(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score`` >= 0.5) to every row, without a shuffle.

    Each row is scored only on its text, however long, so duplicate rows get equal scores, and
    nulls in other columns are preserved. Existing columns with these two names are replaced.
    """
    scored = docs.withColumn("score", classifier.score())
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Keep the rows that :func:`classify` predicts to be good, leaving their columns unchanged."""
    return docs.filter(classifier.score() >= THRESHOLD)
