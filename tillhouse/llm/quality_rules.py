"""Text quality filtering: count-based heuristics combined with a trained classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import to_byte_buffer, map_texts, to_struct_array
from tillhouse.llm.ngram_classifier import NgramClassifier
from tillhouse.llm.rows import with_struct_fields
from tillhouse.llm.words import Words, split_words, window_hashes, same_text_mask

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

VERDICT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Thresholds:
    """Inclusive quality thresholds: a text exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def apply_rules(
    docs_df: DataFrame,
    classifier: NgramClassifier,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags in one pass over the full texts, without a shuffle.

    - ``n_words``, ``word_chars``: number of whitespace-delimited words and their total code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``probability``: the classifier's calibrated probability that the text is high quality.
    - ``kept``: whether the base rules pass and the probability meets its threshold.

    Null text is treated as empty: its counts are zero and it fails. Existing columns with these
    names are replaced; all others pass through, including nulls. Duplicate rows get the same result.
    """
    return with_struct_fields(docs_df, verdict("text", classifier, thresholds))


def keep_passing(
    docs_df: DataFrame,
    classifier: NgramClassifier,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Filter to the rows that :func:`apply_rules` marks as ``kept``, leaving columns unchanged."""
    return docs_df.filter(verdict("text", classifier, thresholds)["kept"])


def verdict(
    text: Column | str, classifier: NgramClassifier, thresholds: Thresholds
) -> Column:
    """Evaluate the quality rules and return a struct column with schema ``VERDICT_FIELDS``."""

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        repeat_counts = _count_repeated_words(words)
        base_failed = words.counts < thresholds.min_words
        base_failed |= (
            100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        )
        probability = classifier.probabilities(texts)
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.total(pc.utf8_length(words.words).to_numpy()),
            n_symbols=_count_symbols(texts),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & (probability >= thresholds.min_probability),
            probability=probability,
        )

    return map_texts(text, evaluate_batch, VERDICT_FIELDS, chunk_bytes=256 * 1024)


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    keys = np.sort((text_indices << 32) | line_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    *_, ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(same_text_mask(words.owners, REPEAT_WINDOW))
    per_text_keys = ngram_hashes[starts] + words.owners[starts].astype(np.uint64)
    _, inverse, occurrences = np.unique(
        per_text_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[occurrences[inverse] > 1]
    is_covered = np.zeros(len(words.owners), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.total(is_covered)
