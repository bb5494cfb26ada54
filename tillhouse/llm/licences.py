"""Licence detection using a positional index of rare words.

For each template, the words that are rarest in the corpus are indexed with their offsets. Two more
words are indexed than a match may omit, so every match contains at least two of them. Each
occurrence of an indexed word in a text implies a start position for its template. The template is
compared with the text and checked for its key phrases only where two postings agree on a start.

Word rarity affects only the cost of a scan, never its results.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    map_texts,
    to_struct_array,
)
from tillhouse.llm.licence_templates import TEMPLATES, LicenceTemplate
from tillhouse.llm.rows import with_struct_fields
from tillhouse.llm.words import Words, split_words

SCAN_SCHEMA = (
    "n_words long, "
    "matches array<struct<template int, label string, start long, stop long, coverage double>>"
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_OOV_ID = -1
_CELLS_PER_COMPARISON = 2**20


def tokenize_licence_texts(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lower-casing A-Z."""
    data, offsets = to_byte_buffer(texts)
    return split_words(
        from_byte_buffer(
            data.tobytes().translate(_NORMALISATION_TABLE), offsets, pa.string()
        )
    )


def _tokenize_text(text: str) -> list[str]:
    return re.findall("[^ ]+", text.encode().translate(_NORMALISATION_TABLE).decode())


def _word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.words, value_set=vocabulary).fill_null(_OOV_ID).to_numpy()


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's word ids, key phrase spans and rare word offsets."""

    label: str
    ids: np.ndarray
    key_spans: list[slice]
    rare_places: list[int]
    min_words: int
    slack: int

    def candidates(
        self, occurrences: dict[int, np.ndarray], words: Words
    ) -> np.ndarray:
        """Return (text index, start) rows on which at least two postings agree within the slack."""
        postings = [occurrences[self.ids[offset]] for offset in self.rare_places]
        starts = np.concatenate(
            [
                positions - offset
                for positions, offset in zip(postings, self.rare_places)
            ]
        )
        votes = np.column_stack([words.owners[np.concatenate(postings)], starts])[
            np.argsort(starts)
        ]
        if self.min_words > 1:
            agreeing = np.flatnonzero(np.diff(votes[:, 1]) <= 2 * self.slack)
            votes = votes[np.union1d(agreeing, agreeing + 1)]
        shifted = [votes + (0, shift) for shift in range(-self.slack, self.slack + 1)]
        return np.unique(np.concatenate(shifted), axis=0)

    def verified(
        self, candidates: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (text index, start, words matched, words at exact position) per valid match."""
        text_indices, starts = candidates.T
        positions = starts[:, None] + np.arange(-self.slack, len(self.ids) + self.slack)
        in_bounds = (positions >= offsets[text_indices, None]) & (
            positions < offsets[text_indices + 1, None]
        )
        window_ids = np.where(in_bounds, word_ids.take(positions, mode="clip"), _OOV_ID)
        # Axes: (candidate, shift, template word).
        is_equal = (
            np.lib.stride_tricks.sliding_window_view(window_ids, len(self.ids), axis=1)
            == self.ids
        )
        n_matched = is_equal.any(axis=1).sum(axis=1)
        is_match = n_matched >= self.min_words
        for span in self.key_spans:
            is_match &= is_equal[:, :, span].all(axis=2).any(axis=1)
        return np.column_stack(
            [candidates, n_matched, is_equal[:, self.slack].sum(axis=1)]
        )[is_match]

    def best_of_neighbours(self, matches: np.ndarray) -> np.ndarray:
        """Keep the best match per notice, since slack produces duplicates at adjacent starts."""
        text_indices, starts, n_matched, n_exact = matches.T
        is_new_run = (np.diff(text_indices) != 0) | (
            np.diff(starts) > min(self.slack, 1)
        )
        run_ids = sizes_to_offsets(is_new_run)
        notice_width = max(len(self.ids), 2 * self.slack + 1)
        notice_in_run = (
            starts - starts[np.searchsorted(run_ids, run_ids)]
        ) // notice_width
        notice_ids = sizes_to_offsets(is_new_run | (np.diff(notice_in_run) != 0))
        sort_order = np.lexsort((-n_exact, -n_matched, notice_ids))
        return matches[sort_order[np.unique(notice_ids, return_index=True)[1]]]


@dataclass(frozen=True)
class LicenceIndex:
    """The licence vocabulary and indexed templates. Create one with :func:`build_index`."""

    vocabulary: pa.Array
    templates: list[_IndexedTemplate]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = tokenize_licence_texts(texts)
        word_ids = _word_ids(words, self.vocabulary)
        offsets = sizes_to_offsets(words.counts)
        occurrences = self._rare_occurrences(word_ids)
        match_rows = [np.empty((0, 4), np.int64)]
        for template_id, template in enumerate(self.templates):
            candidates = template.candidates(occurrences, words)
            n_cells = len(candidates) * len(template.ids)
            chunks = np.array_split(candidates, 1 + n_cells // _CELLS_PER_COMPARISON)
            matches = np.concatenate(
                [template.verified(chunk, word_ids, offsets) for chunk in chunks]
            )
            if len(matches):
                best = template.best_of_neighbours(matches)
                match_rows.append(
                    np.column_stack([best[:, :3], np.full(len(best), template_id)])
                )
        return self._report(np.concatenate(match_rows), words.counts)

    def _rare_occurrences(self, word_ids: np.ndarray) -> dict[int, np.ndarray]:
        """Map each indexed rare word to its positions in ``word_ids``."""
        rare_ids = np.concatenate(
            [template.ids[template.rare_places] for template in self.templates]
        )
        positions = np.flatnonzero(np.isin(word_ids, rare_ids))
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        present_ids, group_starts = np.unique(word_ids[positions], return_index=True)
        return defaultdict(
            lambda: positions[:0],
            zip(present_ids, np.split(positions, group_starts[1:])),
        )

    def _report(self, match_rows: np.ndarray, n_words: np.ndarray) -> pa.Array:
        text_indices, starts, n_matched, template_ids = match_rows[
            np.lexsort(match_rows.T[[3, 1, 0]])
        ].T
        starts = starts - sizes_to_offsets(n_words)[text_indices]
        lengths = np.array([len(template.ids) for template in self.templates])[
            template_ids
        ]
        matches = to_struct_array(
            template=template_ids.astype(np.int32),
            label=pa.array([template.label for template in self.templates]).take(
                template_ids
            ),
            start=np.maximum(starts, 0),
            stop=np.minimum(starts + lengths, n_words[text_indices]),
            coverage=n_matched / lengths,
        )
        match_counts = np.bincount(text_indices, minlength=len(n_words))
        return to_struct_array(
            n_words=n_words, matches=to_list_array(matches, match_counts)
        )


def scan_licences(docs: DataFrame, index: LicenceIndex) -> DataFrame:
    """Scan each row's full text and add ``n_words`` and ``matches`` columns, without a shuffle.

    A match holds its template's index and label, its word range ``[start, stop)``, and the
    fraction of the template it covers. Matches are sorted by start, then by template, and may
    overlap. A null or empty text has no words and no matches. Duplicate rows and nulls in other
    columns are preserved, and existing columns with these two names are replaced.
    """
    return with_struct_fields(docs, map_texts("text", index.scan, SCAN_SCHEMA))


def build_index(
    docs: DataFrame, templates: Sequence[LicenceTemplate] = TEMPLATES
) -> LicenceIndex:
    """Index the words of each template that have the highest IDF over all of ``docs``."""
    terms = sorted(
        {word for template in templates for word in _tokenize_text(template.text)}
    )
    vocabulary = pa.array(terms, pa.string())
    idf = np.log((docs.count() + 1) / (document_frequencies(docs, vocabulary) + 1))
    word_to_id = {word: word_id for word_id, word in enumerate(terms)}
    return LicenceIndex(
        vocabulary,
        [_index_template(template, word_to_id, idf) for template in templates],
    )


def document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Count the rows whose text contains each vocabulary word."""

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        words = tokenize_licence_texts(texts)
        word_ids = _word_ids(words, vocabulary)
        in_vocab = word_ids != _OOV_ID
        pairs, _ = np.unique(
            words.owners[in_vocab] * len(vocabulary) + word_ids[in_vocab],
            return_counts=True,
        )
        text_indices, distinct_ids = np.divmod(pairs, len(vocabulary))
        return to_list_array(
            distinct_ids, np.bincount(text_indices, minlength=len(texts))
        )

    doc_word_ids = docs.select(
        map_texts("text", get_distinct_word_ids, "array<long>").alias("ids")
    )
    counts = (
        doc_word_ids.select(F.explode_outer("ids").alias("id")).groupBy("id").count()
    )
    frequencies = dict(counts.collect())
    return np.array([frequencies.get(word_id, 0) for word_id in range(len(vocabulary))])


def _index_template(
    template: LicenceTemplate, word_to_id: dict[str, int], idf: np.ndarray
) -> _IndexedTemplate:
    words = _tokenize_text(template.text)
    if not words:
        raise ValueError(f"A template of {template.label} has no words.")
    word_ids = np.array([word_to_id[word] for word in words])
    min_words = max(1, math.ceil(round(template.min_coverage * len(words), 9)))
    rare_offsets = np.argsort(-idf[word_ids], kind="stable")[
        : len(words) - min_words + 2
    ].tolist()
    spans = [
        _find_phrase_span(_tokenize_text(phrase), words)
        for phrase in template.key_phrases
    ]
    return _IndexedTemplate(
        template.label, word_ids, spans, rare_offsets, min_words, template.slack
    )


def _find_phrase_span(phrase: list[str], words: list[str]) -> slice:
    for start in range(len(words)):
        if words[start : start + len(phrase)] == phrase:
            return slice(start, start + len(phrase))
    raise ValueError(
        f"The key phrase {' '.join(phrase)!r} is not part of its template."
    )
