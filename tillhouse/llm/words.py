"""Tokenisation and n-gram hashing for batches of texts, using flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import sizes_to_offsets

# The odd number nearest to 2**64 divided by the golden ratio; multiplying by it mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """All ``words`` in order, each word's text index (``owners``), and word ``counts`` per text."""

    words: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.owners)) - sizes_to_offsets(self.counts)[self.owners]

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, codes = self.encoded()
        return xxh64(vocabulary)[codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.counts)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and tab through CR), dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    text_idx = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    return Words(
        tokens.filter(non_empty), text_idx, np.bincount(text_idx, minlength=len(texts))
    )


def xxh64(values: pa.Array, seed: int = 42) -> np.ndarray:
    """Hash each value's bytes with unsigned XXH64. The default seed matches Spark's xxhash64."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw)
    )


def window_hashes(hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield n-gram hashes, indexed by start position, for each n from 1 to ``max_width``."""
    windows = hashes
    yield windows
    for offset in range(1, max_width):
        prefixes = windows[:-1]
        windows = (prefixes ^ (prefixes >> np.uint64(32))) * GOLDEN_RATIO_64 + hashes[
            offset:
        ]
        yield windows


def same_text_mask(text_idx: np.ndarray, width: int) -> np.ndarray:
    """Return a mask, by start position, of the ``width``-item windows that lie within one text."""
    end_text_idx = text_idx[width - 1 :]
    return text_idx[: len(end_text_idx)] == end_text_idx
