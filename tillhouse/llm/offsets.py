"""Single-pass tokenization into token ids and their character spans.

A ``.json`` file is loaded with the tokenizers library, which tracks offsets while encoding. A
``.tiktoken`` rank file is several times faster: its tokens concatenate to the bytes of the text,
so spans can be derived from token lengths.
"""

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import tiktoken
import tokenizers

from tillhouse.llm.batches import sizes_to_offsets, get_lengths

RANK_SUFFIX = ".tiktoken"

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
# Whitespace is matched in chunks; a million-character run would otherwise overflow the regex stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?>\s{512})*\s+(?!\S)|\s"


@dataclass(frozen=True)
class Encoded:
    """Flattened token ids and code point spans for a batch, with the token count of each text."""

    ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray


SpanEncoder = Callable[[Sequence[str]], Encoded]


def special_tokens(suffix: str, content: bytes) -> set[str]:
    """Return the special tokens defined in a tokenizer file. Rank files have none."""
    if suffix == RANK_SUFFIX:
        return set()
    added_tokens = tokenizers.Tokenizer.from_buffer(content).get_added_tokens_decoder()
    return {token.content for token in added_tokens.values() if token.special}


def load_span_encoder(
    suffix: str,
    content: bytes,
    markers: Sequence[str],
    split_pattern: str = SPLIT_PATTERN,
) -> SpanEncoder:
    """Load a tokenizer and append ``markers`` to its vocabulary as special tokens.

    ``split_pattern`` only applies to rank files, which do not store their own.
    """
    if suffix == RANK_SUFFIX:
        return _rank_encoder(content, markers, split_pattern)
    return _json_encoder(content, markers)


def _json_encoder(content: bytes, markers: Sequence[str]) -> SpanEncoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.add_special_tokens(list(markers))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the post-processor, which may trim whitespace from the offsets.
    tokenizer.post_processor = None

    def encode(texts: Sequence[str]) -> Encoded:
        ids, spans = [], []
        for text in texts:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            spans.append(np.array(encoding.offsets, np.int32).reshape(-1, 2))
        return Encoded(np.concatenate(ids), *np.concatenate(spans).T, get_lengths(ids))

    return encode


def _rank_encoder(
    content: bytes, markers: Sequence[str], split_pattern: str
) -> SpanEncoder:
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    # Skip the id after the last rank, which is conventionally the end-of-text token.
    marker_ids = {
        marker: token_id
        for token_id, marker in enumerate(markers, max(ranks.values()) + 2)
    }
    tokenizer = tiktoken.Encoding(
        "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens=marker_ids
    )
    byte_lengths = np.zeros(tokenizer.n_vocab, np.int32)
    byte_lengths[list(ranks.values())] = get_lengths(ranks)
    byte_lengths[list(marker_ids.values())] = [
        len(marker.encode()) for marker in marker_ids
    ]

    def encode(texts: Sequence[str]) -> Encoded:
        ids_by_text = [
            tokenizer.encode_to_numpy(text, allowed_special="all") for text in texts
        ]
        ids = np.concatenate(ids_by_text).astype(np.int32)
        counts = get_lengths(ids_by_text)
        byte_offsets = sizes_to_offsets(byte_lengths[ids])
        char_index = _byte_to_char_index("".join(texts))
        text_starts = np.repeat(sizes_to_offsets(get_lengths(texts))[:-1], counts)
        starts = char_index[byte_offsets[:-1]] - text_starts
        stops = char_index[byte_offsets[1:] - 1] + 1 - text_starts
        return Encoded(ids, starts.astype(np.int32), stops.astype(np.int32), counts)

    return encode


def _byte_to_char_index(text: str) -> np.ndarray:
    """Map each UTF-8 byte to its character index. Continuation bytes have top bits 10."""
    return np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10) - 1
