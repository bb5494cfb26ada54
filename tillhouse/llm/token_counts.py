"""Exact token counts from a two-tier lookup, without shuffling any text.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them, so a text's
token count is the sum over its pre-tokens, most of which recur frequently. Their counts are looked
up in a broadcast table of frequent pre-tokens, then in a per-worker cache, before falling back to
the tokenizer.

Texts are split into pieces only at guaranteed pre-token boundaries. A piece may therefore contain
several pre-tokens, which is slightly slower but never changes a count.
"""

import json
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    iter_chunks,
    from_byte_buffer,
    limit_arrow_batch_size,
    map_texts,
    sanitise_text,
)
from tillhouse.llm.words import xxh64

# Longer pieces rarely recur, so neither tier caches them.
MAX_CACHED_PIECE_BYTES = 64

# Non-ASCII Unicode whitespace, plus U+180E, which older Unicode versions also treat as whitespace.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _WIDE_SPACES
]

Encoder = Callable[[str], int]


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with a broadcast tokenizer and lookup table. Create via :func:`build_counter`."""

    shared: Broadcast
    cut_between: np.ndarray
    cache_entries: int

    def count(self, text: Column | str = "text") -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""
        return map_texts(text, self.count_texts, "long")

    def count_texts(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = split_pieces(texts, self.cut_between)
        encoded = pieces.dictionary_encode()
        keys, lengths = self.shared.value["table"]
        hashes = xxh64(encoded.dictionary)
        slots = hashes % np.uint64(len(keys))
        counts = lengths[slots].astype(np.int64)
        misses = np.flatnonzero(keys[slots] != hashes)
        counts[misses] = self._through_cache(encoded.dictionary.take(misses))
        return pa.array(
            np.diff(sizes_to_offsets(counts[encoded.indices.to_numpy()])[text_offsets])
        )

    def _through_cache(self, pieces: pa.Array) -> list[int]:
        """Count tokens via a per-worker cache, stored in the broadcast to persist across tasks."""
        worker_state = self.shared.value
        if "cache" not in worker_state:
            worker_state.update(
                encoder=load_encoder(*worker_state["tokenizer"]), cache={}
            )
        encoder = worker_state["encoder"]
        cache = worker_state["cache"]
        counts = []
        for piece in pieces.to_numpy(zero_copy_only=False):
            count = cache.get(piece)
            if count is None:
                count = encoder(piece.decode())
                if len(cache) >= self.cache_entries:
                    cache.clear()
                if len(piece) <= MAX_CACHED_PIECE_BYTES:
                    cache[piece] = count
            counts.append(count)
        return counts


def count_tokens(
    docs_df: DataFrame, counter: TokenCounter, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) to every row.

    Counts match the tokenizer library's output for the full text, without BOS/EOS tokens, padding
    or truncation. Special tokens within a text follow the library's default handling. Null text is
    treated as empty. Duplicate rows and nulls in other columns are preserved, and existing columns
    with these three names are replaced.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted_df = docs_df.withColumns({"n_bytes": n_bytes, "n_tokens": counter.count()})
    return counted_df.withColumn("over_limit", F.col("n_tokens") > limit)


def build_counter(
    docs_df: DataFrame,
    tokenizer_path: str,
    table_slots: int = 2**19,
    cache_entries: int = 500_000,
) -> TokenCounter:
    """Find a corpus's frequent pre-tokens and broadcast their token counts, at 9 bytes per slot.

    This scans every text in full. Each partition summarises its pieces in at most ``table_slots``
    counters, and only those summaries are merged. The table determines which tier serves a lookup
    but never affects a count. The tokenizer is a ``.json`` file from the tokenizers library or a
    sentencepiece ``.model``. Tokenizers other than plain byte-level BPE have no safe split points,
    so they receive each text unsplit.
    """
    path = Path(tokenizer_path)
    tokenizer_spec = path.suffix, path.read_bytes()
    cut_between = build_boundary_table(*tokenizer_spec)

    frequent_pieces = _find_frequent_pieces(docs_df, cut_between, table_slots)
    table = _build_length_table(
        frequent_pieces, load_encoder(*tokenizer_spec), table_slots
    )
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_spec, "table": table}
    )
    return TokenCounter(broadcast, cut_between, cache_entries)


def _find_frequent_pieces(
    docs_df: DataFrame, cut_between: np.ndarray, max_pieces: int
) -> list[bytes]:
    """Return up to ``max_pieces`` short pieces that occur more than once, most frequent first."""
    limit_arrow_batch_size(docs_df.sparkSession)
    summarise = partial(summarise_pieces, cut_between=cut_between, counters=max_pieces)
    texts_df = docs_df.select(sanitise_text("text").alias("text"))
    summaries_df = texts_df.mapInArrow(summarise, "piece binary, n long")
    totals_df = summaries_df.groupBy("piece").agg(F.sum("n").alias("n")).filter("n > 1")
    return (
        totals_df.orderBy(F.desc("n"), "piece")
        .limit(max_pieces)
        .toArrow()["piece"]
        .to_pylist()
    )


def summarise_pieces(
    batches: Iterator[pa.RecordBatch], cut_between: np.ndarray, counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of the short pieces in all texts, in at most ``counters`` rows.

    For N pieces, ``n`` undercounts by at most N / (counters + 1), so any ``piece`` more frequent
    than that is retained. The same bound holds when summaries are summed.
    """
    pending, pending_rows = [], 0
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunks(batch["text"])
    ):
        pieces, counts = pc.value_counts(split_pieces(texts, cut_between)[0]).flatten()
        is_short = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_BYTES)
        pending.append(pa.table({"piece": pieces, "n": counts}).filter(is_short))
        pending_rows += len(pending[-1])
        if pending_rows > counters:
            pending = [_merge_summaries(pending, counters)]
            pending_rows = 0
    if pending:
        yield from _merge_summaries(pending, counters).to_batches()


def _merge_summaries(summaries: list[pa.Table], counters: int) -> pa.Table:
    """Sum the summaries and, if over capacity, prune by subtracting the largest evicted count."""
    totals = pa.concat_tables(summaries).group_by("piece", use_threads=False)
    totals = totals.aggregate([("n", "sum")])
    counts = totals["n_sum"].to_numpy()
    if len(counts) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return pa.table({"piece": totals["piece"], "n": counts}).filter(
        pa.array(counts > 0)
    )


def _build_length_table(
    pieces: list[bytes], encoder: Encoder, table_slots: int
) -> tuple[np.ndarray, ...]:
    """Return hashes and token counts by slot, keeping the more frequent piece on a collision."""
    hashes = xxh64(pa.array(pieces, pa.binary()))
    slots, piece_indices = np.unique(hashes % np.uint64(table_slots), return_index=True)
    counts = np.array(
        [encoder(pieces[index].decode()) for index in piece_indices], np.int64
    )
    fits_uint8 = counts <= np.iinfo(np.uint8).max
    keys = np.zeros(table_slots, np.uint64)
    lengths = np.zeros(table_slots, np.uint8)
    keys[slots[fits_uint8]], lengths[slots[fits_uint8]] = (
        hashes[piece_indices[fits_uint8]],
        counts[fits_uint8],
    )
    return keys, lengths


def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Load a tokenizer and return a function that counts the tokens in a string."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def build_boundary_table(suffix: str, content: bytes) -> np.ndarray:
    """Build a lookup table marking the byte pairs that always straddle a pre-token boundary.

    A boundary occurs where whitespace follows non-whitespace, and where ASCII punctuation follows
    an ASCII letter or digit, unless the pair appears inside an added token.
    """
    is_boundary = np.zeros((256, 256), bool)
    config = json.loads(content) if suffix != ".model" else {}
    if _uses_standard_pretokenizer(config):
        is_boundary[ord("!") :, list(string.whitespace.encode())] = True
        alnum_bytes = list((string.ascii_letters + string.digits).encode())
        is_boundary[np.ix_(alnum_bytes, list(string.punctuation.encode()))] = True
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary


def _uses_standard_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    )


def split_pieces(
    texts: pa.Array, cut_between: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of pieces and return it with the per-text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
    candidates = np.flatnonzero(cut_between.ravel().take(byte_pairs)) + 1
    after_wide_space = np.isin(
        byte_pairs[np.maximum(candidates - 2, 0)], _WIDE_SPACE_ENDINGS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~after_wide_space]] = True
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )
