"""Detect benchmark questions in a corpus, even with different numbers, names and units.

1. Items and documents are tokenized as templates and split into short sliding windows. Each window
   is hashed by its shape, and also by its spelling, which finds copies whose case was changed.
   A second tokenization (see ``reading``) treats a multi-word name or number as one slot.
2. The windows are joined on that hash. A size-bounded Bloom filter of the benchmark's windows
   first discards nearly all non-matching windows map-side, so only likely hits become rows.
3. Hits that put an item at the same offset in a document form an alignment. Its slots must be
   filled consistently: values that are equal in the item stay equal, and distinct values stay
   distinct.
4. A document leaks an item if its consistent alignments cover enough of that item.

A common phrase such as "which of the following is the best answer" would join every document that
contains it to every item that contains it. Where it covers too little of an item to be a leak, it
is therefore matched only in documents that have another match with that item. No leak is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    limit_arrow_batch_size,
    to_list_array,
    sanitise_text,
)
from tillhouse.llm.rows import document_key, unique_column_name
from tillhouse.llm.templates import WORD, Tokens, merge_slots, tokenize
from tillhouse.llm.words import window_hashes, same_text_mask
from tillhouse.operators.joins import (
    join_lookup,
    broadcast_join,
    is_broadcastable,
    salted_join,
)
from tillhouse.session import checkpoint

# 64-bit Bloom filter cells per window, up to 16 MB. Past the cap, only false positives increase.
_CELLS_PER_WINDOW = 8
_MAX_CELL_BITS = 21

_WINDOW_KEY = ["reading", "hash"]
_MEASURES = ["matched_tokens", "coverage", "slot_consistency", "reparameterised"]


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: a match must cover ``min_tokens``, or ``min_coverage`` of a short item.

    An item with fewer tokens than a ``window`` must match in full, and one with fewer than
    ``min_item_tokens`` is too generic to indicate a leak. A window with fewer than
    ``min_plain_words`` is nearly all slots, so it matches only by spelling. A window that occurs
    at least ``stock_uses`` times in the benchmark is a common phrase; that threshold affects
    performance, never the result.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_plain_words: int = 3
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8
    stock_uses: int = 8

    def is_enough(self, matched_tokens: Column) -> Column:
        """Return whether ``matched_tokens`` out of ``item_tokens`` meets a leak threshold."""
        coverage = matched_tokens / F.col("item_tokens")
        return (matched_tokens >= self.min_tokens) | (coverage >= self.min_coverage)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Report whether each row of ``docs`` is ``contaminated``, and by how many items.

    The other columns come from :func:`find_leaks` for the item with the highest coverage, with
    ties broken by smallest ``item_id``, and are zero or null for a clean document. Rows with the
    same id, including null, get the same report.
    """
    leaks = find_leaks(docs, benchmark, rule)
    ranked_leak = F.struct((-F.col("coverage")).alias("rank"), "item_id", *_MEASURES)
    leaks_by_id = leaks.groupBy(F.struct("document.doc_id").alias("id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(ranked_leak).alias("worst"),
    )
    report = join_lookup(
        docs.select(F.struct("doc_id").alias("id")), checkpoint(leaks_by_id), ["id"]
    )
    return report.selectExpr(
        "id.doc_id",
        "worst IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.item_id",
        "coalesce(worst.matched_tokens, 0) AS matched_tokens",
        "coalesce(worst.coverage, 0D) AS coverage",
        "worst.slot_consistency",
        "coalesce(worst.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows whose own text leaks an item, regardless of id, leaving columns unchanged."""
    key = unique_column_name(docs, "document")
    contaminated = (
        find_leaks(docs, benchmark, rule)
        .select(F.col("document").alias(key))
        .distinct()
    )
    keyed = docs.withColumn(key, document_key())
    return join_lookup(keyed, checkpoint(contaminated), [key], "left_anti").drop(key)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``document`` (its id and text hash) and benchmark item that it leaks.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, ``slot_consistency``
    is the minimum over the alignments, and ``reparameterised`` is true if a slot was filled
    differently. They come from the tokenization that matched more tokens. Texts are searched in
    full. Null and empty texts match nothing, on either side, and duplicate rows count once. Items
    are deduplicated by text, keeping the smallest id. Only ``doc_id``, ``item_id`` and the two
    ``text`` columns are read.
    """
    items = benchmark.select("item_id", sanitise_text("text").alias("text"))
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.selectExpr(
        "struct(item_id, xxhash64(text) AS text_hash) AS item", "text"
    )
    item_fields = "pattern long, slots array<boolean>, item_tokens long"
    windows = checkpoint(
        _windows(items, partial(_item_windows, rule=rule), item_fields)
    )

    widths = [row[0] for row in windows.select(F.size("slots")).distinct().collect()]
    selector = partial(
        _candidate_windows, widths=widths, cells=_build_bloom_filter(windows)
    )
    hits = _windows(
        docs.select(document_key().alias("document"), sanitise_text("text")), selector
    )
    hits = hits.withColumnsRenamed({"place": "found_at", "spellings": "fillers"})
    hits = _match_candidates(hits, windows.drop("pattern"), rule)

    consistent = _alignments(hits).filter(F.col("consistency") >= rule.min_consistency)
    positions = consistent.withColumn("place", F.explode("places"))
    leaks = positions.groupBy("document", "item", "reading", "item_tokens").agg(
        F.size(F.collect_set("place")).cast("long").alias("matched_tokens"),
        F.min("consistency").alias("slot_consistency"),
        F.max("reparameterised").alias("reparameterised"),
    )
    leaks = leaks.withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
    is_leak = rule.is_enough(F.col("matched_tokens"))
    best_match = F.max_by(
        F.struct(*_MEASURES), F.struct("matched_tokens", -F.col("reading"))
    )
    leaks = (
        leaks.filter(is_leak).groupBy("document", "item").agg(best_match.alias("leak"))
    )
    return leaks.select("document", "item.item_id", "leak.*")


def _match_candidates(hits: DataFrame, windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Join hits to matching benchmark windows for every document-item pair that may be a leak."""
    window_counts = windows.groupBy(*_WINDOW_KEY).agg(F.count("*").alias("uses"))
    common_keys = checkpoint(window_counts.filter(F.col("uses") >= rule.stock_uses))
    if common_keys.isEmpty():
        return _join_windows(hits, windows)
    hits = checkpoint(hits)
    common_windows = checkpoint(_select_common_windows(windows, common_keys, rule))
    selective_windows = checkpoint(
        windows.join(common_windows, ["item", "place", *_WINDOW_KEY], "left_anti")
    )
    matches = checkpoint(_join_windows(hits, selective_windows))
    candidate_pairs = checkpoint(
        matches.select("document", "item", "reading").distinct()
    )
    probe_windows = join_lookup(
        candidate_pairs, common_windows, ["item", "reading"], "inner"
    )
    return matches.unionByName(
        probe_windows.join(hits.distinct(), ["document", *_WINDOW_KEY])
    )


def _join_windows(hits: DataFrame, windows: DataFrame) -> DataFrame:
    if is_broadcastable(windows):
        return broadcast_join(hits, windows, _WINDOW_KEY, "inner")
    return salted_join(checkpoint(hits), windows, _WINDOW_KEY, "inner")


def _select_common_windows(
    windows: DataFrame, common_keys: DataFrame, rule: LeakRule
) -> DataFrame:
    """Select each item's most frequent windows that together stay below the leak thresholds."""
    by_frequency = Window.partitionBy("item", "reading").orderBy(
        F.desc("uses"), "place", "hash"
    )
    common = join_lookup(windows, common_keys, _WINDOW_KEY, "inner")
    # At most two windows start at each position, so any beyond this rank always reach the threshold.
    common = common.withColumn("rank", F.row_number().over(by_frequency))
    common = common.filter(F.col("rank") <= 2 * rule.min_tokens)
    covered = F.size(
        F.array_distinct(
            F.flatten(F.collect_list(_token_positions()).over(by_frequency))
        )
    )
    below_threshold = common.withColumn("covered", covered).filter(
        ~rule.is_enough(F.col("covered"))
    )
    return below_threshold.select(windows.columns)


def _token_positions() -> Column:
    """Return the positions of a window's tokens within its item."""
    return F.sequence("place", F.col("place") + F.size("slots") - 1)


def _alignments(hits: DataFrame) -> DataFrame:
    """Aggregate hits by alignment. Each group has at most as many hits as the item has windows."""
    shift = (F.col("found_at") - F.col("place")).alias("shift")
    hits = hits.withColumn("places", _token_positions())
    tokens = F.collect_set(F.arrays_zip("places", "slots", "spellings", "fillers"))
    aligned = hits.groupBy("document", "item", "reading", "item_tokens", shift).agg(
        F.array_distinct(F.flatten(tokens)).alias("tokens")
    )
    aligned = aligned.withColumn(
        "filled", F.filter("tokens", lambda token: token["slots"])
    )
    has_changed_slot = F.exists(
        "filled", lambda slot: slot["spellings"] != slot["fillers"]
    )
    return aligned.select(
        "document",
        "item",
        "reading",
        "item_tokens",
        "tokens.places",
        _slot_consistency(F.col("filled.spellings"), F.col("filled.fillers")).alias(
            "consistency"
        ),
        has_changed_slot.alias("reparameterised"),
    )


def _slot_consistency(originals: Column, fillers: Column) -> Column:
    """Return 1 if originals map one-to-one to fillers, minus 1 / slot count per extra pairing."""
    n_pairs, *distinct_counts = [
        F.size(F.array_distinct(values))
        for values in (F.arrays_zip(originals, fillers), originals, fillers)
    ]
    n_slots = F.greatest(F.size(originals), F.lit(1))
    return (n_slots - (n_pairs - F.least(*distinct_counts))) / n_slots


def _windows(keyed_texts: DataFrame, selector, extra_fields: str = "") -> DataFrame:
    """Return the key, ``reading``, ``hash``, ``place`` and ``spellings`` of each selected window.

    ``selector`` takes tokens and yields tuples of width, start indices, hashes and extra columns.
    """
    limit_arrow_batch_size(keyed_texts.sparkSession)
    key, key_type = keyed_texts.dtypes[0]

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in (batch.columns for batch in batches):
            for chunk in iter_chunks(texts):
                tokens = tokenize(texts[chunk])
                for variant, variant_tokens in enumerate((tokens, merge_slots(tokens))):
                    yield from build_batches(keys[chunk], variant, variant_tokens)

    def build_batches(
        keys: pa.Array, variant: int, tokens: Tokens
    ) -> Iterator[pa.RecordBatch]:
        for width, starts, hashes, extra_columns in selector(tokens):
            yield pa.record_batch(
                {
                    key: keys.take(tokens.owners[starts]),
                    "reading": np.full(len(starts), variant, np.int8),
                    "hash": hashes.view(np.int64),
                    "place": tokens.places[starts],
                    "spellings": _extract_windows(
                        starts, width, tokens.spellings.view(np.int64)
                    ),
                    **extra_columns,
                }
            )

    base_fields = "reading byte, hash long, place long, spellings array<long>"
    fields = [f"{key} {key_type}", base_fields, extra_fields]
    return keyed_texts.toDF(key, "text").mapInArrow(
        generate_windows, ", ".join(filter(None, fields))
    )


def _extract_windows(starts: np.ndarray, width: int, values: np.ndarray) -> pa.Array:
    return to_list_array(
        values[starts[:, None] + np.arange(width)].ravel(), np.full(len(starts), width)
    )


def _spelling_and_shape_hashes(
    tokens: Tokens, max_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    spelling_hashes = window_hashes(tokens.spellings, max_width)
    return zip(
        range(1, max_width + 1),
        spelling_hashes,
        window_hashes(tokens.shapes, max_width),
    )


def _item_windows(tokens: Tokens, rule: LeakRule) -> Iterator[tuple]:
    lengths = tokens.counts[tokens.owners]
    word_prefix_sums = sizes_to_offsets(tokens.kinds == WORD)
    item_widths = np.where(
        lengths >= rule.min_item_tokens, np.minimum(lengths, rule.window), 0
    )
    for width, spelling_hashes, shape_hashes in _spelling_and_shape_hashes(
        tokens, rule.window
    ):
        all_starts = np.flatnonzero(
            (item_widths == width) & (tokens.places + width <= lengths)
        )
        word_counts = (
            word_prefix_sums[all_starts + width] - word_prefix_sums[all_starts]
        )
        shape_starts = all_starts[
            (word_counts >= rule.min_plain_words) & (word_counts < width)
        ]
        for starts, hashes in (
            (all_starts, spelling_hashes[all_starts]),
            (shape_starts, shape_hashes[shape_starts]),
        ):
            extra_columns = {
                "pattern": _bloom_bit_mask(hashes).view(np.int64),
                "slots": _extract_windows(starts, width, tokens.kinds != WORD),
                "item_tokens": lengths[starts],
            }
            yield width, starts, hashes, extra_columns


def _candidate_windows(
    tokens: Tokens, widths: list[int], cells: np.ndarray
) -> Iterator[tuple]:
    for width, spelling_hashes, shape_hashes in _spelling_and_shape_hashes(
        tokens, max(widths, default=0)
    ):
        if width in widths:
            same_text = same_text_mask(tokens.owners, width)
            for hashes, eligible in (
                (spelling_hashes, same_text),
                (shape_hashes, same_text & (shape_hashes != spelling_hashes)),
            ):
                cell_bits = cells[hashes.view(np.int64) & (len(cells) - 1)]
                starts = np.flatnonzero(eligible & (cell_bits != 0))
                starts = starts[
                    _bloom_bit_mask(hashes[starts]) & ~cell_bits[starts] == 0
                ]
                yield width, starts, hashes[starts], {}


def _bloom_bit_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each hash sets in its Bloom filter cell."""
    bit_positions = (
        hashes >> np.array([[40], [46], [52], [58]], np.uint64)
    ) & np.uint64(63)
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=0)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    n_cells = 2 ** min(
        (windows.count() * _CELLS_PER_WINDOW).bit_length(), _MAX_CELL_BITS
    )
    cell_index = F.col("hash").bitwiseAND(n_cells - 1)
    indices, bit_masks = (
        windows.groupBy(cell_index).agg(F.bit_or("pattern")).toArrow().columns
    )
    cells = np.zeros(n_cells, np.int64)
    cells[indices.to_numpy()] = bit_masks.to_numpy()
    return cells.view(np.uint64)
