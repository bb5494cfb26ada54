"""Hash-partitioned n-gram counts: aggregation and lookup joins.

An n-gram's *address* is its shard id plus 40 more bits of its hash. Shard size does not grow with
the corpus, so about one lookup in a million returns another n-gram's count due to a collision. All
n-grams from one sender to one shard are packed into a single row at four to six bytes each; one
row per n-gram would take several times that. Responses list counts in request order, so they can
omit the keys.

A :class:`Route` handles two scaling problems:

- With very many shards, a block has few n-grams per shard, and the shard with the most frequent
  word receives a row from every block. Blocks then send one row per *span* of shards to *relays*,
  which aggregate and repartition them. Rows stay densely packed, and each shard's fan-in is
  limited to its relays.
- When a large corpus is scored against the counts of a small one, the lookups per shard would be
  unbounded. The counts are then replicated across *lanes* (salt buckets), and the senders are
  distributed over them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import packing

_KEY_BITS = np.uint64(40)
_SHARD_BITS = np.uint64(64) - _KEY_BITS
MAX_SHARDS = 2 ** int(_SHARD_BITS)

# Most n-grams occur once, so counts are stored as repeats (count - 1) to keep them sparse.
_COUNT_FIELDS = f"shard int, keys {packing.ASCENDING}, repeats {packing.SPARSE}"
_RESPONSE_FIELDS = f"sender long, shard int, counts {packing.SPARSE}"
NGRAM_FIELDS = f"sender long, {_COUNT_FIELDS}"


@dataclass(frozen=True)
class Route:
    """Plan for routing n-grams to shards. ``span`` and ``lanes`` never affect results."""

    shards: int
    span: int
    lanes: int

    @classmethod
    def to(cls, num_shards: int, num_input_shards: int, max_fan_out: int) -> "Route":
        """Plan a route for an input large enough to fill ``num_input_shards`` shards."""
        span = 1 if num_shards <= max_fan_out else math.ceil(math.sqrt(num_shards))
        return cls(num_shards, span, max(math.ceil(num_input_shards / num_shards), 1))


class ShardedNgrams:
    """Rows from :func:`partition_by_shard`, shuffled to their shards."""

    def __init__(self, ngrams_df: DataFrame, route: Route):
        self.route = route
        self.at_relays = None
        if route.span > 1:
            relay = F.col("shard").cast("long") * route.lanes + _sender_bucket(
                route.span * route.lanes
            )
            self.at_relays = ngrams_df.withColumn("relay", relay).repartition("relay")
            ngrams_df = self.at_relays.groupBy("relay").applyInArrow(
                _forward_to_shards, NGRAM_FIELDS
            )
        self.group = ["shard"]
        if route.lanes > 1:
            ngrams_df = ngrams_df.withColumn("lane", _sender_bucket(route.lanes))
            self.group = ["shard", "lane"]
        self.at_shards = ngrams_df.repartition(*self.group)

    def added_up(self, min_count: int) -> DataFrame:
        """Aggregate counts into one row per shard, dropping n-grams below ``min_count``."""

        def aggregate_shard(rows: pa.Table) -> pa.Table:
            keys, totals = _sum_by_key(*_unpack_counts(rows))
            is_frequent = totals >= min_count
            packed = _pack_counts(
                keys[is_frequent], totals[is_frequent], np.array([0, is_frequent.sum()])
            )
            return pa.table({"shard": rows["shard"][:1], **packed})

        return self.at_shards.groupBy("shard").applyInArrow(
            aggregate_shard, _COUNT_FIELDS
        )

    def joined_to(self, counts: DataFrame) -> DataFrame:
        """Return one response per input row for its ``sender``; see :func:`lookup_counts`."""
        if self.route.lanes > 1:
            lanes = F.sequence(F.lit(0).cast("long"), F.lit(self.route.lanes - 1))
            counts = counts.withColumn("lane", F.explode(lanes))
        by_shard = self.at_shards.groupBy(*self.group).cogroup(
            counts.groupBy(*self.group)
        )
        responses_df = by_shard.applyInArrow(_join_shard, _RESPONSE_FIELDS)
        if self.at_relays is None:
            return responses_df
        by_relay = self.at_relays.groupBy("relay").cogroup(
            responses_df.groupBy("sender")
        )
        return by_relay.applyInArrow(_route_responses_to_senders, _RESPONSE_FIELDS)


def _sender_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("sender"), F.lit(num_buckets))


def compute_addresses(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    shard_ids = ((hashes >> _KEY_BITS) * np.uint64(num_shards)) >> _SHARD_BITS
    return (shard_ids << _KEY_BITS) | (hashes << _SHARD_BITS >> _SHARD_BITS)


def partition_by_shard(
    sender: int, addresses: np.ndarray, counts: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack sorted addresses into one row per span, with keys relative to its first shard."""
    first_shards, offsets = _spans(addresses, span)
    keys = addresses - np.repeat(first_shards << _KEY_BITS, np.diff(offsets))
    return pa.record_batch(
        {
            "sender": np.full(len(first_shards), sender),
            "shard": first_shards.astype(np.int32),
            **_pack_counts(keys, counts, offsets),
        }
    )


def lookup_counts(answers: pa.Table, addresses: np.ndarray, span: int) -> np.ndarray:
    """Decode one sender's responses into a count per requested address, or 0 if not found."""
    _, offsets = _spans(addresses, span)
    return packing.unpack_sparse(
        answers.sort_by("shard")["counts"].combine_chunks(), offsets
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def _spans(addresses: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first shard of each non-empty span and the span offsets into ``addresses``."""
    span_ids = (addresses >> _KEY_BITS) // np.uint64(span)
    starts = run_starts(span_ids)
    return span_ids[starts] * np.uint64(span), np.append(starts, len(addresses))


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "keys": packing.pack_ascending(keys, offsets),
        "repeats": packing.pack_sparse(counts - 1, offsets),
    }


def _unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return packing.unpack_ascending(rows["keys"].combine_chunks())


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = _unpack_keys(rows)
    return keys, packing.unpack_sparse(rows["repeats"].combine_chunks(), offsets) + 1


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _build_responses(
    requests: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed = packing.pack_sparse(counts, offsets)
    return requests.select(["sender", "shard"]).append_column("counts", packed)


def _join_shard(ngrams: pa.Table, counts: pa.Table) -> pa.Table:
    """Left join one shard's n-grams to its counts by key."""
    lookup_keys, offsets = _unpack_keys(ngrams)
    known_keys, totals = _unpack_counts(counts)
    indices = (
        pc.index_in(lookup_keys, value_set=pa.array(known_keys))
        .fill_null(len(known_keys))
        .to_numpy()
    )
    return _build_responses(ngrams, np.append(totals, 0)[indices], offsets)


def _base_address(at_relay: pa.Table) -> np.uint64:
    return np.uint64(at_relay["shard"][0].as_py()) << _KEY_BITS


def _forward_to_shards(at_relay: pa.Table) -> pa.Table:
    keys, totals = _sum_by_key(*_unpack_counts(at_relay))
    return pa.table(
        partition_by_shard(
            at_relay["relay"][0].as_py(), _base_address(at_relay) + keys, totals, 1
        )
    )


def _route_responses_to_senders(at_relay: pa.Table, answers: pa.Table) -> pa.Table:
    lookup_keys, offsets = _unpack_keys(at_relay)
    keys, inverse = np.unique(lookup_keys, return_inverse=True)
    return _build_responses(
        at_relay,
        lookup_counts(answers, _base_address(at_relay) + keys, 1)[inverse],
        offsets,
    )
