"""Find all near-duplicate pairs of 64-bit fingerprints with covering locality-sensitive hashing.

For a Hamming radius r, each bit is assigned a non-zero binary vector of length r + 1, and each
non-zero vector v defines one mask: the bits whose vector has an odd dot product with v. For any r
vectors, some v has an even dot product with all of them, so two fingerprints that differ in at
most r bits are equal under at least one mask (Pagh, "Locality-sensitive hashing without false
negatives", 2016).

The fingerprints in an oversized bucket differ only outside its mask. Those bits are covered
recursively, which splits the bucket across many tasks without missing any pair.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import choose_join_strategy
from tillhouse.session import checkpoint

BITS = 64
_BUCKET_KEY = ["mask", "key"]


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return the masks, as signed integers, for fingerprints equal under ``fixed_mask``."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    masks = []
    for probe in vectors:
        mask = fixed_mask % 2**BITS
        for i, bit in enumerate(free_bits):
            mask |= (vectors[i % len(vectors)] & probe).bit_count() % 2 << bit
        masks.append(mask - 2**BITS * (mask >> (BITS - 1)))
    return masks


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components of pairs within radius.

    ``fingerprints`` must be materialised, with a distinct, non-null ``fingerprint`` column. No
    bucket holds more than ``bucket_limit`` of them, and a task emits at most one edge per member.
    """
    if not 0 <= radius < bucket_limit.bit_length() - 1:
        raise ValueError("The bucket limit must be at least 2 ** (radius + 1).")
    initial_masks = F.lit(covering_masks(radius)).cast("array<long>")
    entries = _to_bucket_entries(
        fingerprints.withColumn("finer", F.explode(initial_masks))
    )
    finalised = []
    while True:
        sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = checkpoint(
            sizes.filter(F.col("count") > bucket_limit).select(*_BUCKET_KEY)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        join = choose_join_strategy(oversized)
        finalised.append(join(entries, oversized, _BUCKET_KEY, "left_anti"))
        refined = _refine_buckets(
            join(entries, oversized, _BUCKET_KEY, "left_semi"), masks, radius
        )
        entries = checkpoint(refined.distinct())

    # Nearly all buckets hold one fingerprint, so map-side aggregation gains nothing.
    buckets = reduce(DataFrame.unionByName, finalised, entries).repartition(
        *_BUCKET_KEY
    )
    buckets = buckets.groupBy(*_BUCKET_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates = buckets.filter(F.size("members") > 1).select("members")
    edges = candidates.mapInArrow(
        partial(_link_buckets, radius=radius), "one long, other long"
    )
    return edges.distinct()


def _refine_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Re-bucket each fingerprint under every refined mask. The number of masks is bounded."""
    pairs = [
        (mask, refined) for mask in masks for refined in covering_masks(radius, mask)
    ]
    table = pa.table(list(np.array(pairs, np.int64).T), names=["mask", "finer"])
    return _to_bucket_entries(
        entries.join(F.broadcast(entries.sparkSession.createDataFrame(table)), "mask")
    )


def _to_bucket_entries(df: DataFrame) -> DataFrame:
    return df.selectExpr("fingerprint", "finer AS mask", "fingerprint & finer AS key")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing all pairs in each bucket, one index offset at a time."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_ids = np.append(pc.list_parent_indices(batch["members"]).to_numpy(), -1)
        distinct, nodes = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(distinct))
        left, offset = np.arange(len(members)), 1
        while len(left := left[bucket_ids[left + offset] == bucket_ids[left]]):
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = _union_components(roots, nodes[matches], nodes[matches + offset])
            offset += 1
        is_child = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"one": distinct[roots[is_child]], "other": distinct[is_child]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each ``src``-``dst`` edge and return every node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
