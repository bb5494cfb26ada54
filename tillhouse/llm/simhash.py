"""Near-duplicate detection with SimHash.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs one row
regardless of its size. Finding the groups never shuffles document text.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import sizes_to_offsets, to_list_array, map_texts
from tillhouse.llm.covering import find_spanning_edges
from tillhouse.llm.rows import document_key, unique_column_name
from tillhouse.llm.words import Words, split_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup, choose_join_strategy
from tillhouse.session import checkpoint, scratch_table

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``radius`` bits."""

    shingle_words: int = 4
    radius: int = 4
    bucket_limit: int = 2048


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash by strict majority vote on each bit of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A shingle is consecutive words joined by spaces, and every
    occurrence counts. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    text and text without words have fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, text_indices = _shingle_hashes(
        split_words(pc.ascii_lower(texts)), shingle_words
    )
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        bit_counts.append(histogram.reshape(-1, 256) @ _BITS_OF_BYTE)
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index, slicing shingles from one space-joined string."""
    joined = pc.binary_join(
        to_list_array(words.words.cast(pa.binary()), [len(words.words)]), b" "
    )
    byte_offsets = sizes_to_offsets(pc.binary_length(words.words).to_numpy() + 1)
    word_counts = words.counts[words.owners]
    widths = np.minimum(word_counts, width)
    starts = np.flatnonzero(words.places() + widths <= word_counts)
    spans = map(
        slice,
        byte_offsets[starts].data,
        (byte_offsets[starts + widths[starts]] - 1).data,
    )
    shingles = map(joined[0].as_py().__getitem__, spans)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), words.owners[starts]


def near_duplicate_groups(
    docs_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs_df``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null
    and empty texts share fingerprint zero and are matched like any other. Rows with null ids are
    matched too, but ``component_id`` is null only if every id in the component is null. Duplicate
    rows are preserved. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints_df = _fingerprint_table(docs_df, F.col("doc_id"), settings)
    grouped_df = join_lookup(
        fingerprints_df,
        _group_representatives(fingerprints_df, settings),
        ["fingerprint"],
    )
    component_id = F.coalesce("first", "member").alias("component_id")
    return grouped_df.select(
        F.col("member").alias("doc_id"), "fingerprint", component_id
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, leaving columns unchanged.

    The row with the smallest id is kept, with nulls first. Ties are broken by text hash, then by
    the remaining columns.
    """
    fingerprints_df = _fingerprint_table(docs_df, document_key(), settings)
    members_df = fingerprints_df.groupBy("member", "fingerprint").count()
    members_df = join_lookup(
        members_df,
        _group_representatives(fingerprints_df, settings),
        ["fingerprint"],
        "inner",
    )
    key_col = unique_column_name(docs_df, "member")
    is_representative = F.col("member") == F.col("first")
    duplicates_df = members_df.filter(~is_representative | (F.col("count") > 1))
    duplicates_df = checkpoint(
        duplicates_df.select(
            F.col("member").alias(key_col), is_representative.alias("stays")
        )
    )

    join = choose_join_strategy(duplicates_df)
    keyed_df = docs_df.withColumn(key_col, document_key())
    unique_df = join(
        keyed_df, duplicates_df.select(key_col), [key_col], "left_anti"
    ).drop(key_col)
    tied_keys_df = duplicates_df.filter("stays").select(key_col)
    if tied_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        _deduplicate_by_key(
            join(keyed_df, tied_keys_df, [key_col], "left_semi"), key_col
        )
    )


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    struct_df = df.select(F.struct("*").alias("row"))
    deduped_df = struct_df.groupBy(F.col("row")[key_col]).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduped_df.select("row.*").drop(key_col)


def _fingerprint_table(
    docs_df: DataFrame, member_key: Column, settings: SimHash
) -> DataFrame:
    fingerprint_col = fingerprint("text", settings.shingle_words)
    return scratch_table(
        docs_df.select(member_key.alias("member"), fingerprint_col.alias("fingerprint"))
    )


def _group_representatives(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's smallest member, ``first``."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("member").alias("first"), F.count("*").alias("rows")
    )
    distinct_df = checkpoint(distinct_df)
    edges_df = checkpoint(
        find_spanning_edges(distinct_df, settings.radius, settings.bucket_limit)
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")

    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = members_df.filter("component IS NOT NULL OR rows > 1")
    members_df = checkpoint(
        members_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives_df = checkpoint(
        members_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    mapping_df = join_lookup(
        members_df.select("fingerprint", "component"), representatives_df, ["component"]
    )
    return checkpoint(mapping_df.select("fingerprint", "first"))
