"""Test SimHash fingerprints against a Python reference, and clusters against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    table,
    make_oversized_text,
)
from tillhouse.llm import queries
from tillhouse.llm.covering import covering_masks, find_spanning_edges
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(n_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def brute_force_clusters(fingerprints: list[int]) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]
    return reference_components(len(fingerprints), edges)


@pytest.mark.parametrize("fixed", [0, covering_masks(4)[7]])
def test_masks_cover_all_differences_within_hamming_radius(fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
    masks = np.array(covering_masks(4, fixed)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert (
        np.bitwise_count(masks).min() >= 64 - len(free_bits) + len(free_bits) // 2 - 1
    )


@pytest.mark.parametrize("bucket_limit", [2048, 32], ids=["plain", "crowded"])
def test_spanning_edges_yield_same_components_as_brute_force(as_at_scale, bucket_limit):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(10) << 20 for _ in range(150)}
    for _ in range(20):
        fingerprint = rng.getrandbits(64) - 2**63
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(63), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    fingerprints = sorted(fingerprints)
    fingerprints_df = table(as_at_scale, zip(fingerprints), "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, 4, bucket_limit).collect()
    pairs = [(fingerprints.index(src), fingerprints.index(dst)) for src, dst in edges]
    assert reference_components(len(fingerprints), pairs) == brute_force_clusters(
        fingerprints
    )


def test_groups_match_reference_on_sample_edge_cases_and_near_duplicates(
    spark, sample_rows, tmp_path
):
    original = make_prose(random.Random(1), 300)
    texts = (
        [row["text"] for row in sample_rows("documents")]
        + EDGE_CASE_TEXTS
        + [make_oversized_text()]
    )
    texts += [f"{original} edition {i}" for i in range(200)] + [original.upper()] * 100
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    groups = collect_sorted(queries.simhash_groups(spark, str(tmp_path)))
    fingerprints = list(map(fingerprint_by_hand, texts))
    assert [row.fingerprint for row in groups] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row.component_id for row in groups] == brute_force_clusters(fingerprints)


EDGE_CASE_ROWS = [
    (1, "the first text", "b"),
    (1, "the first text", "a"),
    (2, "The  first\ntext", "c"),
    (2, "another under one id", None),
    (None, "without any id", "d"),
    (None, "without any id", "d"),
    (4, None, "e"),
    (5, "", "f"),
]


def test_component_ids_for_null_and_duplicate_doc_ids(spark):
    docs = table(spark, EDGE_CASE_ROWS, "doc_id long, text string, fingerprint string")
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=str) == [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (4, 4),
        (5, 4),
        (None, None),
        (None, None),
    ]


def test_deduplication_keeps_one_row_per_group(as_at_scale):
    docs = table(as_at_scale, EDGE_CASE_ROWS, "doc_id long, text string, member string")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df) == [
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[3],
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[4],
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
