"""Tests that backoff scores from the sharded join match a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    table,
)
from tillhouse.llm import packing, queries
from tillhouse.llm.language_model import (
    BackoffConfig,
    NgramCounts,
    count_ngrams,
    score_against,
    score_within_corpus,
)
from tillhouse.llm.ngram_shards import (
    Route,
    ShardedNgrams,
    compute_addresses,
    partition_by_shard,
)
from tillhouse.sources.folder import IncompleteTableError


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))


def reference_ngram_counts(texts: list, order: int) -> Counter:
    """Count n-grams up to ``order``. The empty n-gram key holds the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )
    return counts


def reference_score(
    text: str | None, corpus_counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    def count(ngram: tuple) -> int:
        return corpus_counts[ngram] - excluded_counts[ngram]

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(count(ngram), 1) / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
    log10_score = sum(math.log10(score(ngram)) for ngram in ngrams)
    return (
        len(words),
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
        sum(len(ngram) > 1 and not count(ngram) for ngram in ngrams),
        sum(not count(ngram[-1:]) for ngram in ngrams),
    )


def assert_leave_one_out_scores(rows: list, texts: list, order: int) -> None:
    corpus_counts = reference_ngram_counts(texts, order)
    for row, text in zip(rows, texts, strict=True):
        doc_counts = reference_ngram_counts([text], order)
        assert row[1:] == pytest.approx(
            reference_score(text, corpus_counts, doc_counts, order)
        )


def test_integer_packing_round_trips():
    numbers = np.array([128, 0, 127, 2**14 - 1, 2**14, 2**40 - 1, 1, 300])
    offsets = np.array([0, 3, 3, 8])
    assert packing.unpack_varint(
        packing.pack_varint(numbers, offsets)
    ).tolist() == list(numbers)
    unpacked, unpacked_offsets = packing.unpack_fixed(
        packing.pack_fixed(numbers, offsets, 5)[1:], 5
    )
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        list(numbers[3:]),
        [0, 0, 5],
    )
    assert (
        packing.unpack_sparse(packing.pack_sparse(numbers, offsets), offsets) == numbers
    ).all()
    ascending = np.array(
        [5, 2**30, 2**40 - 1, 0, 2**24, 2**24 + 1, 2**39, 2**39], np.uint64
    )
    unpacked, _ = packing.unpack_ascending(packing.pack_ascending(ascending, offsets))
    assert list(unpacked) == list(ascending)


def test_score_matches_hand_computed_example(spark):
    counts = count_ngrams(documents(spark, ["a b c", "A b d", "x b c"]))
    (row,) = score_against(documents(spark, ["a b c b d new"]), counts).collect()
    word_scores = [2 / 9, 2 / 2, 1 / 2, 0.16 * 3 / 9, 0.4 * 1 / 3, 0.16 * 1 / 9]
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert (row.n_words, row.n_backoffs, row.n_unknown) == (6, 3, 1)


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 256), (5, 256), (3, 16)])
def test_scores_match_reference_with_small_blocks_relays_and_edge_cases(
    as_at_scale, order, max_fan_out
):
    rng = random.Random(0)
    texts = [make_prose(rng, rng.randint(0, 80)) for _ in range(40)]
    texts += [*texts[:3], "the " * 3000, "", make_prose(rng, 20_000), *EDGE_CASE_TEXTS]
    config = BackoffConfig(order, block_bytes=1000, max_fan_out=max_fan_out)
    scores = score_within_corpus(documents(as_at_scale, texts), config)
    assert_leave_one_out_scores(collect_sorted(scores), texts, order)


@pytest.mark.parametrize("max_fan_out", [256, 16])
def test_scores_large_corpus_against_small_corpus_counts(as_at_scale, max_fan_out):
    rng = random.Random(1)
    texts = [*[make_prose(rng, 100) for _ in range(40)], *EDGE_CASE_TEXTS]
    config = BackoffConfig(
        block_bytes=2000, ngrams_per_shard=16, max_fan_out=max_fan_out
    )
    counts = count_ngrams(documents(as_at_scale, texts[:5]), config)
    rows = collect_sorted(score_against(documents(as_at_scale, texts), counts))
    for row, text in zip(rows, texts, strict=True):
        assert row[1:] == pytest.approx(
            reference_score(text, reference_ngram_counts(texts[:5], 3), Counter(), 3)
        )


@pytest.mark.parametrize(("loads", "max_fan_out"), [(400, 16), (8000, 400)])
def test_hot_key_is_spread_across_groups(spark, loads, max_fan_out):
    route = Route.to(400, loads, max_fan_out)
    hot_key = compute_addresses(np.array([2**64 - 1], np.uint64), route.shards)
    batches = [
        partition_by_shard(block, hot_key, np.array([7]), route.span)
        for block in range(400)
    ]
    ngrams = ShardedNgrams(
        spark.createDataFrame(pa.table(pa.concat_batches(batches))), route
    )
    groups = ngrams.at_shards.groupBy(*ngrams.group).count().collect()
    if ngrams.at_relays is not None:
        groups += ngrams.at_relays.groupBy("relay").count().collect()
    assert max(group["count"] for group in groups) <= 40


def test_rows_with_duplicate_or_null_ids_are_scored_separately(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", None), (None, "a b", "x")]
    scores = score_within_corpus(
        table(spark, rows, "doc_id long, text string, n_words string")
    )
    assert_leave_one_out_scores(collect_sorted(scores), [row[1] for row in rows], 3)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    corpus, path = ["a b c", "a b d"], str(tmp_path)
    with pytest.raises(IncompleteTableError):
        NgramCounts.load(spark, path)
    counts = count_ngrams(documents(spark, corpus), BackoffConfig(order=2))
    counts.save(path)
    (row,) = score_against(
        documents(spark, ["a b x"]), NgramCounts.load(spark, path)
    ).collect()
    assert row[1:] == pytest.approx(
        reference_score("a b x", reference_ngram_counts(corpus, 2), Counter(), 2)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        counts.save(path)


def test_empty_tables(spark):
    assert score_within_corpus(documents(spark, [])).collect() == []
    (row,) = score_against(
        documents(spark, ["a b"]), count_ngrams(documents(spark, []))
    ).collect()
    assert row[1:] == pytest.approx(reference_score("a b", Counter(), Counter(), 3))


def test_sample_corpus_scores_match_reference_and_reuse_exchange(
    spark, sample_dir, sample_rows, capsys
):
    scores = queries.backoff_scores(spark, sample_dir)
    assert_leave_one_out_scores(
        collect_sorted(scores), [row["text"] for row in sample_rows("documents")], 3
    )
    scores.explain()
    assert "ReusedExchange" in capsys.readouterr().out
