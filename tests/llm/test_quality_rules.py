"""Test quality metrics against a pure-Python reference, and filtering at threshold boundaries."""

import random
import re
from collections import Counter

import pytest

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    table,
    make_oversized_text,
)
from tillhouse.llm import queries
from tillhouse.llm.ngram_classifier import fit_ngram_classifier
from tillhouse.llm.quality_rules import Thresholds, apply_rules, keep_passing

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def get_base_metrics(rows: list) -> list[tuple]:
    return [tuple(row[name] for name in BASE_COLUMNS) for row in rows]


@pytest.fixture(scope="module")
def classifier(training_sample):
    return fit_ngram_classifier(training_sample)


def test_base_metrics_match_reference(spark, classifier):
    rng = random.Random(0)
    alphabet = ["a", "b", "é", "#", " ", " ", "\n", "\r", "\u00a0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, make_oversized_text(), "p q r", "p q r"]
    results = collect_sorted(
        apply_rules(documents(spark, texts), classifier).drop("text")
    )
    assert get_base_metrics(results) == list(map(base_by_hand, texts))


def test_thresholds_are_inclusive(spark, classifier):
    words = [f"w{i}" for i in range(50)]
    texts = [words[:49], words, words[:45] + words[:15], words[:44] + words[:15]]
    docs = documents(spark, map(" ".join, texts))
    results = collect_sorted(
        apply_rules(docs, classifier, Thresholds(min_probability=0))
    )
    assert [row.kept for row in results] == [False, True, True, False]


def test_classifier_rejects_junk_that_passes_base_rules(spark, classifier):
    prose = make_prose(random.Random(5), 200)
    rows = [
        (1, prose, "x"),
        (1, prose, None),
        (None, prose.replace(" ", "### "), "x"),
        (3, None, "x"),
    ]
    docs = table(spark, rows, "doc_id long, text string, kept string")
    results = collect_sorted(
        apply_rules(docs.selectExpr("*", "0 AS record"), classifier)
    )
    assert [(row.base_failed, row.kept, row.record) for row in results] == [
        (False, True, 0),
        (False, True, 0),
        (True, False, 0),
        (False, False, 0),
    ]
    assert {row.kept for row in keep_passing(docs, classifier).collect()} == {"x", None}
    assert apply_rules(documents(spark, []), classifier).collect() == []


def test_sample_corpus_matches_reference_metrics_and_labels(
    spark, sample_dir, sample_rows
):
    results = collect_sorted(queries.quality_verdicts(spark, sample_dir))
    assert get_base_metrics(results) == [
        base_by_hand(row["text"]) for row in sample_rows("documents")
    ]
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels")}
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept != labels[row.doc_id] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )
