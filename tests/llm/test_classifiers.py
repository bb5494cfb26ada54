"""Tests for labelled sampling, calibration and both classifiers' accuracy on held-out texts."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_labelled_texts,
    table,
    make_oversized_text,
)
from tillhouse.llm import queries
from tillhouse.llm.compression_classifier import (
    classify,
    fit_classifier,
    filter_by_quality,
)
from tillhouse.llm.ngram_classifier import Features, fit_ngram_classifier
from tillhouse.llm.training import Sample, labelled_sample, platt_scaling, sigmoid

LABELS_SCHEMA = "doc_id long, quality long"

parametrize_classifiers = pytest.mark.parametrize(
    "fit", [fit_classifier, fit_ngram_classifier]
)


def test_sample_respects_limits_and_reweights_to_class_sizes(spark):
    docs = documents(
        spark, ["x" * 5000, *["bad text"] * 9, *["a much longer good text"] * 90]
    )
    labels = table(
        spark, [(doc_id, int(doc_id >= 10)) for doc_id in range(100)], LABELS_SCHEMA
    )
    sample = labelled_sample(docs, labels, rows_per_class=20, bytes_per_class=230)
    assert (
        sample.texts.to_pylist() == ["bad text"] * 9 + ["a much longer good text"] * 10
    )
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([10, 90])
    assert len(labelled_sample(docs, labels, rows_per_class=3).labels) == 6


def test_sample_ignores_invalid_labels_and_deduplicates_rows(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    docs = table(spark, rows, "doc_id long, text string").selectExpr(
        "*", "'x' AS label"
    )
    labels = table(
        spark,
        [(1, 1), (1, 0), (2, 1), (3, None), (4, 7), (5, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    sample = labelled_sample(docs, labels)
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["a", ""], [0, 1])


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(5, 2, (20_000, 1))
    labels = (rng.random(20_000) < sigmoid(1.5 * margins[:, 0] - 6)).astype(int)
    fitted = platt_scaling(margins, labels, np.ones(20_000))
    assert [*fitted.slopes, fitted.intercept] == pytest.approx([1.5, -6], rel=0.05)


@parametrize_classifiers
def test_held_out_predictions_are_accurate_and_calibrated(fit, training_sample):
    texts, labels = zip(*make_labelled_texts(seed=2, count=400))
    scores = np.array(fit(training_sample).probabilities(pa.array(texts)))
    assert np.mean((scores >= 0.5) == labels) >= 0.98
    assert np.mean((scores - labels) ** 2) < 0.02
    assert scores.mean() == pytest.approx(0.75, abs=0.03)


@parametrize_classifiers
def test_score_uses_full_text_and_is_independent_of_batch(fit, training_sample):
    classifier = fit(training_sample)
    good_text = training_sample.texts[-1].as_py()
    texts = [
        good_text,
        good_text + " " + make_oversized_text()[:30_000].replace(" ", " | "),
        "",
        good_text,
    ]
    batch_scores = np.array(classifier.probabilities(pa.array(texts)))
    individual_scores = [
        np.array(classifier.probabilities(pa.array([text])))[0] for text in texts
    ]
    assert batch_scores.tolist() == pytest.approx(individual_scores)
    assert batch_scores[0] > 0.5 > batch_scores[1]


@parametrize_classifiers
@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 1, 1], 0.5)]
)
def test_uninformative_training_data_falls_back_to_prior(fit, labels, expected):
    texts = pa.array([""] * len(labels), pa.string())
    classifier = fit(Sample(texts, np.array(labels, int), np.ones(len(labels))))
    assert np.array(classifier.probabilities(pa.array([""]))) == pytest.approx(
        expected, abs=0.3
    )
    if 0 not in labels:
        assert np.array(classifier.probabilities(pa.array(["any"]))) == pytest.approx(
            expected
        )


def test_features_are_l2_normalised_word_bigram_and_char_trigram_counts():
    doc_indices, _, values = Features().of(pa.array(["", "éb éb", "z"]))
    # "éb" occurs twice; the word bigram and the trigrams "éb ", "b é" and " éb" occur once each.
    assert sorted(values[doc_indices == 1] * math.sqrt(8)) == pytest.approx(
        [1, 1, 1, 1, 2]
    )
    assert values[doc_indices != 1].tolist() == [1]


def test_classify_scores_edge_cases_and_overwrites_conflicting_columns(
    spark, training_sample
):
    classifier = fit_classifier(training_sample)
    texts = [*EDGE_CASE_TEXTS, make_oversized_text(), training_sample.texts[0].as_py()]
    rows = [(doc_id, text, "old") for doc_id, text in enumerate(texts)] + [
        (None, "one", None)
    ] * 2
    docs = table(spark, rows, "doc_id long, text string, score string")
    scored = collect_sorted(classify(docs, classifier).drop("text"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score and scored[3].score == scored[-1].score
    assert [row.predicted for row in scored[-4:-2]] == [1, 0]
    filtered_df = filter_by_quality(docs, classifier)
    assert filtered_df.schema == docs.schema and filtered_df.count() == sum(
        row.predicted for row in scored
    )


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    classifier = fit_classifier(labelled_sample(docs, table(spark, [], LABELS_SCHEMA)))
    assert classify(docs, classifier).collect() == []


def test_sample_corpus_meets_held_out_recall_thresholds(spark, sample_dir, sample_rows):
    result = queries.compression_quality(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    scored = {row.doc_id: row for row in result.collect()}
    assert len(scored) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [row for row in sample_rows("labels") if scored[row["doc_id"]].held_out]
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
