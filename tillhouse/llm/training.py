"""Shared classifier training utilities: size-limited sampling and probability calibration."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.session import checkpoint

ROWS_PER_CLASS = 2000
BYTES_PER_CLASS = 4 * 1024 * 1024
FOLDS = 4


@dataclass(frozen=True)
class Sample:
    """Full texts with binary labels, weighted by the number of labelled rows each represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> Sample:
    """Take a stratified sample by ``doc_id`` hash, with row and byte limits per class.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Duplicate ids
    are reduced to their minimum label and minimum text in byte order. Null texts become empty
    strings. A text that exceeds its class's remaining byte budget is skipped, never truncated.
    """
    label = F.col(label_column).cast("int")
    ids = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    ids = join_lookup(
        docs.select("doc_id"), checkpoint(ids), ["doc_id"], "inner"
    ).distinct()
    ids = checkpoint(ids.withColumn("draw", F.xxhash64("doc_id")))
    class_sizes = dict(ids.groupBy("label").count().collect())

    negatives, positives = [
        ids.filter(F.col("label") == c).orderBy("draw").limit(rows_per_class)
        for c in (0, 1)
    ]
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    text = F.make_valid_utf8(F.coalesce(F.min("text"), F.lit("")))
    sampled = checkpoint(sampled.groupBy("draw", "label").agg(text.alias("text")))

    keys = pa.table(
        {
            "draw": pa.array(
                _select_within_byte_budget(sampled, bytes_per_class), pa.int64()
            )
        }
    )
    selected = sampled.join(
        F.broadcast(docs.sparkSession.createDataFrame(keys)), "draw"
    )
    rows = selected.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    classes = rows["label"].to_numpy()
    population_sizes = np.array([class_sizes.get(c, 0) for c in (0, 1)])
    weights = population_sizes[classes] / np.bincount(classes, minlength=2)[classes]
    return Sample(rows["text"].combine_chunks(), classes, weights)


def _select_within_byte_budget(sampled: DataFrame, bytes_per_class: int) -> list[int]:
    bytes_used, selected_keys = Counter(), []
    sizes = sampled.select("draw", "label", F.octet_length("text")).collect()
    for key, label, size in sorted(sizes):
        if bytes_used[label] + size <= bytes_per_class:
            bytes_used[label] += size
            selected_keys.append(key)
    return selected_keys


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Maps raw margins (one row per text) to positive-class probabilities."""

    slopes: np.ndarray | float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid((self.slopes * margins).sum(axis=1) + self.intercept)


def cross_calibrate(
    sample: Sample, fit_and_score: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Calibration:
    """Fit a calibration on out-of-fold margins.

    ``fit_and_score(train_indices, test_indices)`` fits on the training rows and returns margins
    for the test rows. If either class has fewer than two texts, cross-validation is not possible
    and every text gets the smoothed positive-class prior, which is 0.5 for an empty sample.
    """
    neg_weight, pos_weight = np.bincount(sample.labels, sample.weights, minlength=2)
    if np.bincount(sample.labels, minlength=2).min() < 2:
        return Calibration(0.0, float(np.log((pos_weight + 1) / (neg_weight + 1))))
    indices = np.arange(len(sample.labels))
    folds = [indices[offset::FOLDS] for offset in range(FOLDS)]
    margins = np.concatenate(
        [fit_and_score(np.setdiff1d(indices, fold), fold) for fold in folds]
    )
    test_indices = np.concatenate(folds)
    return platt_scaling(
        margins, sample.labels[test_indices], sample.weights[test_indices]
    )


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit a sigmoid by damped Newton steps. Label smoothing keeps it finite on separable data."""
    n_neg, n_pos = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    scales = np.maximum(margins.std(axis=0), 1e-6)
    means = margins.mean(axis=0)
    design = np.column_stack([(margins - means) / scales, np.ones(len(margins))])
    norm_weights = weights / weights.sum()

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return norm_weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(design.shape[1])
    ridge = 1e-9 * np.eye(len(coefs))
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (norm_weights * probs * (1 - probs))) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (norm_weights * (probs - targets)))
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = coefs[:-1] / scales
    return Calibration(slopes, float(coefs[-1] - slopes @ means))
