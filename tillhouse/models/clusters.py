"""K-means customer segmentation, used to cross-check the rule-based RFM segments."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import ratio, variance
from tillhouse.reports import rfm
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.warehouse.star import Star


def customer_clusters(star: Star, n_clusters: int = 6, n_init: int = 2) -> DataFrame:
    """Cluster customers by recency, frequency, spend and average discount.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is used.
    """
    activity = rfm.customer_activity(
        star, discounts=F.col("discount_percentage"), lines=F.lit(1)
    )
    customers = activity.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        ratio("discounts", "lines").alias("avg_discount_pct"),
    )
    features = _standardised_features(customers)
    if not features:
        return customers.withColumn("cluster", F.lit(0))
    assembled = customers.withColumn("features", array_to_vector(F.array(*features)))
    points = checkpoint(assembled.select("features"))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        )
        return k_means.fit(points)

    models = run_in_parallel(
        points.sparkSession, *[partial(fit, seed) for seed in range(n_init)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled).drop("features")


def _standardised_features(customers: DataFrame) -> list[Column]:
    """Standardise the non-constant features. Log transforms limit the effect of large accounts."""
    features = [
        F.col("recency_days"),
        F.log("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))),
        F.col("avg_discount_pct"),
    ]
    moments = customers.agg(
        *[F.array(F.avg(feature), variance(feature)) for feature in features]
    )
    return [
        (feature - mean) / math.sqrt(var)
        for feature, (mean, var) in zip(features, moments.first())
        if var
    ]
