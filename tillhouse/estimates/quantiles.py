"""Approximate percentiles and quintiles without a global sort of orders or customers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.reports import rfm
from tillhouse.warehouse.star import ORDER_KEY_COLUMNS, Star

# Limits the rank error of an estimate to 0.1% of the row count.
ACCURACY = 1000


def order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month, with the exact order count."""
    orders = (
        star.net_lines(*ORDER_KEY_COLUMNS, "sales_amount")
        .groupBy(*ORDER_KEY_COLUMNS)
        .agg(sum_or_zero("sales_amount").cast("double").alias("value"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly = orders.groupBy(dates.month_start()).agg(
        F.count("*").alias("orders"),
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx("value", probabilities, ACCURACY).alias("order_value"),
    )
    estimates = F.inline(F.arrays_zip("percentile", "order_value"))
    exploded = monthly.select("month_start", "orders", estimates)
    return exploded.select(dates.year_month(), "percentile", "orders", "order_value")


def rfm_scores(star: Star) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Ties share a score, so bucket sizes vary."""
    activity = rfm.customer_activity(star)
    spend = F.coalesce(F.col("monetary").cast("double"), F.lit(math.inf))
    measures = dict(
        zip(rfm.SCORES, (-F.col("recency_days"), F.col("frequency"), spend))
    )
    probabilities = [level / rfm.SCORE_LEVELS for level in range(1, rfm.SCORE_LEVELS)]
    cut_points = activity.agg(
        *[
            F.percentile_approx(value, probabilities, ACCURACY)
            for value in measures.values()
        ]
    ).first()
    scores = {
        name: sum(
            [(value > threshold).cast("int") for threshold in thresholds or []],
            F.lit(1),
        )
        for (name, value), thresholds in zip(measures.items(), cut_points)
    }
    return activity.withColumns(scores).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        *scores,
        rfm.segment().alias("rfm_segment"),
    )
