"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import rounded_ratio, total
from tillhouse.operators.ordering import with_tiles
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.warehouse.star import Star

SCORE_LEVELS = 5
SCORES = ("r_score", "f_score", "m_score")

# Inclusive recency, frequency and monetary score ranges for each segment.
# A customer is assigned to the first matching segment.
SEGMENTS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal": ((3, 5), (3, 5), (1, 5)),
    "New / Promising": ((4, 5), (1, 2), (1, 5)),
    "At Risk": ((1, 2), (4, 5), (1, 5)),
    "Lost": ((1, 2), (1, 2), (1, 5)),
}
OTHER_SEGMENT = "Needs Attention"


def segment(score_cols: tuple[str, ...] = SCORES) -> Column:
    """Derive the RFM segment from the given recency, frequency and monetary score columns."""

    def scores_in_ranges(ranges) -> Column:
        conditions = [
            f"{col} BETWEEN {low} AND {high}"
            for col, (low, high) in zip(score_cols, ranges)
        ]
        return F.expr(" AND ".join(conditions))

    matches = [
        F.when(scores_in_ranges(ranges), name) for name, ranges in SEGMENTS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_SEGMENT))


def customer_activity(star: Star, **extra_sums: Column) -> DataFrame:
    """Compute last order date, RFM metrics and ``extra_sums`` per customer with net revenue lines.

    Recency is measured from the latest date in the fact table, so the result does not depend on
    the run date. The aggregate is checkpointed because scoring reads it more than once.
    """
    is_net = F.col("is_net_revenue")
    lines_df = star.facts(
        "customer_id",
        "order_date",
        "is_net_revenue",
        "sales_amount",
        *[amount.alias(name) for name, amount in extra_sums.items()],
    )
    daily_df = lines_df.groupBy("customer_id", "order_date").agg(
        F.when(F.bool_or(is_net), F.col("order_date")).alias("order_day"),
        *[
            F.sum(F.when(is_net, F.col(name))).alias(name)
            for name in ["sales_amount", *extra_sums]
        ],
    )
    customers_df = checkpoint(
        daily_df.groupBy("customer_id").agg(
            F.max("order_date").alias("last_seen"),
            F.max("order_day").alias("last_order_date"),
            F.count("order_day").alias("frequency"),
            total("sales_amount").alias("monetary"),
            *[F.sum(name).alias(name) for name in extra_sums],
        )
    )
    as_of_date = customers_df.agg(F.max("last_seen")).first()[0]
    recency = F.datediff(F.lit(as_of_date).cast("date"), "last_order_date")
    return (
        customers_df.filter("frequency > 0")
        .withColumn("recency_days", recency)
        .drop("last_seen")
    )


def with_scores(activity_df: DataFrame) -> DataFrame:
    """Add the three RFM scores (exact quintiles, ties broken by customer ID) and ``rfm_segment``."""
    measures = (-F.col("recency_days"), F.col("frequency"), 100 * F.col("monetary"))
    scored_df = with_tiles(
        activity_df, dict(zip(SCORES, measures)), "customer_id", SCORE_LEVELS
    )
    return scored_df.withColumn("rfm_segment", segment())


def customer_rfm(star: Star) -> DataFrame:
    """Return attributes, RFM metrics, scores and segment per customer with net revenue lines."""
    customer_cols = (
        "customer_id",
        "customer_name",
        "customer_gender",
        "age_band",
        "latest_segment",
    )
    scores_df, customers_df = run_in_parallel(
        star.spark,
        lambda: with_scores(customer_activity(star)),
        lambda: star.lookup("customer", *customer_cols),
    )
    return scores_df.join(customers_df, "customer_id").select(
        *customer_cols,
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        rounded_ratio("monetary", "frequency").alias("avg_order_value"),
        *SCORES,
        "rfm_segment",
    )
