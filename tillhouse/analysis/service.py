"""Analyses of return reasons and of delivery time against ratings, cancellations and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import mean, percent, ratio, sum_or_zero, variance
from tillhouse.functions.text import UNKNOWN
from tillhouse.reports import measures as m
from tillhouse.rules import VALID_DELIVERY_DAYS_RANGE, RATING_SCALE
from tillhouse.warehouse.star import Star

# Maps each lead time band to its inclusive upper bound in days.
LEAD_TIME_BANDS = {"0": 0, "1-2": 2, "3-5": 5, "6-10": 10}
SLOWEST_BAND = "11+"


def lead_band(days: Column) -> Column:
    band = F.when(days.isNull() | (days < 0), "unknown")
    for label, max_days in LEAD_TIME_BANDS.items():
        band = band.when(days <= max_days, label)
    return band.otherwise(SLOWEST_BAND)


def delivery_days_outcomes(star: Star) -> DataFrame:
    """Aggregate cancellations, returns and ratings by shipping method and lead time band.

    Return rates and ratings exclude cancelled lines.
    """
    not_cancelled = ~F.col("is_cancelled")
    rating = F.when(not_cancelled, F.col("customer_rating"))
    lines = star.facts(
        "shipping_method",
        "delivery_days",
        "customer_rating",
        "is_cancelled",
        "is_returned",
    )
    band = lead_band(F.col("delivery_days")).alias("lead_band")
    return lines.groupBy("shipping_method", band).agg(
        m.transactions(),
        percent(F.count_if("is_cancelled"), F.count("*")).alias("cancel_rate_pct"),
        percent(
            F.count_if(not_cancelled & F.col("is_returned")), F.count_if(not_cancelled)
        ).alias("return_rate_pct"),
        F.count(rating).alias("rated_lines"),
        mean(rating).alias("avg_rating"),
    )


def delivery_rating_correlation(star: Star) -> DataFrame:
    """Compute the correlation and slope of rating on delivery days by shipping method and year.

    Only reported delivery days are used. Imputed values would bias the correlation towards zero.
    """
    days = F.col("reported_delivery_days")
    rating = F.col("customer_rating")
    lines = star.screened_net_lines(
        "shipping_method",
        dates.year(),
        days.cast("double").alias("days"),
        rating.cast("double").alias("stars"),
        among=F.col("raw_customer_rating").isNotNull(),
        where=days.between(*VALID_DELIVERY_DAYS_RANGE) & rating.between(*RATING_SCALE),
    )
    covariance = F.covar_pop("days", "stars")
    return lines.groupBy("shipping_method", "year").agg(
        F.count("*").alias("rated_lines"),
        ratio(covariance, F.sqrt(variance("days") * variance("stars"))).alias(
            "correlation"
        ),
        ratio(covariance, variance("days")).alias("stars_per_day"),
    )


def return_reasons(star: Star, top_n: int = 5) -> DataFrame:
    """List the ``top_n`` most common return reasons per product category, with their revenue.

    Free-text reasons have high cardinality, so category totals come from a grouping set instead of
    a window over all reasons. The subtotal row ranks first and is dropped after computing shares.
    """
    reason = F.coalesce(F.nullif("return_reason", F.lit("")), F.lit(UNKNOWN)).alias(
        "reason"
    )
    lines = star.net_lines(
        "product_id", reason, "sales_amount", among=F.col("is_returned")
    )
    group_cols = ["product_category", "reason"]
    counts = (
        star.with_attributes(lines, "product_category")
        .groupingSets([group_cols, ["product_category"]], *group_cols)
        .agg(
            F.count("*").alias("returned_lines"),
            sum_or_zero("sales_amount").alias("returned_revenue"),
        )
    )
    category_window = Window.partitionBy("product_category")
    rank_window = category_window.orderBy(
        F.desc("returned_lines"), F.asc_nulls_first("reason")
    )
    row_num = F.row_number().over(rank_window)
    top_reasons = counts.withColumn("place", row_num).filter(
        F.col("place") <= top_n + 1
    )
    return top_reasons.select(
        "product_category",
        (F.col("place") - 1).alias("position"),
        "reason",
        "returned_lines",
        "returned_revenue",
        percent("returned_lines", F.max("returned_lines").over(category_window)).alias(
            "share_pct"
        ),
    ).filter("position > 0")
