"""Cancellation, return and delivery reports. Unlike the others, these include cancelled lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import rounded_percent, rounded_ratio, sum_or_zero
from tillhouse.operators.statistics import with_median
from tillhouse.reports import measures as m
from tillhouse.warehouse.star import Star


def return_cancel_rates(star: Star) -> DataFrame:
    """Compute cancellation rate, return rate and returned revenue per category and region.

    The return rate divides all returned lines, including cancelled ones, by the non-cancelled
    lines, so it can exceed 100%.
    """
    lines = star.facts(
        "product_id",
        "store_id",
        "sales_amount",
        "is_cancelled",
        "is_returned",
        "status_return_mismatch",
    )
    refund_amount = F.when(
        F.col("is_returned") & ~F.col("is_cancelled"), F.col("sales_amount")
    )
    totals = (
        star.with_attributes(lines, "product_category", "country", "region")
        .groupBy("product_category", "country", "region")
        .agg(
            m.transactions(),
            F.count_if("is_cancelled").alias("cancelled_txns"),
            F.count_if("is_returned").alias("returned_txns"),
            F.count_if("status_return_mismatch").alias("status_mismatch_txns"),
            sum_or_zero(refund_amount).alias("returned_revenue"),
        )
    )
    non_cancelled_txns = F.col("transactions") - F.col("cancelled_txns")
    return totals.select(
        *totals.columns[:-1],
        rounded_percent("cancelled_txns", "transactions").alias("cancel_rate_pct"),
        rounded_percent("returned_txns", non_cancelled_txns).alias("return_rate_pct"),
        "returned_revenue",
    )


def delivery_performance(star: Star) -> DataFrame:
    """Compute mean and median delivery days, cancel/return rates and rating per shipping method.

    Returns and ratings exclude cancelled lines.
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
    histogram = lines.groupBy("shipping_method", "delivery_days").agg(
        m.transactions(),
        F.count_if("is_cancelled").alias("cancelled"),
        F.count_if(not_cancelled).alias("kept"),
        F.count_if(not_cancelled & F.col("is_returned")).alias("returned"),
        F.sum(rating).alias("stars"),
        F.count(rating).alias("rated"),
    )
    total_days = F.sum(m.delivery_days_decimal() * F.col("transactions"))
    return (
        with_median(histogram, ["shipping_method"], "delivery_days", "transactions")
        .groupBy("shipping_method")
        .agg(
            *m.sum_counts("transactions"),
            rounded_ratio(total_days, F.max("observations")).alias("avg_delivery_days"),
            F.max("median").cast("decimal(24,1)").alias("median_delivery_days"),
            rounded_percent(F.sum("cancelled"), F.sum("transactions")).alias(
                "cancel_rate_pct"
            ),
            rounded_percent(F.sum("returned"), F.sum("kept")).alias("return_rate_pct"),
            rounded_ratio(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )
