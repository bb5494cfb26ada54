"""Detect anomalies that pass reconciliation and only appear in comparison with other lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import money, ratio, sum_or_zero
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.statistics import with_median
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star


def price_outliers(
    star: Star, factor: int | Decimal = 5, min_lines: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their product's yearly median.

    Their amounts are consistent with their price, so no row-level rule can catch them. Outliers
    are detected on a price histogram, and only the outlier prices are joined back to the lines.
    """
    join_keys = ["product_id", "year", "unit_price"]
    priced_lines = checkpoint(
        star.facts(
            "product_id", dates.year(), "unit_price", where=F.col("unit_price") > 0
        )
    )
    histogram = with_median(
        priced_lines.groupBy(*join_keys).count(),
        ["product_id", "year"],
        "unit_price",
        "count",
    )
    price = F.col("unit_price")
    median = F.col("median")
    outliers = histogram.filter(
        (F.col("observations") >= min_lines)
        & ((price >= median * factor) | (price * factor <= median))
    )
    return join_lookup(priced_lines, checkpoint(outliers), join_keys, "inner").select(
        "transaction_id",
        *join_keys,
        median.cast("double").alias("median_price"),
        F.col("observations").alias("peer_lines"),
        ratio(price, median).alias("price_ratio"),
    )


def daily_revenue_anomalies(
    star: Star, window_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Return store-days where the absolute rolling z-score of revenue exceeds ``threshold``.

    The baseline is the preceding ``window_days`` days. Days without sales between a store's first
    and last sale are filled with zero so that outages are detected.
    """
    daily_revenue = (
        star.net_lines("store_id", "order_date", "sales_amount")
        .groupBy("store_id", "order_date")
        .agg(sum_or_zero("sales_amount").alias("takings"))
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    gap_filled = (
        daily_revenue.withColumn(
            "until", F.coalesce(F.date_sub(next_order_date, 1), "order_date")
        )
        .withColumn("full_date", F.explode(F.sequence("order_date", "until")))
        .withColumn(
            "net_revenue", money(F.expr("if(full_date = order_date, takings, 0)"))
        )
    )

    window = (
        Window.partitionBy("store_id")
        .orderBy("full_date")
        .rowsBetween(-window_days, -1)
    )
    has_valid_baseline = (F.count("*").over(window) == window_days) & (
        F.min("net_revenue").over(window) < F.max("net_revenue").over(window)
    )
    rolling_stats = gap_filled.select(
        "store_id",
        "full_date",
        "net_revenue",
        ratio(F.sum("net_revenue").over(window), F.lit(window_days)).alias(
            "baseline_mean"
        ),
        F.when(has_valid_baseline, F.stddev_samp("net_revenue").over(window)).alias(
            "baseline_sd"
        ),
    )
    z_score = ratio(F.col("net_revenue") - F.col("baseline_mean"), "baseline_sd")
    return rolling_stats.withColumn("z_score", z_score).filter(
        F.abs("z_score") > threshold
    )
