"""Markdown effectiveness by stock level and inventory turnover."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import ratio
from tillhouse.operators.statistics import with_median
from tillhouse.reports import measures as m
from tillhouse.rules import DEEP_MARKDOWN
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

# Bounds as multiples of a product's median stock level: below is low, above is surplus.
NORMAL_STOCK_RANGE = (Decimal("0.5"), Decimal("1.5"))


def inventory_vs_markdown(star: Star) -> DataFrame:
    """Aggregate sales by stock band and discount, with each discount's share of the band's lines.

    Bands are relative to the median stock level over a product's lines. Lines are pre-aggregated
    by stock level and discount, so best sellers do not skew the window partitions.
    """
    group_cols = ("product_id", "inventory_level", "discount_percentage")
    level_totals = (
        star.net_lines(*group_cols, "quantity", "sales_amount", "profit")
        .groupBy(*group_cols)
        .agg(m.transactions(), m.units_sold(), *m.revenue_and_profit())
    )
    level = F.col("inventory_level")
    median_level = F.col("median")
    stock_band = (
        F.when(level.isNull(), "unknown")
        .when(level < median_level * NORMAL_STOCK_RANGE[0], "low")
        .when(level > median_level * NORMAL_STOCK_RANGE[1], "surplus")
        .otherwise("normal")
    )
    band_totals = (
        with_median(level_totals, ["product_id"], "inventory_level", "transactions")
        .groupBy(stock_band.alias("stock_band"), "discount_percentage")
        .agg(
            *m.sum_counts("transactions", "units_sold"),
            ratio(F.sum("units_sold"), F.sum("transactions")).alias("avg_units"),
            *m.added_up("net_revenue", "net_profit"),
        )
    )
    return band_totals.withColumn(
        "band_share_pct", m.share_pct("transactions", "stock_band")
    )


def inventory_turnover(
    star: Star,
    fast_share_pct: int | Decimal = 20,
    deep_threshold: int | Decimal = DEEP_MARKDOWN,
) -> DataFrame:
    """Compute stock turnover by product and month, and flag deep markdowns on fast movers.

    A product is a fast mover if under ``fast_share_pct`` percent of the month's products outsold it.
    """
    lines = star.net_lines(
        "product_id",
        dates.month_start(),
        "quantity",
        "inventory_level",
        m.is_deep(deep_threshold),
    )
    product_months = checkpoint(
        lines.groupBy("product_id", "month_start").agg(
            m.units_sold(),
            F.avg("inventory_level").alias("avg_inventory"),
            F.count_if("is_deep").alias("deep_lines"),
        )
    )
    is_fast_mover = F.coalesce(F.col("units_sold") >= F.col("fast_from"), F.lit(False))
    cutoffs = F.broadcast(_fast_mover_cutoffs(product_months, fast_share_pct))
    return product_months.join(cutoffs, "month_start", "left").select(
        "product_id",
        dates.year_month(),
        "units_sold",
        "avg_inventory",
        F.when(F.col("avg_inventory") > 0, ratio("units_sold", "avg_inventory")).alias(
            "turnover"
        ),
        "deep_lines",
        is_fast_mover.alias("is_fast_mover"),
        (is_fast_mover & (F.col("deep_lines") > 0)).alias("needless_markdown"),
    )


def _fast_mover_cutoffs(
    product_months: DataFrame, fast_share_pct: int | Decimal
) -> DataFrame:
    """Return each month's minimum units sold for a fast mover, computed from a histogram."""
    month_window = Window.partitionBy("month_start")
    preceding_count = F.sum("count").over(
        month_window.orderBy(F.desc("units_sold"))
    ) - F.col("count")
    return (
        product_months.groupBy("month_start", "units_sold")
        .count()
        .withColumn(
            "is_fast",
            100 * preceding_count < F.sum("count").over(month_window) * fast_share_pct,
        )
        .filter("is_fast")
        .groupBy("month_start")
        .agg(F.min("units_sold").alias("fast_from"))
    )
