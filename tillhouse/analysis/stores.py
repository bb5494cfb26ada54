"""Profitability by region, channel, store, product and sales representative."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import mean, percent, ratio
from tillhouse.reports import measures as m
from tillhouse.session import initial_shuffle_partitions
from tillhouse.warehouse.star import Star

GEO_HIERARCHY = ("country", "region", "store_id")

# Each drill-down level groups by one more GEO_HIERARCHY column than the previous level.
GEO_LEVELS = ("all", "country", "region", "store")


def _profit_rank(*partition_cols: str) -> Column:
    """Rank aggregated rows by descending profit. The rank is null where profit is null."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_last("net_profit")
    )
    return F.when(F.col("net_profit").isNotNull(), F.rank().over(window)).alias(
        "profit_rank"
    )


def region_channel_profit(star: Star) -> DataFrame:
    """Compute orders, margin, discount, delivery time and profit rank by region and channel."""
    lines = star.net_lines(
        "store_id",
        "sales_channel",
        "customer_id",
        "order_date",
        "sales_amount",
        "profit",
        "discount_percentage",
        "delivery_days",
    )
    summary = (
        star.with_attributes(lines, "country", "region")
        .groupBy("country", "region", "sales_channel")
        .agg(
            m.orders(),
            *m.revenue_and_profit(),
            percent(F.sum("profit"), F.sum("sales_amount")).alias("margin_pct"),
            mean("discount_percentage").alias("avg_discount_pct"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )
    return summary.select("*", _profit_rank())


def profit_drilldown(star: Star) -> DataFrame:
    """Compute totals with exact order and customer counts at every geography and time level.

    A plain rollup with two distinct counts would shuffle every line 36 times. Instead, each
    customer is counted within a single task, and only the small aggregated result is rolled up.
    """
    geo_cols = ["geo_level", *GEO_HIERARCHY]
    customer_window = Window.partitionBy("customer_id", *geo_cols).orderBy(
        "month_start"
    )
    previous_month = F.lag("month_start").over(customer_window)

    def is_first_in(period: str) -> Column:
        return ~F.trunc(previous_month, period).eqNullSafe(
            F.trunc("month_start", period)
        )

    first_visit_flags = {
        "all": previous_month.isNull(),
        "year": is_first_in("year"),
        "quarter": is_first_in("quarter"),
    }
    quarterly_totals = (
        _rollup_customer_months(star)
        .withColumns(
            {f"first_in_{level}": flag for level, flag in first_visit_flags.items()}
        )
        .groupBy(
            *geo_cols,
            dates.year("month_start"),
            F.quarter("month_start").alias("quarter"),
        )
        .agg(
            *m.sum_counts("transactions", "orders"),
            *[
                F.count_if(f"first_in_{level}").alias(f"first_in_{level}")
                for level in first_visit_flags
            ],
            *m.added_up("net_revenue", "net_profit"),
        )
    )
    time_structs = [
        _rollup_level("time_level", level, ("year", "quarter"), depth).withField(
            "customers", F.col(f"first_in_{level}")
        )
        for depth, level in enumerate(first_visit_flags)
    ]
    return (
        quarterly_totals.select(
            *geo_cols,
            F.inline(F.array(*time_structs)),
            "transactions",
            "orders",
            "net_revenue",
            "net_profit",
        )
        .groupBy("geo_level", "time_level", *GEO_HIERARCHY, "year", "quarter")
        .agg(
            *m.sum_counts("transactions", "orders", "customers"),
            *m.added_up("net_revenue", "net_profit"),
        )
    )


def _rollup_level(
    level_col: str, level: str, hierarchy: tuple[str, ...], depth: int
) -> Column:
    """Build a struct of the level name and hierarchy columns, null from index ``depth`` on."""
    fields = [
        F.when(F.lit(i < depth), F.col(name)).alias(name)
        for i, name in enumerate(hierarchy)
    ]
    return F.struct(F.lit(level).alias(level_col), *fields)


def _rollup_customer_months(star: Star) -> DataFrame:
    """Aggregate lines, orders, revenue and profit by customer and month at each geography level.

    Pre-aggregation leaves at most one row per customer, store and month before the repartition.
    Those rows then expand fourfold, so the partition count is fixed to prevent AQE coalescing.
    """
    monthly_totals = (
        star.net_lines(
            "customer_id", "store_id", "order_date", "sales_amount", "profit"
        )
        .groupBy("customer_id", "store_id", dates.month_start())
        .agg(
            m.transactions(),
            *m.revenue_and_profit(),
            F.bit_or(dates.day_bit()).alias("days"),
        )
    )
    geo_structs = [
        _rollup_level("geo_level", level, GEO_HIERARCHY, depth)
        for depth, level in enumerate(GEO_LEVELS)
    ]
    return (
        star.with_attributes(monthly_totals, "country", "region")
        .repartition(initial_shuffle_partitions(star.spark), "customer_id")
        .select(
            *monthly_totals.drop("store_id").columns, F.inline(F.array(*geo_structs))
        )
        .groupBy("customer_id", "geo_level", *GEO_HIERARCHY, "month_start")
        .agg(
            *m.sum_counts("transactions"),
            F.bit_count(F.bit_or("days")).alias("orders"),
            *m.added_up("net_revenue", "net_profit"),
        )
    )


def top_bottom_products(star: Star, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most and least profitable products per store and year, including ties.

    Each task applies the rank limit before the shuffle, so no single task sorts all of a store's
    products.
    """
    group_cols = ("store_id", "year", "product_id")
    lines = star.net_lines(
        "store_id",
        dates.year(),
        "product_id",
        "quantity",
        "sales_amount",
        "profit",
        where=m.has_amounts(),
    )
    sort_key = F.when(F.col("side") == "top", -F.col("net_profit")).otherwise(
        F.col("net_profit")
    )
    rank = F.rank().over(
        Window.partitionBy("store_id", "year", "side").orderBy(sort_key)
    )
    ranked_products = (
        lines.groupBy(*group_cols)
        .agg(m.units_sold(), *m.revenue_and_profit())
        .withColumn("side", F.explode(F.lit(["top", "bottom"])))
        .withColumn("profit_rank", rank)
        .filter(F.col("profit_rank") <= top_n)
    )
    return ranked_products.join(star.named_products, "product_id", "left").select(
        "store_id",
        "year",
        "side",
        "product_id",
        "product_name",
        "profit_rank",
        "units_sold",
        "net_revenue",
        "net_profit",
    )


def representative_performance(star: Star) -> DataFrame:
    """Rank each store's representatives by profit, with their average discount and return rate.

    The store's average discount includes lines with no sales representative.
    """
    group_cols = ("store_id", "sales_representative")
    lines = star.net_lines(
        *group_cols,
        "customer_id",
        "order_date",
        "sales_amount",
        "profit",
        "discount_percentage",
        "is_returned",
    )
    rep_totals = lines.groupBy(*group_cols).agg(
        m.transactions(),
        m.orders(),
        *m.revenue_and_profit(),
        F.sum("discount_percentage").alias("discounts"),
        F.count_if("is_returned").alias("returned"),
    )
    window = Window.partitionBy("store_id")
    store_discount = ratio(
        F.sum("discounts").over(window), F.sum("transactions").over(window)
    )
    rep_discount = ratio("discounts", "transactions")
    return (
        rep_totals.withColumn("store_discount", store_discount)
        .filter("sales_representative IS NOT NULL")
        .select(
            *group_cols,
            "transactions",
            "orders",
            "net_revenue",
            "net_profit",
            rep_discount.alias("avg_discount_pct"),
            (rep_discount - F.col("store_discount")).alias("discount_vs_store"),
            percent("returned", "transactions").alias("return_rate_pct"),
            _profit_rank("store_id"),
        )
    )
