"""Customer lifecycle, retention, profitability and demographic analyses.

Lines are aggregated by day or month before any window partitioned by customer. This limits skew:
even the walk-in account, with a large share of all lines, has at most one row per calendar day.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import money, percent, total, sum_or_zero
from tillhouse.operators.ordering import rank_descending, tile_of_position
from tillhouse.reports import measures as m
from tillhouse.rules import DEEP_MARKDOWN, MARGIN_FLOOR
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

NEW = "New Customer"
RETURNING = "Returning Customer"


def customer_lifecycle(star: Star) -> DataFrame:
    """Classify each order as new or returning, and flag mismatches with the source label."""
    orders = (
        star.screened_net_lines(
            "customer_id", "order_date", "customer_segment", "sales_amount"
        )
        .groupBy("customer_id", "order_date")
        .agg(
            sum_or_zero("sales_amount").alias("order_value"),
            F.count_if(F.col("customer_segment") == NEW).alias("labelled_new"),
            F.count_if(F.col("customer_segment") == RETURNING).alias(
                "labelled_returning"
            ),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    row_num = F.row_number().over(customer_window)
    mislabelled = F.when(row_num == 1, F.col("labelled_returning")).otherwise(
        F.col("labelled_new")
    )
    return orders.select(
        "customer_id",
        "order_date",
        row_num.alias("order_number"),
        F.when(row_num == 1, NEW).otherwise(RETURNING).alias("lifecycle"),
        F.datediff("order_date", F.lag("order_date").over(customer_window)).alias(
            "days_since_previous"
        ),
        "order_value",
        money(F.sum("order_value").over(customer_window)).alias("value_to_date"),
        (mislabelled > 0).alias("label_disagrees"),
    )


def repeat_buyers_vs_deal_seekers(
    star: Star,
    deep_threshold: int | Decimal = DEEP_MARKDOWN,
    margin_floor: Decimal = MARGIN_FLOOR,
) -> DataFrame:
    """Aggregate customers by repeat-buyer, deal-seeker and high-margin flags.

    A deal seeker bought more than half of their lines at a deep markdown.
    """
    lines = star.net_lines(
        "customer_id",
        "order_date",
        "sales_amount",
        "profit",
        m.is_deep(deep_threshold),
        where=m.has_amounts(),
    )
    customers = lines.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("orders"),
        (2 * F.count_if("is_deep") > F.count("*")).alias("is_deal_seeker"),
        *m.revenue_and_profit(),
    )
    revenue = F.col("net_revenue")
    segments = customers.groupBy(
        (F.col("orders") > 1).alias("is_repeat"),
        "is_deal_seeker",
        ((revenue > 0) & (F.col("net_profit") >= revenue * margin_floor)).alias(
            "is_high_margin"
        ),
    ).agg(
        m.customers(), *m.sum_counts("orders"), *m.added_up("net_revenue", "net_profit")
    )
    return segments.select(
        "is_repeat",
        "is_deal_seeker",
        "is_high_margin",
        "customers",
        m.share_pct("customers").alias("customer_pct"),
        "orders",
        "net_revenue",
        "net_profit",
    )


def customer_profit_ranking(star: Star) -> DataFrame:
    """Rank all customers by descending profit, with cumulative profit share and decile."""
    customers = checkpoint(
        star.net_lines("customer_id", "profit")
        .groupBy("customer_id")
        .agg(sum_or_zero("profit").alias("net_profit"))
    )
    customer_count, total_profit = customers.agg(
        F.count("*"), sum_or_zero("net_profit")
    ).first()
    return rank_descending(customers, "net_profit", "customer_id").select(
        "customer_id",
        "net_profit",
        F.col("rank").alias("profit_rank"),
        "position",
        money("running_total").alias("running_profit"),
        percent("running_total", F.lit(total_profit)).alias("running_share_pct"),
        tile_of_position(F.col("position"), customer_count, tiles=10).alias("decile"),
    )


def cohort_retention(
    star: Star, deep_threshold: int | Decimal = DEEP_MARKDOWN
) -> DataFrame:
    """Compute monthly retention and profit for cohorts defined by first purchase month.

    A cohort is split by whether the customer's first day included a deep markdown.
    """
    deep_markdown_date = F.when(F.col("is_deep"), F.col("order_date"))
    customer_months = (
        star.net_lines("customer_id", "order_date", "profit", m.is_deep(deep_threshold))
        .groupBy("customer_id", dates.month_start())
        .agg(
            F.min("order_date")
            .eqNullSafe(F.min(deep_markdown_date))
            .alias("opens_deep"),
            total("profit").alias("net_profit"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    cohort_months = (
        customer_months.withColumn(
            "first_month", F.first("month_start").over(customer_window)
        )
        .withColumn("won_by_markdown", F.first("opens_deep").over(customer_window))
        .groupBy("first_month", "won_by_markdown", "month_start")
        .agg(F.count("*").alias("active_customers"), *m.added_up("net_profit"))
    )
    cohort_window = Window.partitionBy("first_month", "won_by_markdown")
    cohort_size = F.max("active_customers").over(cohort_window)
    return cohort_months.select(
        dates.year_month("first_month").alias("cohort"),
        "won_by_markdown",
        F.months_between("month_start", "first_month")
        .cast("int")
        .alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "net_profit",
    )


def demographic_mix(star: Star) -> DataFrame:
    """Aggregate sales by age band, gender and product category."""
    lines = star.net_lines("customer_id", "product_id", "sales_amount", "profit")
    purchases = (
        star.with_attributes(lines, "product_category")
        .groupBy("customer_id", "product_category")
        .agg(m.transactions(), *m.revenue_and_profit())
    )
    group_cols = ("age_band", "customer_gender")
    return (
        purchases.join(star.customer_identities, "customer_id")
        .groupBy(*group_cols, "product_category")
        .agg(
            m.customers(),
            *m.sum_counts("transactions"),
            *m.added_up("net_revenue", "net_profit"),
        )
        .withColumn("revenue_share_pct", m.share_pct("net_revenue", *group_cols))
    )
