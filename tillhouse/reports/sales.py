"""Revenue and profit by month, store, discount and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import (
    money,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    total,
)
from tillhouse.reports import measures as m
from tillhouse.schemas import STORE_ATTRIBUTES
from tillhouse.warehouse.star import Star


def monthly_kpis(star: Star) -> DataFrame:
    """Compute monthly revenue, profit, orders, customers, growth and YTD from net revenue lines.

    Growth uses lags of 1 and 12 rows, so a month without sales is skipped rather than counted as
    zero. The window functions run on aggregated data with one row per month.
    """
    customer_monthly_df = (
        star.net_lines(
            "customer_id", "order_date", "quantity", "sales_amount", "profit"
        )
        .groupBy(dates.month_start(), "customer_id")
        .agg(
            *m.revenue_and_profit(),
            m.units_sold(),
            m.distinct_days_in_month().alias("orders"),
        )
    )
    monthly_df = customer_monthly_df.groupBy("month_start").agg(
        *m.added_up("net_revenue", "net_profit"),
        *m.sum_counts("units_sold", "orders"),
        F.count("*").alias("active_customers"),
    )

    def revenue_growth_pct(offset: int) -> Column:
        previous_revenue = F.lag("net_revenue", offset).over(
            Window.orderBy("month_start")
        )
        return rounded_percent(
            F.col("net_revenue") - previous_revenue, previous_revenue
        )

    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return monthly_df.select(
        "month_start",
        dates.year("month_start"),
        F.month("month_start").alias("month"),
        dates.year_month(),
        "net_revenue",
        "net_profit",
        m.profit_margin_pct(),
        "orders",
        "units_sold",
        "active_customers",
        rounded_ratio("net_revenue", "orders").alias("avg_order_value"),
        revenue_growth_pct(1).alias("revenue_mom_pct"),
        revenue_growth_pct(12).alias("revenue_yoy_pct"),
        money(F.sum("net_revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def store_region_performance(star: Star) -> DataFrame:
    """Compute orders, profit, delivery time, rating and overall and country profit ranks per store.

    A customer who buys from two stores on one day counts as an order in each, so these order counts
    can sum to more than the monthly ones. Ranking runs on aggregated data with one row per store.
    """
    lines_df = star.net_lines(
        "store_id",
        "customer_id",
        "order_date",
        "sales_amount",
        "profit",
        "delivery_days",
        "customer_rating",
    )
    store_metrics_df = lines_df.groupBy("store_id").agg(
        m.orders(),
        *m.revenue_and_profit(),
        rounded_mean(m.delivery_days_decimal()).alias("avg_delivery_days"),
        rounded_mean("customer_rating").alias("avg_rating"),
    )
    profit_window = Window.orderBy(F.desc_nulls_first("net_profit"))
    return store_metrics_df.join(star.dim_store, "store_id").select(
        "store_id",
        *STORE_ATTRIBUTES,
        "orders",
        "net_revenue",
        "net_profit",
        m.profit_margin_pct(),
        rounded_ratio("net_revenue", "orders").alias("avg_order_value"),
        "avg_delivery_days",
        "avg_rating",
        F.rank().over(profit_window).alias("profit_rank"),
        F.rank()
        .over(profit_window.partitionBy("country"))
        .alias("profit_rank_in_country"),
    )


def discount_impact(star: Star) -> DataFrame:
    """Compute volume, margin and the share of loss-making lines for each discount level."""
    discount_metrics_df = (
        star.net_lines("discount_percentage", "quantity", "sales_amount", "profit")
        .groupBy("discount_percentage")
        .agg(
            m.transactions(),
            m.units_sold(),
            *m.revenue_and_profit(),
            rounded_mean("profit").alias("avg_profit_per_txn"),
            F.count_if(F.col("profit") < 0).alias("loss_making_txns"),
        )
    )
    return discount_metrics_df.select(
        "discount_percentage",
        "transactions",
        "units_sold",
        rounded_ratio("units_sold", "transactions").alias("avg_units_per_txn"),
        "net_revenue",
        "net_profit",
        m.profit_margin_pct(),
        "avg_profit_per_txn",
        "loss_making_txns",
        rounded_percent("loss_making_txns", "transactions").alias("loss_making_pct"),
    )


def payment_mix(star: Star) -> DataFrame:
    """Compute revenue and the share of net revenue lines by payment method and sales channel."""
    payment_metrics_df = (
        star.net_lines("payment_method", "sales_channel", "sales_amount")
        .groupBy("payment_method", "sales_channel")
        .agg(m.transactions(), total("sales_amount").alias("net_revenue"))
    )
    total_transactions = F.sum("transactions").over(Window.partitionBy())
    return payment_metrics_df.select(
        "payment_method",
        "sales_channel",
        "transactions",
        rounded_percent("transactions", total_transactions).alias(
            "pct_of_transactions"
        ),
        "net_revenue",
        rounded_ratio("net_revenue", "transactions").alias("avg_transaction_value"),
    )
