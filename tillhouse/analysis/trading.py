"""Hourly and daily sales patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import total
from tillhouse.reports import measures as m
from tillhouse.warehouse.star import Star


def hourly_trading_pattern(star: Star) -> DataFrame:
    """Compute lines, revenue and share of channel lines by channel, weekday and local hour."""
    hour = F.substring("order_time", 1, 2).cast("int").alias("hour")
    return (
        star.net_lines("sales_channel", dates.weekday_num(), hour, "sales_amount")
        .groupBy("sales_channel", "weekday_num", "hour")
        .agg(m.transactions(), total("sales_amount").alias("net_revenue"))
        .withColumn("channel_share_pct", m.share_pct("transactions", "sales_channel"))
    )


def daily_sales_calendar(star: Star) -> DataFrame:
    """Join daily net sales to the date dimension, zero-filling days without sales for charts."""
    daily_sales = (
        star.net_lines("customer_id", "order_date", "sales_amount", "profit")
        .groupBy(F.col("order_date").alias("full_date"))
        .agg(m.transactions(), m.orders(), *m.revenue_and_profit())
    )
    measure_cols = daily_sales.drop("full_date").columns
    calendar_sales = star.dim_date.join(daily_sales, "full_date", "left").fillna(
        0, measure_cols
    )
    return calendar_sales.select(*star.dim_date.columns, *measure_cols)
