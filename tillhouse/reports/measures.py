"""Aggregates and row predicates shared across reports, so that each is defined once."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import percent, percent_of, rounded_percent, total
from tillhouse.rules import DEEP_MARKDOWN


def transactions() -> Column:
    return F.count("*").alias("transactions")


def orders() -> Column:
    """Count distinct (customer, order date) pairs. Neither column is ever null in a fact row."""
    return F.count_distinct("customer_id", "order_date").alias("orders")


def distinct_days_in_month() -> Column:
    """Count distinct days within a single month. For one customer, this is their order count."""
    return F.bit_count(F.bit_or(dates.day_bit()))


def customers() -> Column:
    """Count customers, assuming the group has one row per customer."""
    return F.count("*").alias("customers")


def units_sold() -> Column:
    return F.sum("quantity").alias("units_sold")


def revenue_and_profit() -> list[Column]:
    return [
        total("sales_amount").alias("net_revenue"),
        total("profit").alias("net_profit"),
    ]


def added_up(*amount_cols: str) -> list[Column]:
    """Sum pre-aggregated monetary columns, keeping their names."""
    return [total(name).alias(name) for name in amount_cols]


def sum_counts(*count_cols: str) -> list[Column]:
    """Sum pre-aggregated count columns, keeping their names."""
    return [F.sum(name).alias(name) for name in count_cols]


def profit_margin_pct() -> Column:
    return rounded_percent("net_profit", "net_revenue").alias("profit_margin_pct")


def margin_pct() -> Column:
    """Return the unrounded equivalent of :func:`profit_margin_pct`."""
    return percent("net_profit", "net_revenue").alias("margin_pct")


def share_pct(measure: str, *partition_cols: str) -> Column:
    """Return a row's percentage of its window partition's total.

    Use only on aggregated results, since each partition is processed by a single task.
    """
    return percent(measure, F.sum(measure).over(Window.partitionBy(*partition_cols)))


def has_amounts() -> Column:
    return F.expr("sales_amount IS NOT NULL AND profit IS NOT NULL")


def is_deep(threshold: int | Decimal = DEEP_MARKDOWN) -> Column:
    """Return whether a line's discount percentage is at least ``threshold``."""
    return (F.col("discount_percentage") >= threshold).alias("is_deep")


def list_value() -> Column:
    """Return a line's amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def markdown() -> Column:
    """Return a line's unrounded discount amount."""
    return percent_of(list_value(), F.col("discount_percentage")).alias("markdown")


def delivery_days_decimal() -> Column:
    """Cast delivery days to decimal. Reported values have a scale of 2; their medians need 3."""
    return F.col("delivery_days").cast("decimal(8,3)")
