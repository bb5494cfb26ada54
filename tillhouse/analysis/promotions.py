"""Cost analyses of markdowns, promotion codes and alternative discount scenarios."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import (
    mean,
    money,
    percent,
    percent_of,
    ratio,
    total,
    sum_or_zero,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.reports import measures as m
from tillhouse.rules import BASELINE_MONTH, DEEP_MARKDOWN, MARGIN_FLOOR, PEAK_MONTHS
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star


def q4_margin_comparison(star: Star) -> DataFrame:
    """Compare October's revenue, profit, margin and discount to the average peak month, by year."""
    month = F.month("order_date")
    lines = star.net_lines(
        dates.year(),
        month.isin(*PEAK_MONTHS).alias("is_peak"),
        "sales_amount",
        "profit",
        "discount_percentage",
        among=month.isin(BASELINE_MONTH, *PEAK_MONTHS),
    )

    def build_period_aggs(period: str, condition: Column) -> list[Column]:
        return [
            total(F.when(condition, F.col("sales_amount"))).alias(f"{period}_revenue"),
            total(F.when(condition, F.col("profit"))).alias(f"{period}_profit"),
            mean(F.when(condition, F.col("discount_percentage"))).alias(
                f"{period}_avg_discount"
            ),
        ]

    yearly_totals = lines.groupBy("year").agg(
        *build_period_aggs("oct", ~F.col("is_peak")),
        *build_period_aggs("peak", F.col("is_peak")),
    )
    peak_month_count = F.lit(len(PEAK_MONTHS))
    baseline_profit = F.col("oct_profit") * peak_month_count
    return yearly_totals.select(
        "year",
        "oct_revenue",
        "oct_profit",
        percent("oct_profit", "oct_revenue").alias("oct_margin_pct"),
        "oct_avg_discount",
        ratio("peak_revenue", peak_month_count).alias("peak_monthly_revenue"),
        ratio("peak_profit", peak_month_count).alias("peak_monthly_profit"),
        percent("peak_profit", "peak_revenue").alias("peak_margin_pct"),
        "peak_avg_discount",
        percent(F.col("peak_profit") - baseline_profit, baseline_profit).alias(
            "profit_change_pct"
        ),
    )


def deep_markdown_share(
    star: Star, deep_threshold: int | Decimal = DEEP_MARKDOWN
) -> DataFrame:
    """Compute the monthly share of deep-markdown lines and of orders that contain one."""
    orders = (
        star.net_lines("customer_id", "order_date", m.is_deep(deep_threshold))
        .groupBy("customer_id", "order_date")
        .agg(m.transactions(), F.count_if("is_deep").alias("deep_transactions"))
    )
    monthly_totals = orders.groupBy(dates.month_start()).agg(
        *m.sum_counts("transactions", "deep_transactions"),
        F.count("*").alias("orders"),
        F.count_if(F.col("deep_transactions") > 0).alias("deep_orders"),
    )
    return monthly_totals.select(
        dates.year_month(),
        *monthly_totals.columns[1:],
        percent("deep_transactions", "transactions").alias("deep_transaction_pct"),
        percent("deep_orders", "orders").alias("deep_order_pct"),
    )


def margin_guardrail(star: Star, margin_floor: Decimal = MARGIN_FLOOR) -> DataFrame:
    """Aggregate margin floor breaches and profit shortfall by promotion code and discount."""
    group_cols = ("promotion_code", "discount_percentage")
    shortfall = F.col("sales_amount") * margin_floor - F.col("profit")
    promotion_totals = (
        star.net_lines(*group_cols, "sales_amount", "profit", where=m.has_amounts())
        .groupBy(*group_cols)
        .agg(
            m.transactions(),
            *m.revenue_and_profit(),
            F.count_if(shortfall > 0).alias("breaches"),
            sum_or_zero(F.when(shortfall > 0, shortfall)).alias("shortfall"),
        )
    )
    below_floor = F.col("net_profit") < F.col("net_revenue") * margin_floor
    return promotion_totals.select(
        "*", m.margin_pct(), below_floor.alias("below_floor")
    )


def promotion_performance(star: Star) -> DataFrame:
    """Aggregate reach, revenue, profit, markdown and new customers by promotion code and year.

    A new customer is attributed to a code if they used it on the day of their first purchase.
    """
    lines = star.net_lines(
        "customer_id",
        "order_date",
        "promotion_code",
        "sales_amount",
        "profit",
        m.markdown(),
    )
    usage = checkpoint(
        lines.groupBy("customer_id", "promotion_code", dates.month_start()).agg(
            F.min("order_date").alias("first_used"),
            F.max("order_date").alias("last_used"),
            m.distinct_days_in_month().alias("orders"),
            *m.revenue_and_profit(),
            F.sum("markdown").alias("markdown"),
        )
    )
    first_orders = checkpoint(
        usage.groupBy("customer_id").agg(F.min("first_used").alias("first_day"))
    )
    return (
        join_lookup(
            usage.filter("promotion_code IS NOT NULL"), first_orders, ["customer_id"]
        )
        .groupBy("promotion_code", dates.year("month_start"))
        .agg(
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
            *m.sum_counts("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(F.col("first_used") == F.col("first_day")).alias(
                "new_customers"
            ),
            *m.added_up("net_revenue", "net_profit"),
            total("markdown").alias("markdown_given"),
        )
    )


def discount_cap_impact(star: Star, caps: Sequence[int] = (10, 15)) -> DataFrame:
    """Estimate the yearly profit gain from each holiday discount cap, assuming constant volume.

    Lines with unreconciled amounts are excluded because their list value is unreliable.
    """
    is_peak = F.month("order_date").isin(*PEAK_MONTHS)
    lines = star.net_lines(
        dates.year(),
        "quantity",
        "unit_price",
        "discount_percentage",
        "sales_amount",
        "profit",
        among=is_peak,
        where=m.has_amounts() & ~F.col("is_unresolved_amount"),
    )
    excess_discount = F.col("discount_percentage") - F.col("cap")
    profit_gain = F.when(
        excess_discount > 0, money(percent_of(m.list_value(), excess_discount))
    )
    scenarios = (
        lines.withColumn("cap", F.explode(F.lit(sorted(set(caps)))))
        .groupBy("year", "cap")
        .agg(
            m.transactions(),
            F.count_if(excess_discount > 0).alias("capped_lines"),
            *m.revenue_and_profit(),
            sum_or_zero(profit_gain).alias("profit_gain"),
        )
    )
    margin = percent(
        F.expr("net_profit + profit_gain"), F.expr("net_revenue + profit_gain")
    )
    return scenarios.withColumn("capped_margin_pct", margin)


def basket_incentive_cost(
    star: Star, threshold: int | Decimal = 200, amount: int | Decimal = 25
) -> DataFrame:
    """Compare monthly markdown cost with an offer of ``amount`` off orders above ``threshold``.

    Orders are valued at list prices. Non-qualifying orders within ``amount`` of the threshold are
    counted separately, as the offer might increase their value.
    """
    orders = (
        star.net_lines(
            "customer_id", "order_date", "quantity", "unit_price", "discount_percentage"
        )
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(m.list_value()).alias("list_value"),
            F.sum(m.markdown()).alias("markdown"),
        )
    )
    qualifies = F.col("list_value") > threshold
    monthly_totals = orders.groupBy(dates.month_start()).agg(
        F.count("*").alias("orders"),
        F.count_if(qualifies).alias("qualifying_orders"),
        F.count_if(~qualifies & (F.col("list_value") > threshold - amount)).alias(
            "near_orders"
        ),
        money(F.count_if(qualifies) * amount).alias("incentive_cost"),
        total("markdown").alias("markdown_cost"),
    )
    saving = money(F.col("markdown_cost") - F.col("incentive_cost"))
    return monthly_totals.select(
        dates.year_month(), *monthly_totals.columns[1:], saving.alias("saving")
    )
