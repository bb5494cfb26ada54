"""Preview how the feed would restate published figures, without writing anything."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.functions import dates
from tillhouse.functions.arithmetic import money, sum_or_zero
from tillhouse.incremental.messages import VERSION_COLUMNS, with_null_version
from tillhouse.reports import measures as m
from tillhouse.rules import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, CleaningRules
from tillhouse.warehouse.facts import is_net_line

SIDES = ("before", "after")


def restated_months(
    extract: DataFrame,
    feed: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return before and after figures for months whose revenue, profit or orders the feed changes.

    One shuffle by transaction deduplicates lines and finds their original and latest versions.
    """
    versions = with_null_version(extract).unionByName(
        feed.filter(F.col(KEY).isNotNull())
    )
    sale = F.when(
        is_net_line(calendar),
        F.struct("customer_id", "order_date", "sales_amount", "profit"),
    )
    lines = (
        Lines(versions, rules)
        .select_with_copies(*VERSION_COLUMNS, sale.alias("sale"))
        .groupBy(KEY)
        .agg(
            F.max(F.when(F.isnull("message_id"), F.col("sale"))).alias("before"),
            F.max_by("sale", F.struct(*VERSION_COLUMNS)).alias("after"),
        )
    )
    customer_months = (
        lines.selectExpr("stack(2, 'before', before, 'after', after) AS (side, sale)")
        .filter("sale IS NOT NULL")
        .select("side", "sale.*")
        .groupBy("side", dates.month_start(), "customer_id")
        .agg(*m.revenue_and_profit(), m.distinct_days_in_month().alias("orders"))
    )

    def measure_for_side(side: str, measure: str) -> Column:
        return F.when(F.col("side") == side, F.col(measure)).otherwise(0)

    months = customer_months.groupBy("month_start").agg(
        *[
            sum_or_zero(measure_for_side(side, "net_revenue")).alias(f"revenue_{side}")
            for side in SIDES
        ],
        *[
            sum_or_zero(measure_for_side(side, "net_profit")).alias(f"profit_{side}")
            for side in SIDES
        ],
        *[
            F.sum(measure_for_side(side, "orders")).alias(f"orders_{side}")
            for side in SIDES
        ],
    )
    return months.filter(
        "revenue_before <> revenue_after OR profit_before <> profit_after"
        " OR orders_before <> orders_after"
    ).select(
        dates.year_month(),
        "revenue_before",
        "revenue_after",
        money(F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
        "profit_before",
        "profit_after",
        "orders_before",
        "orders_after",
    )
