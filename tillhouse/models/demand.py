"""Forecast a year of monthly unit demand per category, to plan stock ahead of promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import ratio
from tillhouse.warehouse.star import Star

# Weight of each year relative to the following year when estimating a category's level.
YEARLY_DECAY = 0.25

# Shrinkage prior: at this many units, category and chain-wide seasonality have equal weight.
SEASON_PRIOR_UNITS = 2000


def demand_forecast(star: Star, year: int | None = None) -> DataFrame:
    """Return monthly forecast and actual units for ``year`` (default: the calendar's last year).

    The forecast is the product of the category's recent level, the chain-wide seasonal index and
    a category-specific seasonal adjustment, all estimated from earlier years only. Every step
    after the first aggregation operates on one row per category and month.
    """
    year = year or star.calendar.last_day.year
    is_past = F.col("year") < year
    past_units = F.when(is_past, F.col("units"))
    by_category = Window.partitionBy("product_category")
    by_month = Window.partitionBy("month")
    by_category_month = Window.partitionBy("product_category", "month")

    yearly_mean = F.avg(past_units).over(Window.partitionBy("product_category", "year"))
    chain_index = ratio(
        F.sum(past_units).over(by_month), F.sum("yearly_mean").over(by_month)
    )
    weight = F.when(is_past, F.pow(YEARLY_DECAY, year - F.col("year")))
    level = ratio(
        F.sum(weight * past_units).over(by_category),
        F.sum(weight * F.col("index")).over(by_category),
    )
    category_adjustment = ratio(
        F.sum(past_units).over(by_category_month) + SEASON_PRIOR_UNITS,
        F.sum(F.col("yearly_mean") * F.col("index")).over(by_category_month)
        + SEASON_PRIOR_UNITS,
    )
    forecast = (
        F.zeroifnull(level) * F.col("index") * F.coalesce(category_adjustment, F.lit(1))
    )
    return (
        _monthly_units(star, year)
        .withColumn("yearly_mean", yearly_mean)
        .withColumn("index", F.coalesce(chain_index, F.lit(1)))
        .withColumn("forecast_units", forecast)
        .filter(~is_past)
        .select(
            "product_category",
            "month",
            F.col("units").alias("actual_units"),
            "forecast_units",
        )
    )


def _monthly_units(star: Star, year: int) -> DataFrame:
    """Return zero-filled monthly ``units`` from each category's first sale through ``year``.

    Categories with no sales before ``year`` are excluded.
    """
    lines = star.net_lines(
        "product_id",
        dates.month_start(),
        "quantity",
        where=(F.col("quantity") > 0) & (F.year("order_date") <= year),
    )
    series = (
        star.with_attributes(lines, "product_category")
        .filter("product_category IS NOT NULL")
        .groupBy("product_category", "month_start")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_category")
        .agg(
            F.min("month_start").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("month_start", "units"))).alias(
                "by_month"
            ),
        )
        .filter(F.year("first_month") < year)
    )
    month_range = F.expr(
        f"sequence(first_month, make_date({year}, 12, 1), INTERVAL 1 MONTH)"
    )
    return series.withColumn("month_start", F.explode(month_range)).select(
        "product_category",
        dates.year("month_start"),
        F.month("month_start").alias("month"),
        F.zeroifnull(F.try_element_at("by_month", "month_start")).alias("units"),
    )
