"""Point-in-time stock, demand and margin for each product at the start of each month.

All metrics use prior months only, so plans based on them are free of look-ahead bias.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.text import UNKNOWN
from tillhouse.models import price_response as response
from tillhouse.models.elasticity import price_ratio
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import union_all
from tillhouse.reports import measures as m
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

PEERS = ("product_category", "month_start")

_PRODUCT_MONTH = ("product_id", "month_start")


def stock_position(star: Star, demand_months: int = 12) -> DataFrame:
    """Return the opening stock position for each product and month.

    Rows run from the month after the product's first line to the month after the data ends.

    - ``stock``: the sum of each store's latest inventory reading, regardless of age.
    - ``base_units``: monthly demand at list price over the trailing ``demand_months``, with
      months without sales counted as zero.
    - ``cost_share``: cost as a share of list price, over all sales to date.
    - ``elasticity``: the category's price elasticity to date; zero if unknown or non-negative.
    """
    lines = star.facts(
        "product_id",
        "store_id",
        dates.month_start(),
        "order_date",
        "order_time",
        "inventory_level",
        "is_net_revenue",
        *response.FIGURES,
        response.is_sound(),
    )
    lines = checkpoint(lines)
    events = union_all(
        [_sales(lines), _stock_changes(lines), _product_month_spine(lines)]
    )
    sum_cols = [
        name for name in events.columns if name not in (*_PRODUCT_MONTH, "discount")
    ]
    monthly = events.groupBy(*_PRODUCT_MONTH).agg(
        *m.sum_counts(*sum_cols),
        F.min("discount").alias("least"),
        F.max("discount").alias("most"),
    )
    categories = star.named_products.select("product_id", "product_category")
    metrics = _with_trailing_metrics(monthly, demand_months).join(
        categories, "product_id", "left"
    )
    metrics = checkpoint(metrics.fillna(UNKNOWN, "product_category"))

    slope = F.least(ratio(F.sum("covariation"), F.sum("variation")), F.lit(0.0))
    elasticities = checkpoint(metrics.groupBy(*PEERS).agg(slope.alias("elasticity")))
    position = join_lookup(metrics, elasticities, PEERS)
    base_units = F.col("units") / response.lift(
        F.coalesce("recent_discount_pct", F.lit(0))
    )
    return position.withColumn("base_units", base_units).drop(
        "covariation", "variation", "units"
    )


def _sales(lines: DataFrame) -> DataFrame:
    """Select demand from all net lines, and price and elasticity inputs from valid ones only."""
    discount = F.col("discount_percentage")
    x = F.log(price_ratio(discount))
    y = F.log("quantity")
    price_metrics = {
        "discount": discount,
        "priced_units": F.col("quantity"),
        "discount_points": F.col("quantity") * discount,
        "list_value": m.list_value(),
        "cost": F.col("sales_amount") - F.col("profit"),
        "n": F.lit(1),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
    }
    return lines.filter("is_net_revenue AND quantity > 0").select(
        *_PRODUCT_MONTH,
        F.col("quantity").alias("units"),
        *[
            F.when(F.col("is_sound"), metric).alias(name)
            for name, metric in price_metrics.items()
        ],
    )


def _stock_changes(lines: DataFrame) -> DataFrame:
    """Compute the change between successive monthly closing stock levels per product and store."""
    sort_key = F.struct("order_date", "order_time", "transaction_id")
    readings = lines.filter("inventory_level >= 0").groupBy(*_PRODUCT_MONTH, "store_id")
    closing = readings.agg(F.max_by("inventory_level", sort_key).alias("level"))
    previous_level = F.lag("level", default=0).over(
        Window.partitionBy("product_id", "store_id").orderBy("month_start")
    )
    return closing.select(
        *_PRODUCT_MONTH, (F.col("level") - previous_level).alias("stock_change")
    )


def _product_month_spine(lines: DataFrame) -> DataFrame:
    end_month = F.lit(lines.agg(F.add_months(F.max("month_start"), 1)).first()[0]).cast(
        "date"
    )
    first_months = lines.groupBy("product_id").agg(F.min("month_start").alias("first"))
    months = F.explode(F.sequence("first", end_month, F.expr("INTERVAL 1 MONTH")))
    return first_months.select("product_id", months.alias("month_start"))


def _with_trailing_metrics(monthly: DataFrame, demand_months: int) -> DataFrame:
    """Compute cumulative and trailing metrics over each product's prior months.

    Each window partition has one row per calendar month, so best sellers do not cause skew.
    """
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    prior_months = product_window.rowsBetween(Window.unboundedPreceding, -1)

    def cumulative_sum(name: str) -> Column:
        return F.sum(name).over(prior_months)

    def trailing_sum(amount: Column | str) -> Column:
        return F.sum(amount).over(product_window.rowsBetween(-demand_months, -1))

    has_varied = F.min("least").over(prior_months) < F.max("most").over(prior_months)
    x_mean = cumulative_sum("x") / cumulative_sum("n")
    return monthly.select(
        *_PRODUCT_MONTH,
        cumulative_sum("stock_change").alias("stock"),
        (F.zeroifnull(trailing_sum("units")) / trailing_sum(F.lit(1))).alias("units"),
        ratio(trailing_sum("discount_points"), trailing_sum("priced_units")).alias(
            "recent_discount_pct"
        ),
        ratio(cumulative_sum("cost"), cumulative_sum("list_value")).alias("cost_share"),
        F.when(has_varied, cumulative_sum("xy") - x_mean * cumulative_sum("y")).alias(
            "covariation"
        ),
        F.when(has_varied, cumulative_sum("xx") - x_mean * cumulative_sum("x")).alias(
            "variation"
        ),
    ).filter("units IS NOT NULL")
