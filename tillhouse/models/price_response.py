"""Counterfactual sales at other prices, shared by the promotion and markdown models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.text import UNKNOWN
from tillhouse.models.elasticity import (
    fit_elasticity,
    is_informative,
    price_points,
    price_ratio,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.reports import measures as m
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

# Columns required to reprice an order line.
FIGURES = ("discount_percentage", "quantity", "unit_price", "sales_amount", "profit")


def is_sound() -> Column:
    """Check that a line is valid for repricing: its price, quantity and amounts reconcile."""
    reconciles = (
        m.has_amounts() & (F.col("unit_price") > 0) & ~F.col("is_unresolved_amount")
    )
    return (is_informative() & reconciles).alias("is_sound")


def monthly_price_points(star: Star) -> DataFrame:
    """Aggregate all net sales by product, month, discount and ``is_sound``, and add ``elasticity``.

    Elasticity is fitted per category on valid lines. Null or positive estimates (implying that
    lower prices sell less) are set to zero.
    """
    points = price_points(
        star,
        star.net_lines("product_id", dates.month_start(), *FIGURES, is_sound()),
        "month_start",
        "is_sound",
        list_value=m.list_value(),
        cost=F.col("sales_amount") - F.col("profit"),
        profit=F.col("profit"),
    )
    points = checkpoint(points.fillna(UNKNOWN, "product_category"))
    elasticities = fit_elasticity(points.filter("is_sound")).select(
        "product_category", "elasticity"
    )
    points = join_lookup(points, checkpoint(elasticities), ["product_category"])
    return points.withColumn("elasticity", F.least("elasticity", F.lit(0.0)))


def lift(discount: Column) -> Column:
    """Return the quantity multiplier at ``discount``, relative to list price."""
    return F.pow(price_ratio(discount), "elasticity")


def sound(column: Column | str) -> Column:
    """Return ``column`` where ``is_sound`` is true, and null otherwise."""
    return F.when(
        F.col("is_sound"), F.col(column) if isinstance(column, str) else column
    )


def baseline_aggregates(*names: str) -> list[Column]:
    """Build ``base_<name>`` sums over valid price points, with the discount lift removed."""
    discount_lift = lift(F.col("discount_percentage"))
    return [
        F.sum(sound(F.col(name) / discount_lift)).alias(f"base_{name}")
        for name in names
    ]
