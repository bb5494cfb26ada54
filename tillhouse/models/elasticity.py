"""Price elasticity of demand, estimated from order line quantities and discounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import ratio
from tillhouse.reports import measures as m
from tillhouse.rules import VALID_DISCOUNT_RANGE
from tillhouse.warehouse.star import Star


def is_informative() -> Column:
    """Check that a line's quantity and discount are valid for model fitting."""
    return (F.col("quantity") > 0) & F.col("discount_percentage").between(
        *VALID_DISCOUNT_RANGE
    )


def price_ratio(discount: Column) -> Column:
    """Convert a discount percentage to the fraction of list price paid."""
    return 1 - discount.cast("double") / 100


def price_points(star: Star, lines: DataFrame, *keys: str, **sums: Column) -> DataFrame:
    """Aggregate lines by product, discount and ``keys``, and join the product category."""
    points = lines.groupBy("product_id", "discount_percentage", *keys).agg(
        m.transactions(),
        F.sum(F.log("quantity")).alias("log_quantity"),
        *[F.sum(amount).alias(name) for name, amount in sums.items()],
    )
    categories = star.named_products.select("product_id", "product_category")
    return points.join(categories, "product_id", "left")


def fit_elasticity(points: DataFrame) -> DataFrame:
    """Regress log quantity on log price per category, with product fixed effects.

    Using only within-product variation stops cheap bulk goods from confounding the price effect,
    and needs just five sums per product. The slope is null if no product's discount varies.
    """
    x = F.log(price_ratio(F.col("discount_percentage")))
    n = F.col("transactions")
    y = F.col("log_quantity")
    discount_varies = F.min("discount_percentage") < F.max("discount_percentage")
    x_mean = F.sum(n * x) / F.sum(n)
    product_stats = points.groupBy("product_id", "product_category").agg(
        *m.sum_counts("transactions"),
        F.when(discount_varies, F.sum(x * y) - x_mean * F.sum(y)).alias("covariation"),
        F.when(discount_varies, F.sum(n * x * x) - x_mean * F.sum(n * x)).alias(
            "variation"
        ),
    )
    return product_stats.groupBy("product_category").agg(
        *m.sum_counts("transactions"),
        F.count("*").alias("products"),
        ratio(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )


def discount_elasticity(star: Star) -> DataFrame:
    """Estimate elasticity per category. Negative values mean that discounts increase quantity."""
    lines = star.net_lines(
        "product_id", "discount_percentage", "quantity", where=is_informative()
    )
    return fit_elasticity(price_points(star, lines))
