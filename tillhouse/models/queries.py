"""Run the models with default parameters on a folder of raw tables or a built warehouse.

To reuse a saved model, load it with ``PipelineModel.load`` and pass it to its module's ``score``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import (
    clusters,
    demand,
    elasticity,
    markdowns,
    promotion_effect,
    ratings,
    recommendations,
    repeat_purchase,
    return_risk,
)
from tillhouse.session import checkpoint
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import open_star


def discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return elasticity.discount_elasticity(open_star(spark, data_dir))


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial effects of delivery time, discount and returns on ratings."""
    return ratings.rating_drivers(open_star(spark, data_dir))


def return_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier years, save the model, and score the final year's net lines."""
    star = open_star(spark, data_dir)
    features = checkpoint(return_risk.checkout_features(star))
    is_past = F.col("year") < star.calendar.last_day.year
    model = return_risk.train(features.filter(is_past))
    model.write().overwrite().save(
        TableFolder(spark, out_dir).path("return_risk_model")
    )
    return return_risk.score(model, features.filter(~is_past))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on orders before ``cut_off``, save the model, and score every customer."""
    orders = repeat_purchase.order_days(open_star(spark, data_dir))
    model = repeat_purchase.train(orders, cut_off)
    model.write().overwrite().save(
        TableFolder(spark, out_dir).path("repeat_purchase_model")
    )
    return repeat_purchase.score(model, orders, cut_off)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly units per category for the calendar's last year from earlier years."""
    return demand.demand_forecast(open_star(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into six clusters by recency, frequency, spend and average discount."""
    return clusters.customer_clusters(open_star(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding previous purchases."""
    return recommendations.product_recommendations(open_star(spark, data_dir))


def promotion_incremental_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental profit or loss from holiday promotions, per year and category."""
    return promotion_effect.promotion_incremental_profit(open_star(spark, data_dir))


def markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend monthly product discounts that clear slow stock, subject to the margin floor."""
    return markdowns.markdown_plan(open_star(spark, data_dir))
