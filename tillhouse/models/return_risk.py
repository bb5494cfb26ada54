"""Predict which sales lines will be returned, using only data available at checkout."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.models import classifier
from tillhouse.warehouse.star import Star

FEATURES = (
    "product_category",
    "sales_channel",
    "shipping_method",
    "discount",
    "price_level",
)


def checkout_features(star: Star) -> DataFrame:
    """Return each net line with its ``year``, label and features. No feature leaks the label."""
    discount = F.least(
        F.greatest(F.col("discount_percentage").cast("double"), F.lit(0)), F.lit(50)
    )
    price_level = F.rint(
        2 * F.log2(F.greatest(F.col("unit_price").cast("double"), F.lit(1)))
    )
    lines = star.net_lines(
        dates.year(),
        "is_returned",
        "product_id",
        "sales_channel",
        "shipping_method",
        discount.alias("discount"),
        price_level.alias("price_level"),
    )
    return star.with_attributes(lines, "product_category").drop("product_id")


def train(features: DataFrame) -> PipelineModel:
    """Train on rows from :func:`checkout_features` whose return outcome is known."""
    return classifier.fit(features, FEATURES, "is_returned")


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each line's ``return_probability`` with a newly trained or saved model."""
    scored = classifier.with_probability(model, features, "return_probability")
    return scored.select("transaction_id", "is_returned", "return_probability")
