"""Predict repeat purchases so reactivation offers can target customers unlikely to buy again."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models import classifier
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import ORDER_KEY_COLUMNS, Star

HORIZON_MONTHS = 6

# Lookback windows for the order count features, in days before the cutoff.
RECENT_DAYS = (90, 180, 365)

FEATURES = (
    "log_orders",
    "log_silence",
    "years_silent",
    "log_tenure",
    "overdue",
    *[f"log_orders_{days}" for days in RECENT_DAYS],
)


def order_days(star: Star) -> DataFrame:
    """Return each customer's order dates with net revenue lines, the model's only input."""
    return checkpoint(
        star.combinations(*ORDER_KEY_COLUMNS, where=F.col("is_net_revenue"))
    )


def train(orders: DataFrame, cutoff: date) -> PipelineModel:
    """Train on the same six-month period one year earlier to account for seasonality.

    That period ends well before ``cutoff``, and later orders do not affect the model.
    """
    training_df = _build_customer_features(orders, F.add_months(F.lit(cutoff), -12))
    return classifier.fit(training_df, FEATURES, "bought_again")


def score(model: PipelineModel, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's ``repeat_probability`` at the cutoff, with the actual outcome."""
    customers = _build_customer_features(orders, F.lit(cutoff))
    scored = classifier.with_probability(model, customers, "repeat_probability")
    return scored.select(
        "customer_id", "past_orders", "bought_again", "repeat_probability"
    )


def _build_customer_features(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Build features from orders before the cutoff and the label from orders in the horizon."""
    order_date = F.col("order_date")
    age = F.when(order_date < cutoff, F.datediff(cutoff, order_date))
    in_horizon = (order_date >= cutoff) & (
        order_date < F.add_months(cutoff, HORIZON_MONTHS)
    )
    customers = orders.groupBy("customer_id").agg(
        F.count(age).alias("past_orders"),
        F.min(age).alias("silence"),
        F.max(age).alias("tenure"),
        *[
            F.log1p(F.count_if(age <= days)).alias(f"log_orders_{days}")
            for days in RECENT_DAYS
        ],
        F.bool_or(in_horizon).alias("bought_again"),
    )
    orders_missed = F.expr("silence * (past_orders - 1) / (tenure - silence + 30)")
    return customers.filter("past_orders > 0").withColumns(
        {
            "log_orders": F.log("past_orders"),
            "log_silence": F.log("silence"),
            "years_silent": F.col("silence") / 365,
            "log_tenure": F.log("tenure"),
            "overdue": F.log1p(orders_missed),
        }
    )
