"""Entry points for the nine reports, run on a directory of raw tables or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import fulfilment, products, rfm, sales
from tillhouse.warehouse.star import open_star


def v_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit, orders and customers, with growth and YTD revenue."""
    return sales.monthly_kpis(open_star(spark, data_dir))


def v_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories and subcategories by profit."""
    return products.category_performance(open_star(spark, data_dir))


def v_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by profit: descending, ascending and within each category."""
    return products.product_performance(open_star(spark, data_dir))


def v_store_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores by orders, profit, delivery time and rating."""
    return sales.store_region_performance(open_star(spark, data_dir))


def v_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, margin and loss-making line counts for each discount level."""
    return sales.discount_impact(open_star(spark, data_dir))


def v_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary quintile scores and RFM segment."""
    return rfm.customer_rfm(open_star(spark, data_dir))


def v_return_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and cancellation rates by category and region."""
    return fulfilment.return_cancel_rates(open_star(spark, data_dir))


def v_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and revenue by payment method and sales channel."""
    return sales.payment_mix(open_star(spark, data_dir))


def v_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipping methods by delivery time, cancellations, returns and rating."""
    return fulfilment.delivery_performance(open_star(spark, data_dir))
