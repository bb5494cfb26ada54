"""Entry points that run each approximate query on a data folder with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import activity, quantiles
from tillhouse.estimates.heavy_hitters import heavy_hitters
from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import open_star


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per store and month, and estimate distinct customers and orders from them."""
    summaries = activity.activity_summaries(open_star(spark, data_dir))
    stored_summaries = TableFolder(spark, out_dir).write(
        "activity_summaries", summaries
    )
    return activity.active_customers(stored_summaries)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return quantiles.order_value_quantiles(open_star(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles, giving tied customers the same score."""
    return quantiles.rfm_scores(open_star(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products, stores and promotion codes present in at least 1% of raw rows."""
    return heavy_hitters(inputs.read_extract(spark, data_dir))
