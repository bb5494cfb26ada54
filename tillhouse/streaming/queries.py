"""Entry points that stream all available feed files in a data directory and return the result.

When rerun with the same ``out_dir``, a stream processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder
from tillhouse.streaming import events, monitors, totals


def stream_clean_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cleaned, deduplicated messages that have a transaction ID."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return events.build_clean_feed_job(
        feed, inputs.read_store_regions(spark, data_dir), folder
    ).catch_up()


def stream_margin_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return an alert for every promoted sale below the margin floor."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return events.margin_alerts(feed, folder).catch_up()


def stream_sale_to_return(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each sale to the messages that report its return within 30 days."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return events.sale_to_return(feed, folder).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily counts of invalid and late messages per store."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return monitors.quality_monitor(feed, folder).catch_up()


def stream_latest_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest stock level of each product in each store."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return monitors.latest_stock(feed, folder).catch_up()


def stream_daily_store_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily net revenue and profit per store, after cancellations and corrections."""
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return totals.daily_store_revenue(feed, folder).catch_up()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's last order date, frequency and spend.

    The totals reflect cancellations and corrections.
    """
    feed = inputs.stream_feed(spark, data_dir)
    folder = TableFolder(spark, out_dir)
    return totals.customer_totals(feed, folder).catch_up()
