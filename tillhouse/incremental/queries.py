"""Apply the till feed or the deliveries of a data folder to stored tables.

Tables are bootstrapped from the extract only the first time ``out_dir`` is used, so a job can be
rerun after an interruption or when new input arrives. If ``out_dir`` is a built warehouse, its
whole star schema is refreshed, whichever part a query returns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import deliveries, live_dimensions, restatement, starting
from tillhouse.incremental.messages import split_into_batches
from tillhouse.incremental.refresh import merge_messages
from tillhouse.incremental.staged_lines import StagedLines
from tillhouse.reports.publishing import publish_views, view_headlines
from tillhouse.schemas import RAW_SCHEMA
from tillhouse.sources import inputs
from tillhouse.sources.csv_files import unpack_archive
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.release import Release
from tillhouse.warehouse.star import StoredStar


def merge_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the stored raw lines, batch by batch, and return them."""
    lines = StagedLines(TableFolder(spark, out_dir))
    lines.start_from(inputs.read_extract(spark, data_dir))
    for batch in split_into_batches(inputs.read_feed(spark, data_dir), batches):
        lines.merge(batch)
    return lines.read()


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the feed to the stored facts and rejects, batch by batch, and return the facts."""
    folder = TableFolder(spark, out_dir)
    starting.bootstrap_facts(folder, inputs.read_extract(spark, data_dir))
    for batch in split_into_batches(inputs.read_feed(spark, data_dir), batches):
        merge_messages(folder, batch)
    return Release.current(folder, ["fact_sales"]).read("fact_sales").drop("year")


def incremental_customer_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the stored customer dimension, and return the customers that changed."""
    folder = TableFolder(spark, out_dir)
    starting.bootstrap_customers(folder, inputs.read_extract(spark, data_dir))
    release = merge_messages(folder, inputs.read_feed(spark, data_dir))
    return live_dimensions.CUSTOMERS.unreported_changes(release)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the feed to the star schema and its nine views; return their keys and main measure."""
    folder = TableFolder(spark, out_dir)
    regions = inputs.read_store_regions(spark, data_dir)
    starting.bootstrap_star(folder, inputs.read_extract(spark, data_dir), regions)
    publish_views(StoredStar(folder))
    for batch in split_into_batches(inputs.read_feed(spark, data_dir), batches):
        merge_messages(folder, batch)
    publish_views(StoredStar(folder))
    return view_headlines(spark)


def atomic_delivery_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new delivery to the facts atomically, and return the outcome per file."""
    folder = TableFolder(spark, out_dir)
    release = starting.bootstrap_facts(
        folder, spark.createDataFrame([], RAW_SCHEMA).limit(0)
    )
    archive = inputs.read_export_archive(spark, data_dir)
    new_files = archive.join(
        deliveries.get_load_log(release).read(), "file_name", "left_anti"
    )
    release = deliveries.append_deliveries(folder, unpack_archive(new_files))
    return deliveries.delivery_outcomes(release)


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose published figures the feed changes, and by how much."""
    extract = inputs.read_extract(spark, data_dir)
    feed = inputs.read_feed(spark, data_dir)
    return restatement.restated_months(extract, feed)
