"""Build individual star schema tables from the raw tables in a data folder.

Output is written to ``out_dir``, which defaults to a new subfolder of the shared folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.sales import CleanSales
from tillhouse.rules import DEFAULT_CALENDAR, Calendar
from tillhouse.session import checkpoint
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse import audit, dimensions, facts
from tillhouse.warehouse.flat_extract import write_flat_extract
from tillhouse.warehouse.release import withdraw_release
from tillhouse.warehouse.star import ExtractStar, open_star

log = logging.getLogger(__name__)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write and return the date dimension, counting out-of-range lines in ``date_coverage``."""
    folder = TableFolder(spark, out_dir)
    withdraw_release(folder)
    dates = folder.write("dim_date", dimensions.dim_date(spark, calendar))
    orphans = audit.orphan_dates(Lines.of_extract(spark, data_dir), dates)
    log.info(
        "Lines outside the calendar: %d",
        *folder.write("date_coverage", orphans).first()
    )
    return dates


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store, with its most frequent name and location."""
    return ExtractStar(spark, data_dir).dim_store


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product sold."""
    return ExtractStar(spark, data_dir).dim_product


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with identity attributes, age band and latest segment."""
    return ExtractStar(spark, data_dir).dim_customer


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table and its rejected lines, and return the facts."""
    folder = TableFolder(spark, out_dir)
    withdraw_release(folder)
    sales = CleanSales(Lines.of_extract(spark, data_dir))
    return facts.load_facts(sales.select(*facts.SOURCE_COLUMNS), folder)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines rejected from the fact table, with their amount and violated constraints."""
    return Lines.of_extract(spark, data_dir).select(
        "store_id",
        "order_date",
        "sales_amount",
        facts.reasons(),
        where=~facts.is_valid_line(),
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned lines that violate each fact table constraint."""
    star = ExtractStar(spark, data_dir)
    return audit.audit_constraints(
        checkpoint(star.lines.select(*facts.REQUIRED_COLUMNS)), star
    )


def star_join_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the facts joined to their dimension attributes, partitioned by year."""
    return write_flat_extract(open_star(spark, data_dir), TableFolder(spark, out_dir))


def customer_segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each customer's segment history with effective date ranges."""
    lines = Lines.of_extract(spark, data_dir).select_with_copies(
        *dimensions.SEGMENT_COLUMNS
    )
    history = dimensions.build_segment_history(lines)
    return TableFolder(spark, out_dir).write("customer_segment_history", history)
