"""Entry points that run the data quality audits on the raw tables in a data folder.

Output tables are written to ``out_dir``, which defaults to a new folder in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.lookups import resolve_customers
from tillhouse.cleaning.sales import CleanSales
from tillhouse.plans.cleaning import validate_stored
from tillhouse.quality import anomalies, checks, corrections, log, order_ids, profiling
from tillhouse.session import run_in_parallel
from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.release import is_warehouse
from tillhouse.warehouse.star import open_star


def data_quality_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data quality log and return the number of rows affected by each cleaning rule."""
    sales = CleanSales.of_extract(spark, data_dir)
    customers = resolve_customers(sales.lines)
    counts = log.quality_log(sales.lines.raw, log.with_applied_rules(sales), customers)
    log_df = log.write_quality_log(counts, TableFolder(spark, out_dir))
    return log_df.select("step", "rule", "rows_affected")


def post_clean_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, missing core fields and revenue impact after cleaning."""
    sales = CleanSales.of_extract(spark, data_dir)
    clean_df = sales.select(*checks.CORE_FIELDS, checks.revenue_change())
    return checks.closing_checks(sales.lines, clean_df)


def validation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone warehouse audit. Given raw tables, clean the required columns first."""
    if is_warehouse(input_folder := TableFolder(spark, data_dir)):
        return validate_stored(input_folder)
    folder = TableFolder(spark)
    lines = Lines.of_extract(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: folder.write("unique_lines", lines.select()),
        lambda: folder.write(
            "sales_clean", CleanSales(lines).select(*checks.VALIDATED_COLUMNS)
        ),
    )
    return validate_stored(folder)


def dictionary_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and undocumented columns, and values that violate their documented type."""
    extract = inputs.read_extract_as_stored(spark, data_dir)
    return profiling.dictionary_conformance(
        extract, inputs.read_field_dictionary(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, max length and mode."""
    return profiling.column_profile(inputs.read_extract(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores, products and customers with conflicting attribute values."""
    return profiling.attribute_conflicts(Lines.of_extract(spark, data_dir))


def store_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the manually maintained region lookup and the stores with sales."""
    regions = inputs.read_store_regions(spark, data_dir)
    return profiling.store_region_coverage(Lines.of_extract(spark, data_dir), regions)


def leakage_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts misstated in the raw lines, by store and rule."""
    return corrections.leakage_by_rule(Lines.of_extract(spark, data_dir))


def correction_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the before and after values of every number that cleaning corrected."""
    trail = corrections.correction_trail(CleanSales(Lines.of_extract(spark, data_dir)))
    return TableFolder(spark, out_dir).write("correction_trail", trail)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that need manual review, with the reasons."""
    return corrections.review_queue(CleanSales.of_extract(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price is so high or low that it suggests a data entry error."""
    return anomalies.price_outliers(open_star(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a store's revenue deviates sharply from the previous four weeks."""
    return anomalies.daily_revenue_anomalies(open_star(spark, data_dir))


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often order IDs are reused and the effect on average order value."""
    return order_ids.order_id_collisions(open_star(spark, data_dir))


def order_id_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of customers linked by reused order IDs."""
    return order_ids.order_id_customer_clusters(open_star(spark, data_dir))
