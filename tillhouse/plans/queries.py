"""Entry points that run the batch jobs on the raw tables in a data directory.

Output is written to ``out_dir``, or to a new directory under the shared folder if omitted.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import cleaning, staging
from tillhouse.plans.rebuild import rebuild
from tillhouse.plans.star_schema import build_star
from tillhouse.reports.publishing import publish_views, view_row_counts
from tillhouse.sources import inputs
from tillhouse.sources.csv_files import LandingZone, unpack_archive
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import StoredStar


def _unpack_to_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    """Restore the archived deliveries as CSV files in a landing zone."""
    return unpack_archive(inputs.read_export_archive(spark, data_dir))


def _run_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TableFolder:
    folder = TableFolder(spark, out_dir)
    extract = inputs.read_extract(spark, data_dir)
    cleaning.clean_extract(extract, inputs.read_store_regions(spark, data_dir), folder)
    return folder


def stage_csv_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files as text, quarantine malformed records, and return the rest."""
    return staging.stage_deliveries(
        _unpack_to_landing(spark, data_dir), TableFolder(spark, out_dir)
    )


def delivery_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the delivered CSV files and return a load summary for each."""
    folder = TableFolder(spark, out_dir)
    staging.stage_deliveries(_unpack_to_landing(spark, data_dir), folder)
    return staging.delivery_receipts(folder)


def sales_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lookups, cleaned table, quality log and checks, and return the cleaned table."""
    return cleaning.stored_sales(_run_cleaning(spark, data_dir, out_dir))


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    control_totals: Mapping[str, int | Decimal] | None = None,
) -> DataFrame:
    """Clean the extract, write dimensions, facts and rejects, and return the check results."""
    return build_star(
        _run_cleaning(spark, data_dir, out_dir), control_totals=control_totals
    )


def publish_report_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the star schema, publish the nine views over it, and return their row counts."""
    folder = _run_cleaning(spark, data_dir, out_dir)
    build_star(folder)
    publish_views(StoredStar(folder))
    return view_row_counts(spark)


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered CSV files and return the published monthly report."""
    regions = inputs.read_store_regions(spark, data_dir)
    rebuild(_unpack_to_landing(spark, data_dir), regions, TableFolder(spark, out_dir))
    return spark.table("v_monthly_kpis")
