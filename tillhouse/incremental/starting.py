"""Bootstrap a folder with a full or partial star schema for incremental batches to update.

A folder that already has a release is left unchanged, and must contain the requested tables.
"""

from pyspark.sql import DataFrame

from tillhouse.cleaning.lines import Lines, deduplicate_lines
from tillhouse.cleaning.sales import CleanSales
from tillhouse.plans.cleaning import clean_extract
from tillhouse.plans.star_schema import build_star
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.release import Release, is_released


def bootstrap_star(
    folder: TableFolder, extract: DataFrame, store_regions: DataFrame
) -> Release:
    """Clean an extract and build its star schema."""
    if not is_released(folder):
        clean_extract(extract, store_regions, folder)
        build_star(folder)
    return Release.current(folder)


def bootstrap_facts(folder: TableFolder, extract: DataFrame) -> Release:
    """Load the fact and reject tables from an extract."""
    tables = ("fact_sales", "rejected_lines")
    if not is_released(folder):
        facts.load_facts(
            CleanSales(_write_deduplicated_lines(folder, extract)).select(
                *facts.SOURCE_COLUMNS
            ),
            folder,
        )
        Release.candidate(folder, tables).issue()
    return Release.current(folder, tables)


def bootstrap_customers(folder: TableFolder, extract: DataFrame) -> Release:
    """Build the customer dimension from an extract."""
    tables = ("dim_customer",)
    if not is_released(folder):
        folder.write(
            "dim_customer",
            dimensions.dim_customer_of_lines(
                _write_deduplicated_lines(folder, extract)
            ),
        )
        Release.candidate(folder, tables).issue()
    return Release.current(folder, tables)


def _write_deduplicated_lines(folder: TableFolder, extract: DataFrame) -> Lines:
    return Lines(
        folder.write("unique_lines", deduplicate_lines(extract)), has_copies=False
    )
