"""Stage 2: build the cleaned table, lookups, quality log and checks from raw text lines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import (
    KEY,
    Lines,
    deduplicate_by_min_value,
    deduplicate_lines,
)
from tillhouse.cleaning.sales import CUSTOMERS, CleanSales
from tillhouse.quality.checks import closing_checks, revenue_change, validate
from tillhouse.quality.log import with_applied_rules, quality_log, write_quality_log
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tillhouse.session import run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.release import withdraw_release

log = logging.getLogger(__name__)


def clean_extract(
    extract: DataFrame,
    store_regions: DataFrame,
    folder: TableFolder,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean an extract in which every row has an ID and rows sharing an ID are exact duplicates."""
    withdraw_release(folder)
    return _clean(
        folder.write("unique_lines", deduplicate_lines(extract)),
        store_regions,
        folder,
        rules,
    )


def clean_staged(
    staged: DataFrame,
    store_regions: DataFrame,
    folder: TableFolder,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean staged records, quarantining those with no ID and resolving conflicting duplicates."""
    withdraw_release(folder)
    has_id = F.col(KEY).isNotNull()
    deduped, _ = run_in_parallel(
        folder.spark,
        lambda: folder.write(
            "unique_lines", deduplicate_by_min_value(staged.filter(has_id))
        ),
        lambda: folder.write("records_without_id", staged.filter(~has_id)),
    )
    return _clean(deduped, store_regions, folder, rules)


def _clean(
    deduped: DataFrame,
    store_regions: DataFrame,
    folder: TableFolder,
    rules: CleaningRules,
) -> DataFrame:
    """Clean the lines once, then compute the quality log and checks from the stored table."""
    sales = CleanSales(Lines(deduped, rules, has_copies=False), store_regions, folder)
    annotated = with_applied_rules(sales, *CLEAN_COLUMNS, revenue_change())
    cleaned = folder.write(
        "sales_clean", annotated.select(*CLEAN_COLUMNS, "touched_by", "revenue_change")
    )
    checks, _ = run_in_parallel(
        folder.spark,
        lambda: folder.write(
            "post_clean_checks", closing_checks(sales.lines, cleaned)
        ).first(),
        lambda: write_quality_log(
            quality_log(deduped, cleaned, sales.lookup(CUSTOMERS)), folder
        ),
    )
    log.info("Cleaning finished: %s", checks.asDict())
    return cleaned.select(*CLEAN_COLUMNS)


def stored_sales(folder: TableFolder) -> DataFrame:
    """Read the 41 cleaned columns written by a completed cleaning run."""
    return folder.read("sales_clean", CLEAN_SCHEMA)


def validate_stored(
    folder: TableFolder, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the tables from a completed cleaning run without writing anything."""
    lines = Lines(folder.read("unique_lines"), rules, has_copies=False)
    return validate(lines, stored_sales(folder))
