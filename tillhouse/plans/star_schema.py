"""Stage 3: build the four dimensions and the fact table from the cleaned table."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.cleaning.sales import CUSTOMERS, PRODUCTS
from tillhouse.plans.cleaning import stored_sales
from tillhouse.rules import DEFAULT_CALENDAR, Calendar
from tillhouse.session import run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse import audit, dimensions, facts
from tillhouse.warehouse.release import Release, withdraw_release
from tillhouse.warehouse.star import StoredStar


def build_star(
    folder: TableFolder,
    calendar: Calendar = DEFAULT_CALENDAR,
    control_totals: Mapping[str, int | Decimal] | None = None,
) -> DataFrame:
    """Build the star schema from the cleaned data in ``folder`` and return the check results.

    Lines that violate a constraint go to ``rejected_lines`` and do not fail the build. Keys and
    totals are then validated against the written tables. Key violations raise an error, while
    reconciliation failures are returned. The star is released to readers only if both checks pass.
    """
    clean_df = stored_sales(folder)
    withdraw_release(folder)
    is_valid = facts.is_valid_line(calendar)

    def write_products() -> None:
        folder.write(
            "dim_product", dimensions.dim_product(clean_df, folder.read(PRODUCTS.name))
        )

    def write_customers() -> None:
        folder.write(
            "dim_customer",
            dimensions.dim_customer(clean_df, folder.read(CUSTOMERS.name)),
        )

    rejects, *_ = run_in_parallel(
        folder.spark,
        lambda: facts.write_rejects(
            facts.to_rejected_rows(clean_df.filter(~is_valid), calendar), folder
        ),
        lambda: facts.write_facts(
            facts.to_fact_rows(clean_df.filter(is_valid)), folder
        ),
        lambda: folder.write("dim_date", dimensions.dim_date(folder.spark, calendar)),
        lambda: folder.write("dim_store", dimensions.dim_store(clean_df)),
        write_products,
        write_customers,
    )

    candidate = Release.candidate(folder, calendar=calendar)
    star = StoredStar(folder, release=candidate)
    totals = audit.reconcile(
        clean_df, star.dated_facts, rejects, star.dim_date, control_totals
    )
    checks, _ = run_in_parallel(
        folder.spark,
        lambda: folder.write("star_checks", totals),
        lambda: audit.enforce_keys(star.fact_sales, audit.get_dimensions_by_key(star)),
    )
    if not audit.failed_checks(checks):
        candidate.issue()
    return checks
