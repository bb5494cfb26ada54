"""Build and write the sales fact table and its rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.text import join_flag_names
from tillhouse.rules import DEFAULT_CALENDAR, Calendar
from tillhouse.schemas import FACT_COLUMNS, FLAG_COLUMNS
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources.folder import TableFolder

REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "store_id",
    *FLAG_COLUMNS,
)
REQUIRED_IDS = tuple(name for name in REQUIRED_COLUMNS if name.endswith("_id"))

# Cleaned columns needed to build a fact row.
SOURCE_COLUMNS = tuple(
    "order_date" if name == "date_key" else name for name in FACT_COLUMNS
)


def _is_in_calendar(calendar: Calendar) -> Column:
    return F.col("order_date").between(calendar.first_day, calendar.last_day)


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def line_violation_conditions(
    calendar: Calendar = DEFAULT_CALENDAR,
) -> dict[str, Column]:
    """Map each row-level constraint to its violation condition, which is never null."""
    return {
        **{f"null_{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        "orphan_date": _is_in_calendar(calendar).eqNullSafe(False),
    }


def has_required_ids() -> Column:
    """Return the part of :func:`is_valid_line` that can be evaluated when scanning raw lines."""
    return _all_not_null(REQUIRED_IDS)


def has_valid_date_and_flags(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Return the part of :func:`is_valid_line` that must be evaluated after cleaning."""
    return _all_not_null(("order_date", *FLAG_COLUMNS)) & _is_in_calendar(calendar)


def is_valid_line(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Check that a cleaned line has all required IDs and flags and a date in the calendar range."""
    return has_required_ids() & has_valid_date_and_flags(calendar)


def is_net_line(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Check that a cleaned line is valid and not cancelled."""
    return is_valid_line(calendar) & F.col("is_net_revenue")


def to_fact_rows(valid_lines: DataFrame) -> DataFrame:
    """Project cleaned lines that passed :func:`is_valid_line` onto the fact table schema."""
    return valid_lines.withColumn("date_key", dates.date_key("order_date")).select(
        *FACT_COLUMNS
    )


def reasons(calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Return a ``reasons`` column listing the constraints that a cleaned line violates."""
    return join_flag_names(line_violation_conditions(calendar)).alias("reasons")


def to_rejected_rows(
    invalid_lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Select source columns and ``reasons`` for cleaned lines that failed :func:`is_valid_line`."""
    return invalid_lines.select(*SOURCE_COLUMNS, reasons(calendar))


def write_facts(facts: DataFrame, folder: TableFolder) -> DataFrame:
    """Write the fact table, partitioned by year and clustered by date.

    Date range queries can then prune year partitions and skip other dates using file statistics.
    The rebalance hint lets Spark split skewed dates across files and coalesce small ones.
    """
    clustered = (
        facts.withColumn("year", F.expr("int(date_key div 10000)"))
        .hint("rebalance", "date_key")
        .sortWithinPartitions("year", "date_key")
    )
    return folder.write("fact_sales", clustered, partition_by=["year"]).drop("year")


def write_rejects(rejects: DataFrame, folder: TableFolder) -> DataFrame:
    return folder.write("rejected_lines", rejects)


def load_facts(
    cleaned: DataFrame, folder: TableFolder, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write facts and rejects, computing the cleaned lines only once, and return the facts."""
    cleaned, is_valid = checkpoint(cleaned), is_valid_line(calendar)
    fact_sales, _ = run_in_parallel(
        folder.spark,
        lambda: write_facts(to_fact_rows(cleaned.filter(is_valid)), folder),
        lambda: write_rejects(
            to_rejected_rows(cleaned.filter(~is_valid), calendar), folder
        ),
    )
    return fact_sales
