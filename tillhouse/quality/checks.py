"""Report-only checks on the cleaned table. They never modify data or fail the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.money import is_off_tier, was_recomputed
from tillhouse.functions.arithmetic import total
from tillhouse.operators.rows import cross_join_summaries

# Fields that every report relies on.
CORE_FIELDS = (
    "customer_name",
    "region",
    "product_category",
    "payment_method",
    "order_status",
)

# Maps each null audit metric to its columns. A row is counted if any of them is null.
NULL_AUDIT = {
    "null_tx_id": ("transaction_id",),
    "null_cust_id": ("customer_id",),
    "null_prod_id": ("product_id",),
    "null_store_id": ("store_id",),
    "null_dates": ("order_date",),
    "null_delivery_days": ("delivery_days",),
    "null_financials": ("sales_amount", "profit"),
}

VALIDATED_COLUMNS = (
    *[name for names in NULL_AUDIT.values() for name in names],
    "quantity",
    "discount_percentage",
    "cost_amount",
    "is_unresolved_amount",
)


def _count_rows_with_nulls(columns: tuple[str, ...]) -> Column:
    return F.count_if(F.expr(" OR ".join(f"{name} IS NULL" for name in columns)))


def revenue_change() -> Column:
    """Return a screened line's corrected minus reported sales amount, or null if not recomputed."""
    change = F.col("sales_amount") - F.col("reported_sales_amount")
    return F.when(was_recomputed("sales_amount"), change).alias("revenue_change")


def closing_checks(lines: Lines, clean_df: DataFrame) -> DataFrame:
    """Summarize a cleaning run in one row: row counts, missing core fields and revenue impact.

    ``clean_df`` must include the core fields and :func:`revenue_change`.
    """
    return cross_join_summaries(
        lines.select().agg(F.count("*").alias("deduped_rows")),
        clean_df.agg(
            F.count("*").alias("clean_rows"),
            _count_rows_with_nulls(CORE_FIELDS).alias("rows_missing_core_fields"),
            F.count("revenue_change").alias("rows_changed"),
            total("revenue_change").alias("net_revenue_impact"),
        ),
    )


def validate(lines: Lines, clean_df: DataFrame) -> DataFrame:
    """Return one row counting dropped lines, unexpected nulls and financial rule violations."""
    is_reconciled = (
        F.expr("abs(sales_amount - cost_amount - profit)")
        <= lines.rules.profit_tolerance
    )
    violations = {
        "invalid_quantity_remaining": F.col("quantity") <= 0,
        "invalid_discounts_remaining": is_off_tier(
            F.col("discount_percentage"), lines.rules
        ),
        "broken_pnl_reconciliations": ~is_reconciled & ~F.col("is_unresolved_amount"),
    }
    metrics = clean_df.agg(
        F.count("*").alias("clean_count"),
        *[
            _count_rows_with_nulls(columns).alias(name)
            for name, columns in NULL_AUDIT.items()
        ],
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
    )
    return cross_join_summaries(
        lines.select().agg(F.count("*").alias("deduped_count")), metrics
    ).select(
        "deduped_count",
        "clean_count",
        (F.col("deduped_count") - F.col("clean_count")).alias("dropped_rows"),
        *NULL_AUDIT,
        *violations,
    )
