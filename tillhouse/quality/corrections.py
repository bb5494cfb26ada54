"""Audit cleaning corrections, their financial impact, and the lines that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.money import is_off_tier, line_amount, was_recomputed
from tillhouse.cleaning.sales import CleanSales
from tillhouse.cleaning.screening import CORRECTABLE_FIELDS, raw_name, typed_column_name
from tillhouse.functions.arithmetic import money, sum_or_zero
from tillhouse.functions.text import join_flag_names


def leakage_by_rule(lines: Lines) -> DataFrame:
    """Return the line count and the net and absolute misstated amounts per store and rule.

    A line is counted under every rule it matches. Only flagged lines are shuffled.
    """
    reported = F.col("reported_sales_amount")
    implied_amount = line_amount(
        F.col("reported_quantity"),
        F.col("unit_price"),
        F.col("reported_discount_percentage"),
    )
    rules = {
        "bad_quantity": (F.col("is_bad_qty"), reported - implied_amount),
        "bad_discount": (F.col("is_bad_disc"), reported - implied_amount),
        "sales_recomputed": (
            was_recomputed("sales_amount"),
            F.col("sales_amount") - reported,
        ),
        "profit_recomputed": (
            was_recomputed("profit"),
            F.col("profit") - F.col("reported_profit"),
        ),
        "unresolved_amount": (
            F.col("is_unresolved_amount"),
            reported - F.col("calc_amount"),
        ),
    }
    gaps = [
        F.when(cond, money(F.zeroifnull(gap))).alias(rule)
        for rule, (cond, gap) in rules.items()
    ]
    flagged = lines.select(
        "store_id", *gaps, where=F.greatest(*[cond for cond, _ in rules.values()])
    )
    return (
        flagged.unpivot("store_id", list(rules), "rule", "gap")
        .filter("gap IS NOT NULL")
        .groupBy("store_id", "rule")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("gap").alias("net_gap"),
            sum_or_zero(F.abs("gap")).alias("absolute_gap"),
        )
    )


def correction_trail(sales: CleanSales) -> DataFrame:
    """Return one row per corrected number, with its raw text, parsed value and cleaned value."""
    field_columns = [
        (raw_name(field), typed_column_name(field), field)
        for field in CORRECTABLE_FIELDS
    ]
    rows = sales.select(*[name for names in field_columns for name in names])
    stack_args = ", ".join(
        f"'{field}', {raw}, double({reported}), double({field})"
        for raw, reported, field in field_columns
    )
    return rows.selectExpr(
        "transaction_id",
        f"stack({len(field_columns)}, {stack_args}) AS (field, raw_text, reported, cleaned)",
    ).filter("reported IS DISTINCT FROM cleaned")


def review_queue(sales: CleanSales) -> DataFrame:
    """Return the lines that cleaning flagged or could not resolve, each with its ``reasons``."""
    output_columns = (
        "store_id",
        "order_date",
        "order_status",
        "return_flag",
        "sales_amount",
    )
    rows = sales.select(
        *output_columns,
        "is_unresolved_amount",
        "status_return_mismatch",
        "quantity",
        "discount_percentage",
        "region",
        "product_name",
    )
    reasons = join_flag_names(
        {
            "unresolved_amount": F.col("is_unresolved_amount"),
            "status_return_mismatch": F.col("status_return_mismatch"),
            "bad_quantity": F.col("quantity") <= 0,
            "bad_discount": is_off_tier(
                F.col("discount_percentage"), sales.lines.rules
            ),
            "unknown_store": F.isnull("region"),
            "unknown_product": F.isnull("product_name"),
        }
    )
    return rows.select(
        "transaction_id", *output_columns, reasons.alias("reasons")
    ).filter("reasons <> ''")
