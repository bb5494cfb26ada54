"""The data quality log: the number of rows affected by each cleaning rule."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lookups import UNKNOWN_CUSTOMER
from tillhouse.cleaning.money import was_recomputed
from tillhouse.cleaning.sales import CleanSales
from tillhouse.functions.text import UNKNOWN, join_flag_names
from tillhouse.operators.rows import cross_join_summaries
from tillhouse.sources.folder import TableFolder


class LoggedRule(NamedTuple):
    step: int
    rule: str
    description: str


LOGGED_RULES = (
    LoggedRule(1, "duplicates", "Repeated deliveries of a line that were dropped"),
    LoggedRule(2, "product_name_missing", "Lines that came without a product name"),
    LoggedRule(2, "customer_name_unknown", "Customers whom no line names"),
    LoggedRule(
        2,
        "customer_gender_unknown",
        "Customers without a recognised gender on any line",
    ),
    LoggedRule(2, "age_conflicts", "Customers whose lines give different ages"),
    LoggedRule(
        3, "region_normalised", "Lines whose region gave way to that of their store"
    ),
    LoggedRule(3, "payment_normalised", "Lines whose payment method was respelt"),
    LoggedRule(4, "bad_quantity", "Lines that reported zero pieces or fewer"),
    LoggedRule(4, "bad_discount", "Lines that reported a discount that is not a tier"),
    LoggedRule(
        4, "sales_recomputed", "Lines whose charge gave way to the calculated amount"
    ),
    LoggedRule(
        4, "profit_recomputed", "Lines whose profit was set to charge minus cost"
    ),
    LoggedRule(
        4, "unresolved_amount", "Lines whose charge is off and could not be settled"
    ),
    LoggedRule(5, "delivery_missing", "Lines without readable delivery days"),
    LoggedRule(
        6, "cancelled", "Cancelled lines, which stay in the table but earn no revenue"
    ),
    LoggedRule(
        6, "status_return_mismatch", "Lines flagged as returned under another status"
    ),
)


def with_applied_rules(sales: CleanSales, *columns: Column | str) -> DataFrame:
    """Select cleaned columns and add ``touched_by``, a comma-separated list of matching rules.

    Storing this column with the cleaned table lets the log be computed without rerunning cleaning.
    """
    row_level_rules = join_flag_names(
        {
            "product_name_missing": F.isnull("raw_product_name"),
            "payment_normalised": F.col("raw_payment_method")
            != F.col("payment_method"),
            "bad_quantity": F.col("is_bad_qty"),
            "bad_discount": F.col("is_bad_disc"),
            "sales_recomputed": was_recomputed("sales_amount"),
            "profit_recomputed": was_recomputed("profit"),
            "unresolved_amount": F.col("is_unresolved_amount"),
            "delivery_missing": F.isnull("reported_delivery_days"),
            "cancelled": F.col("is_cancelled"),
            "status_return_mismatch": F.col("status_return_mismatch"),
        }
    )
    rows = sales.select(
        *columns, "region", "raw_region", row_level_rules.alias("touched_by")
    )
    region_rule = F.when(F.col("raw_region") != F.col("region"), "region_normalised")
    applied_rules = F.concat_ws(",", F.nullif("touched_by", F.lit("")), region_rule)
    return rows.withColumn("touched_by", applied_rules).drop("raw_region")


def quality_log(
    raw_df: DataFrame, tagged_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per rule with its step, description and ``rows_affected``, even if zero.

    ``raw_df`` is the extract, either before or after deduplication.
    """
    raw_count = (
        F.zeroifnull(F.sum("copies")) if "copies" in raw_df.columns else F.count("*")
    )
    customer_counts = customers.agg(
        F.count_if(F.col("customer_name") == UNKNOWN_CUSTOMER).alias(
            "customer_name_unknown"
        ),
        F.count_if(F.col("customer_gender") == UNKNOWN).alias(
            "customer_gender_unknown"
        ),
        F.count_if(F.col("distinct_ages") > 1).alias("age_conflicts"),
    )
    line_counts = (
        tagged_df.groupBy("touched_by")
        .count()
        .selectExpr(
            "zeroifnull(sum(count)) AS lines",
            *[
                f"zeroifnull(sum(count) FILTER (WHERE find_in_set('{rule}', touched_by) > 0)) AS {rule}"
                for _, rule, _ in LOGGED_RULES
                if rule not in ("duplicates", *customer_counts.columns)
            ],
        )
    )
    counts = cross_join_summaries(
        raw_df.agg(raw_count.alias("deliveries")), line_counts, customer_counts
    )
    stack_args = ", ".join(
        f"{step}, '{rule}', '{text}', {rule}" for step, rule, text in LOGGED_RULES
    )
    return counts.withColumn(
        "duplicates", F.col("deliveries") - F.col("lines")
    ).selectExpr(
        f"stack({len(LOGGED_RULES)}, {stack_args}) AS (step, rule, description, rows_affected)"
    )


def write_quality_log(log_df: DataFrame, folder: TableFolder) -> DataFrame:
    """Write the log with the current timestamp, overwriting the previous run's log."""
    return folder.write(
        "data_quality_log", log_df.withColumn("logged_at", F.current_timestamp())
    )
