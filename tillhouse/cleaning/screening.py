"""Stateless row-level cleaning rules for batch and streaming DataFrames.

A screened line has up to three versions of a field: ``raw_<field>`` is the source string,
``reported_<field>`` is the parsed value, and ``<field>`` is the cleaned value. Jobs select the
columns they need and Spark prunes the rest.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.money import Step, reconciliation_steps
from tillhouse.functions.parsing import parse
from tillhouse.functions.text import payment_method, equals_normalised, title_case
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import FIELD_TYPES, LABEL_COLUMNS, RAW_COLUMNS

# Fields passed through unchanged from the source.
PASSTHROUGH_FIELDS = (
    "transaction_id",
    "order_id",
    "customer_id",
    "store_id",
    "store_name",
    "country",
    "product_id",
    "sales_representative",
    "promotion_code",
)

# Typed fields that a later rule may correct.
CORRECTABLE_FIELDS = (
    "customer_age",
    "quantity",
    "discount_percentage",
    "sales_amount",
    "profit",
    "delivery_days",
)


def raw_name(field: str) -> str:
    """Return the name of the column that holds the source string for ``field``."""
    return field if field in PASSTHROUGH_FIELDS else f"raw_{field}"


def typed_column_name(field: str) -> str:
    """Return the name of the column that holds the parsed ``field``, before any repair."""
    return f"reported_{field}" if field in CORRECTABLE_FIELDS else field


def parse_fields() -> Step:
    """Parse dates, times and numbers, and normalise labels."""
    parsed = {
        typed_column_name(name): parse(F.col(raw_name(name)), dtype)
        for name, dtype in FIELD_TYPES.items()
    }
    labels = {name: title_case(F.col(raw_name(name))) for name in LABEL_COLUMNS}
    return {
        **parsed,
        **labels,
        "payment_method": payment_method(F.col("raw_payment_method")),
    }


def flag_status() -> Step:
    """Derive business flags, null where a missing status or return flag makes them unknown.

    Cancelled lines keep their amounts and are excluded from revenue by ``is_net_revenue``. If a
    line is flagged as returned but has another status, both are kept and a mismatch is flagged.
    """
    cancelled = equals_normalised(F.col("raw_order_status"), "Cancelled")
    status_returned = equals_normalised(F.col("raw_order_status"), "Returned")
    flagged_returned = equals_normalised(F.col("raw_return_flag"), "Yes")
    return {
        "is_cancelled": cancelled,
        "is_returned": flagged_returned | status_returned,
        "status_return_mismatch": flagged_returned & ~status_returned,
        "is_net_revenue": ~cancelled,
    }


@cache
def _build_steps(rules: CleaningRules) -> tuple[Step, ...]:
    """Build the steps. Cached because they are slow to construct and depend only on ``rules``."""
    return (parse_fields(), *reconciliation_steps(rules), flag_status())


def apply_line_rules(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply all row-level rules. Missing raw columns become null; extra columns pass through."""
    if missing_columns := [name for name in RAW_COLUMNS if name not in raw.columns]:
        raw = raw.selectExpr(
            "*", *[f"string(NULL) AS {name}" for name in missing_columns]
        )
    lines = raw.toDF(
        *[raw_name(name) if name in RAW_COLUMNS else name for name in raw.columns]
    )
    for step in _build_steps(rules):
        lines = lines.withColumns(step)
    return lines


def unreadable_fields() -> Column:
    """Count the non-null raw values in a screened line that failed to parse."""
    failure_exprs = [
        f"int({raw_name(name)} IS NOT NULL AND {typed_column_name(name)} IS NULL)"
        for name in FIELD_TYPES
    ]
    return F.expr(" + ".join(failure_exprs))
