"""Standalone queries that run each cleaning step on the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning import lookups
from tillhouse.cleaning.lines import KEY, Lines, deduplicate_lines
from tillhouse.cleaning.sales import CleanSales
from tillhouse.cleaning.screening import typed_column_name, unreadable_fields
from tillhouse.schemas import FIELD_TYPES, LABEL_COLUMNS
from tillhouse.sources import inputs


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions and count the copies of each."""
    return deduplicate_lines(inputs.read_extract(spark, data_dir))


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's dates, times and numbers, and count the parse failures."""
    typed_columns = [
        F.col(typed_column_name(field)).alias(field) for field in FIELD_TYPES
    ]
    failure_count = unreadable_fields().alias("unreadable_fields")
    return Lines.of_extract(spark, data_dir).select(*typed_columns, failure_count)


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the labels, payment method and region of each line."""
    columns = (*LABEL_COLUMNS, "payment_method", "region")
    return CleanSales.of_extract(spark, data_dir).select(*columns).select(KEY, *columns)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name, category and subcategory for each product with a non-null name."""
    return lookups.product_lookup(inputs.read_extract(spark, data_dir))


def customer_age_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's candidate ages with the statistics used to rank them."""
    candidates = lookups.get_age_candidates(Lines.of_extract(spark, data_dir))
    return candidates.filter("age IS NOT NULL").drop("name", "gender")


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one name, gender and age for each customer."""
    return lookups.resolve_customers(Lines.of_extract(spark, data_dir))


def repair_quantity_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's repaired quantity and discount with their validation flags."""
    return Lines.of_extract(spark, data_dir).select(
        "is_bad_qty",
        "is_bad_disc",
        "profit_confirms_sales",
        "quantity",
        "discount_percentage",
    )


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's calculated amount, reconciled charge and profit, and unresolved flag."""
    return Lines.of_extract(spark, data_dir).select(
        "calc_amount", "sales_amount", "profit", "is_unresolved_amount"
    )


def impute_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's delivery days after imputation, with its shipping method's median."""
    was_missing = F.isnull("reported_delivery_days").alias("was_missing")
    imputed = CleanSales(Lines.of_extract(spark, data_dir)).select("delivery_days")
    return imputed.select(
        KEY, "shipping_method", "median_days", was_missing, "delivery_days"
    )
