"""Product, customer, region and shipping method lookup tables used during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.functions.text import UNKNOWN, gender, title_case
from tillhouse.operators.rows import first_per_key
from tillhouse.operators.statistics import with_median
from tillhouse.rules import CleaningRules
from tillhouse.schemas import PRODUCT_ATTRIBUTES

UNKNOWN_CUSTOMER = "Unknown Customer"


def region_lookup(store_regions: DataFrame) -> DataFrame:
    """Return the reference region per store, which overrides the region on its sales lines."""
    return store_regions.select("store_id", F.col("region_clean").alias("region"))


def product_lookup(raw: DataFrame) -> DataFrame:
    """Return the name, category and subcategory of each product.

    Values come from the line with the lowest ``transaction_id`` among those with a non-null
    product name. Products without such a line are excluded.
    """
    named_lines = raw.filter(
        "product_id IS NOT NULL AND product_name IS NOT NULL"
    ).select("product_id", "transaction_id", *PRODUCT_ATTRIBUTES)
    return first_per_key(named_lines, ["product_id"], ["transaction_id"]).select(
        "product_id",
        "product_name",
        title_case(F.col("product_category")).alias("product_category"),
        title_case(F.col("product_subcategory")).alias("product_subcategory"),
    )


def identity_columns() -> list[Column]:
    """Return a screened line's customer columns: ``age_text``, ``age``, ``name``, ``gender``."""
    return [
        F.col("raw_customer_age").alias("age_text"),
        F.col("reported_customer_age").alias("age"),
        F.col("raw_customer_name").alias("name"),
        gender(F.col("raw_customer_gender")).alias("gender"),
    ]


def _extract_identity_candidates(lines: Lines) -> DataFrame:
    has_id = F.col("customer_id").isNotNull()
    candidates = lines.select(
        "customer_id", "order_date", *identity_columns(), among=has_id
    )
    return candidates.withColumn("line_count", F.lit(1))


def _aggregate_by_age(candidates: DataFrame, rules: CleaningRules) -> DataFrame:
    return candidates.groupBy("customer_id", "age_text", "age").agg(
        F.col("age").between(*rules.plausible_ages).alias("is_plausible"),
        F.sum("line_count").alias("line_count"),
        F.when(F.count("order_date") == F.count("*"), F.max("order_date")).alias(
            "last_seen"
        ),
        F.max("name").alias("name"),
        F.max("gender").alias("gender"),
    )


def get_age_candidates(lines: Lines) -> DataFrame:
    """Return one row per customer and raw age value, with the statistics used to rank it.

    ``'42'`` and ``'42.0'`` are separate candidates, and a missing or unparseable age gives a
    candidate with a null ``age``. Each row also has the maximum name and gender of its group.
    """
    return _aggregate_by_age(_extract_identity_candidates(lines), lines.rules)


def resolve_customers(lines: Lines) -> DataFrame:
    """Resolve one name, gender and age per customer, and count their ``distinct_ages``.

    Name and gender take the maximum value. Ages are ranked by plausibility, then frequency,
    then latest order date (a null date counts as the latest). Remaining ties go to the lower
    age.
    """
    return resolve_customer_candidates(_extract_identity_candidates(lines), lines.rules)


def resolve_customer_candidates(
    candidates: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Apply the rules of :func:`resolve_customers` to pre-aggregated candidates.

    Each candidate represents ``line_count`` lines, and ``order_date`` is their latest date.
    """
    age_sort_key = F.struct(
        "is_plausible",
        "line_count",
        F.isnull("last_seen"),
        "last_seen",
        F.bitwise_not("age"),
        "age",
    )
    return (
        _aggregate_by_age(candidates, rules)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max("name"), F.lit(UNKNOWN_CUSTOMER)).alias("customer_name"),
            F.coalesce(F.max("gender"), F.lit(UNKNOWN)).alias("customer_gender"),
            F.max(F.when(F.col("age").isNotNull(), age_sort_key))["age"].alias(
                "customer_age"
            ),
            F.size(F.collect_set("age")).cast("long").alias("distinct_ages"),
        )
    )


def reported_deliveries(lines: Lines, *columns: str) -> DataFrame:
    """Select ``shipping_method`` and delivery ``days`` from lines where both are non-null."""
    return lines.select(
        "shipping_method",
        F.col("reported_delivery_days").alias("days"),
        *columns,
        where=F.expr(
            "shipping_method IS NOT NULL AND reported_delivery_days IS NOT NULL"
        ),
    )


def delivery_histogram(lines: Lines) -> DataFrame:
    """Count lines by shipping method and reported delivery ``days``."""
    grouped = reported_deliveries(lines).groupBy("shipping_method", "days")
    return grouped.agg(F.count("*").alias("line_count"))


def delivery_medians(histogram: DataFrame) -> DataFrame:
    """Compute the exact ``median_days`` for each shipping method with reported delivery days."""
    medians = with_median(histogram, ["shipping_method"], "days", "line_count")
    return medians.groupBy("shipping_method").agg(
        F.max("median").cast("double").alias("median_days")
    )


def imputed_delivery_days(rules: CleaningRules) -> Column:
    """Impute missing delivery days with zero for pickups, or the shipping method's median."""
    pickup_days = F.when(F.col("shipping_method") == rules.pickup_method, 0.0)
    return F.coalesce(
        F.col("reported_delivery_days").cast("double"), pickup_days, "median_days"
    )
