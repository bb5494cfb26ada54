"""The four dimension tables. They use natural keys and cover every ID in the cleaned lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import Lines
from tillhouse.cleaning.lookups import region_lookup, resolve_customers
from tillhouse.functions import dates
from tillhouse.functions.text import UNKNOWN, title_case
from tillhouse.operators.rows import first_per_key
from tillhouse.operators.statistics import most_frequent
from tillhouse.rules import DEFAULT_CALENDAR, Calendar
from tillhouse.schemas import CUSTOMER_IDENTITY, STORE_ATTRIBUTES

# Exclusive upper bound of each age band. The youngest band also includes minors.
AGE_BANDS = {"18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55-64": 65}
OLDEST_BAND = "65+"

# Line columns that record a customer's segment and when it was observed.
SEGMENT_COLUMNS = ("customer_id", "customer_segment", "order_date", "order_time")

# Line columns that describe the store.
RAW_STORE_COLUMNS = ("store_id", "store_name", "country", "raw_city")


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Build the date dimension: one row per calendar day, keyed by a ``yyyyMMdd`` integer.

    It does not grow with the data, so it is always safe to broadcast.
    """
    num_days = (calendar.last_day - calendar.first_day).days + 1
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        dates.date_key(day).alias("date_key"),
        day.alias("full_date"),
        dates.year(day),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        dates.year_month(day),
        dates.month_start(day),
        F.weekofyear(day).alias("iso_week"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.weekday_num(day),
        F.date_format(day, "EEEE").alias("weekday_name"),
        (dates.weekday_num(day) >= 6).alias("is_weekend"),
    )


def dim_store(clean: DataFrame) -> DataFrame:
    """Return one row per store, using each attribute's mode to resolve remaining variants."""
    variants = (
        clean.filter("store_id IS NOT NULL")
        .groupBy("store_id", *STORE_ATTRIBUTES)
        .count()
    )
    return most_frequent(variants, "store_id", STORE_ATTRIBUTES)


def dim_store_of_lines(lines: Lines, store_regions: DataFrame) -> DataFrame:
    """Build the store dimension from raw lines, counting spelling variants before cleaning them."""
    variants = lines.select(*RAW_STORE_COLUMNS, among=F.col("store_id").isNotNull())
    variant_counts = variants.groupBy(*RAW_STORE_COLUMNS).count()
    return dim_store_of_spellings(variant_counts, region_lookup(store_regions))


def dim_store_of_spellings(variant_counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the store dimension from the line ``count`` of each spelling variant."""
    variants = variant_counts.withColumn("city", title_case(F.col("raw_city")))
    stores = most_frequent(variants, "store_id", ("store_name", "country", "city"))
    stores_with_region = stores.join(regions, "store_id", "left")
    return stores_with_region.select("store_id", *STORE_ATTRIBUTES)


def dim_product(clean: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Return one row per product sold. Products missing from the lookup have null attributes."""
    product_ids = clean.select("product_id").filter("product_id IS NOT NULL").distinct()
    return product_ids.join(product_lookup, "product_id", "left")


def age_band(age: Column) -> Column:
    band = F.when(age.isNull(), UNKNOWN)
    for label, upper_bound in AGE_BANDS.items():
        band = band.when(age < upper_bound, label)
    return band.otherwise(OLDEST_BAND)


def _latest_first_ordering() -> list[Column]:
    """Return the sort order for lines, latest first. Null dates and times sort as the latest."""
    return [
        F.desc_nulls_first(name)
        for name in ("order_date", "order_time", "transaction_id")
    ]


def dim_customer(clean: DataFrame, customer_lookup: DataFrame) -> DataFrame:
    """Return one row per customer with their resolved identity, age band and latest segment."""
    latest_lines = first_per_key(
        clean.select("transaction_id", *SEGMENT_COLUMNS),
        ["customer_id"],
        _latest_first_ordering(),
    )
    return customer_lookup.join(latest_lines, "customer_id").select(
        "customer_id",
        *CUSTOMER_IDENTITY,
        age_band(F.col("customer_age")).alias("age_band"),
        F.col("customer_segment").alias("latest_segment"),
    )


def dim_customer_of_lines(lines: Lines) -> DataFrame:
    """Build the customer dimension from raw lines without cleaning unrelated columns."""
    return dim_customer(
        lines.select_with_copies(*SEGMENT_COLUMNS), resolve_customers(lines)
    )


def build_segment_history(clean: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer segments, valid over ``[valid_from, valid_to)``.

    Each day's segment comes from its latest line. Lines are first deduplicated to one per customer
    and day, so even a heavily skewed customer has at most one row per day in its window partition.
    """
    valid_lines = clean.select("transaction_id", *SEGMENT_COLUMNS).dropna(
        subset=["customer_id", "order_date", "customer_segment"]
    )
    daily = first_per_key(
        valid_lines, ["customer_id", "order_date"], _latest_first_ordering()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    changes = daily.withColumn(
        "previous", F.lag("customer_segment").over(customer_window)
    ).filter("previous IS DISTINCT FROM customer_segment")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        "customer_segment",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(customer_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))
