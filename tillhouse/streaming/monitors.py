"""Monotonic streaming aggregates: data quality counts and latest stock levels."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY
from tillhouse.cleaning.screening import apply_line_rules, unreadable_fields
from tillhouse.functions import dates
from tillhouse.operators.rows import select_computed, union_all
from tillhouse.rules import DEEP_MARKDOWN, DEFAULT_RULES, CleaningRules
from tillhouse.sources.folder import TableFolder
from tillhouse.streaming.events import deduplicate_messages
from tillhouse.streaming.job import StreamJob, build_upsert_job


def quality_monitor(
    feed: DataFrame,
    folder: TableFolder,
    late_days: int = 7,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Count deliveries, distinct messages and failures per check, by UTC send date and store."""
    sent_day = dates.to_utc_date("sent_at")
    quality_checks = {
        "missing_id": F.isnull(KEY),
        "unreadable": unreadable_fields() > 0,
        "bad_quantity": F.col("is_bad_qty"),
        "bad_discount": F.col("is_bad_disc"),
        "unresolved": F.col("is_unresolved_amount"),
        "late": F.datediff(sent_day, "order_date") > late_days,
    }
    deliveries = feed.select(
        sent_day.alias("sent_day"), "store_id", F.lit(True).alias("delivery")
    )
    messages = deduplicate_messages(
        feed,
        rules,
        sent_day.alias("sent_day"),
        "store_id",
        *[condition.alias(name) for name, condition in quality_checks.items()],
    )
    keys = ["sent_day", "store_id"]
    counts = (
        union_all([deliveries, messages])
        .groupBy(*keys)
        .agg(
            F.count("delivery").alias("deliveries"),
            F.count("message_id").alias("messages"),
            *[F.count_if(name).alias(name) for name in quality_checks],
        )
    )
    return build_upsert_job("feed_quality", folder, counts, keys)


def latest_stock(
    feed: DataFrame,
    folder: TableFolder,
    low_stock: int = 20,
    deep: int | Decimal = DEEP_MARKDOWN,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Track the latest stock level per store and product, flagging deep markdowns on low stock.

    Readings are ordered by sale time (event time), so a late-arriving older sale has no effect.
    Taking the maximum is idempotent under redelivery, so no deduplication state is needed.
    """
    keys = ["store_id", "product_id"]
    columns = ["order_date", "order_time", "sent_at", "message_id", "inventory_level"]
    discount = F.col("reported_discount_percentage").alias("discount_percentage")
    readings = select_computed(
        apply_line_rules(feed, rules), keys, [*columns, discount], where=None
    )
    latest_readings = (
        readings.dropna(subset=keys + columns)
        .groupBy(*keys)
        .agg(F.max(F.struct(*columns, "discount_percentage")).alias("last"))
        .select(*keys, "last.*")
    )
    is_flagged = (F.col("inventory_level") < low_stock) & (
        F.col("discount_percentage") >= deep
    )
    stock = latest_readings.select(
        *keys,
        "message_id",
        "order_date",
        "order_time",
        "inventory_level",
        "discount_percentage",
        F.coalesce(is_flagged, F.lit(False)).alias("markdown_on_low_stock"),
    )
    return build_upsert_job("latest_stock", folder, stock, keys)
