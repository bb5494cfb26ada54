"""Append-only streams: cleaned messages, alerts and matched returns."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY
from tillhouse.cleaning.lookups import region_lookup
from tillhouse.cleaning.screening import raw_name, apply_line_rules
from tillhouse.functions.arithmetic import percent
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.rows import select_computed
from tillhouse.rules import DEFAULT_RULES, MARGIN_FLOOR, CleaningRules
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.folder import TableFolder
from tillhouse.streaming.job import StreamJob, build_append_job

CLEANED_COLUMNS = (
    "message_id",
    "sent_at",
    KEY,
    "customer_id",
    "product_id",
    "store_id",
    "region",
    "order_date",
    "payment_method",
    "order_status",
    "quantity",
    "discount_percentage",
    "sales_amount",
    "profit",
    "is_unresolved_amount",
)

_MICROSECOND = timedelta(microseconds=1)


def deduplicate_messages(
    feed: DataFrame,
    rules: CleaningRules,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Return ``message_id`` and the cleaned columns of messages matching ``where``, deduplicated.

    Only the IDs of matching messages are kept in the state store.
    """
    messages = select_computed(
        apply_line_rules(feed, rules), ["message_id"], columns, where
    )
    return messages.dropDuplicates(["message_id"])


def build_clean_feed_job(
    feed: DataFrame,
    store_regions: DataFrame,
    folder: TableFolder,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that cleans each message independently and appends it exactly once.

    Messages without a transaction ID go to the ``outcome=quarantined`` partition of the same
    table, so they are committed atomically with the rest of their batch. Their original payload
    is kept in ``raw_line`` so that it can be repaired.
    """
    columns = [name for name in CLEANED_COLUMNS if name not in ("message_id", "region")]
    outcome = F.when(F.isnull(KEY), "quarantined").otherwise("cleaned")
    raw = F.struct(*[F.col(raw_name(name)).alias(name) for name in RAW_COLUMNS])
    messages = (
        deduplicate_messages(
            feed, rules, *columns, F.when(F.isnull(KEY), raw).alias("raw_line")
        )
        .join(broadcast_if_small(region_lookup(store_regions)), "store_id", "left")
        .select(*CLEANED_COLUMNS, "raw_line", outcome.alias("outcome"))
    )
    job = build_append_job("clean_messages", folder, messages, partition_by=["outcome"])
    is_cleaned = F.col("outcome") == "cleaned"
    return replace(
        job, read=lambda: job.read().filter(is_cleaned).select(*CLEANED_COLUMNS)
    )


def margin_alerts(
    feed: DataFrame,
    folder: TableFolder,
    floor: Decimal = MARGIN_FLOOR,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that emits one alert per promoted sale with a reported margin below ``floor``."""
    revenue = F.col("reported_sales_amount")
    cost = F.col("cost_amount")
    is_promoted_sale = F.expr("promotion_code IS NOT NULL AND is_cancelled IS NOT TRUE")
    alerts = deduplicate_messages(
        feed,
        rules,
        "sent_at",
        KEY,
        "store_id",
        "promotion_code",
        F.col("reported_discount_percentage").alias("discount_percentage"),
        revenue.alias("sales_amount"),
        "cost_amount",
        percent(revenue - cost, revenue).alias("margin_pct"),
        (cost > revenue).alias("is_loss"),
        where=is_promoted_sale & (revenue > 0) & (revenue - cost < revenue * floor),
    )
    return build_append_job("margin_alerts", folder, alerts)


def sale_to_return(
    feed: DataFrame,
    folder: TableFolder,
    within: timedelta = timedelta(days=30),
    lanes: int = 4,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that joins each sale to its return messages sent ``within`` the given interval.

    Messages may arrive in any order. The join key includes the sale's time bucket, so only
    messages close in time are compared. To reduce skew when a POS terminal repeatedly resends a
    line, sales are salted across ``lanes`` values and the much rarer returns are replicated to
    every salt value.
    """
    interval_us = within // _MICROSECOND
    sent_at_us = F.unix_micros("sent_at")
    has_id = F.col(KEY).isNotNull()

    def to_bucket(time_column: str) -> Column:
        return F.expr(
            f"({time_column} - pmod({time_column}, {interval_us})) div {interval_us}"
        )

    sales = (
        deduplicate_messages(
            feed,
            rules,
            KEY,
            "store_id",
            "product_id",
            sent_at_us.alias("sold"),
            where=has_id
            & F.expr("is_returned IS NOT TRUE AND is_cancelled IS NOT TRUE"),
        )
        .withColumns(
            {
                "period": to_bucket("sold"),
                "lane": F.pmod(F.hash("message_id"), F.lit(lanes)),
            }
        )
        .withColumnRenamed("message_id", "sale_message_id")
    )
    returns = (
        deduplicate_messages(
            feed,
            rules,
            KEY,
            "return_reason",
            sent_at_us.alias("returned"),
            where=has_id & F.col("is_returned"),
        )
        .withColumn(
            "period",
            F.explode(F.array(to_bucket("returned") - 1, to_bucket("returned"))),
        )
        .withColumn("lane", F.explode(F.lit(list(range(lanes)))))
        .withColumnRenamed("message_id", "return_message_id")
    )
    elapsed_us = F.col("returned") - F.col("sold")
    pairs = sales.join(returns, [KEY, "period", "lane"]).filter(
        elapsed_us.between(1, interval_us)
    )
    matches = pairs.select(
        "sale_message_id",
        "return_message_id",
        KEY,
        "store_id",
        "product_id",
        "return_reason",
        (elapsed_us / (timedelta(hours=1) // _MICROSECOND)).alias("hours_to_return"),
    )
    return build_append_job("sale_returns", folder, matches)
