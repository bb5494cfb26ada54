"""Approximate distinct customers and orders across stores and months using HyperLogLog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.reports import measures as m
from tillhouse.warehouse.star import ORDER_KEY_COLUMNS, Star

# 2**13 HyperLogLog registers: 8 kB per sketch, with a standard error of about 1.2 percent.
SKETCH_BITS = 13


def activity_summaries(star: Star) -> DataFrame:
    """Build an exact line count and customer and order sketches per store and month."""
    lines = star.net_lines(
        "store_id",
        dates.month_start(),
        F.xxhash64("customer_id").alias("customers"),
        F.xxhash64(*ORDER_KEY_COLUMNS).alias("orders"),
    )
    summaries = lines.groupBy("store_id", "month_start").agg(
        m.transactions(),
        *[
            F.hll_sketch_agg(name, SKETCH_BITS).alias(name)
            for name in ("customers", "orders")
        ],
    )
    return summaries.select(
        "store_id", dates.year_month(), "transactions", "customers", "orders"
    )


def estimates() -> list[Column]:
    """Return aggregates that sum transactions and merge sketches to estimate distinct counts."""
    return [
        *m.sum_counts("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders"),
    ]


def active_customers(summaries: DataFrame) -> DataFrame:
    """Estimate counts over a cube of store and month. Null keys mark subtotals and the total."""
    return summaries.cube("store_id", "year_month").agg(*estimates())
