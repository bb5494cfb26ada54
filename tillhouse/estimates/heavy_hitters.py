"""Detect heavy hitters, such as catch-all accounts, in a raw extract."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WATCHED_COLUMNS = ("customer_id", "product_id", "store_id", "promotion_code")


def heavy_hitters(
    raw: DataFrame,
    columns: Sequence[str] = WATCHED_COLUMNS,
    min_share_pct: int | Decimal = 1,
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share_pct`` percent of rows.

    The first pass uses ``200 / min_share_pct`` counters per column and has no false negatives.
    The second counts only those candidates, so the long tail of values is never shuffled.
    """
    candidates = raw.stat.freqItems(
        list(columns), support=float(min_share_pct) / 200
    ).first()
    masked = raw.select(
        *[
            F.when(F.col(name).isin(frequent_values), F.col(name)).alias(name)
            for name, frequent_values in zip(columns, candidates)
        ]
    )
    return (
        masked.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter("value IS NOT NULL")
        .filter(100 * F.col("estimated_rows") >= F.col("total_rows") * min_share_pct)
    )
