"""Market basket analysis: find products bought together that could be bundled, not discounted."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import ratio
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import choose_join_strategy
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import ORDER_KEY_COLUMNS, Star


def _find_frequent_itemsets(
    star: Star, min_orders: int, min_support_pct: Decimal, max_size: int
) -> DataFrame:
    """Return frequent product itemsets (``items``) with their ``orders`` count and ``support``."""
    order_items = checkpoint(
        star.combinations(
            *ORDER_KEY_COLUMNS, "product_id", where=F.col("is_net_revenue")
        )
    )
    total_orders = order_items.select(*ORDER_KEY_COLUMNS).distinct().count()
    min_count = max(min_orders, math.ceil(total_orders * min_support_pct / 100), 1)
    return frequent_itemsets(
        order_items, ORDER_KEY_COLUMNS, "product_id", min_count, max_size
    ).select(
        "items",
        F.col("baskets").alias("orders"),
        ratio("baskets", F.lit(total_orders)).alias("support"),
    )


def _single_item_support(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter("size(items) = 1").select(F.get("items", 0), "support")


def product_bundles(
    star: Star,
    top_n: int = 3,
    min_orders: int = 3,
    min_support_pct: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return the ``top_n`` products most often bought with each product, with confidence and lift."""
    itemsets = _find_frequent_itemsets(star, min_orders, min_support_pct, max_size=2)
    pairs = itemsets.filter("size(items) = 2").selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (product_id, companion_id)",
        "orders AS together",
        "support",
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("together"), "companion_id"
    )
    ranked_pairs = pairs.withColumn("position", F.row_number().over(rank_window))
    item_support = _single_item_support(itemsets)
    confidence = ratio("support", "product_support")
    return (
        ranked_pairs.filter(F.col("position") <= top_n)
        .join(item_support.toDF("product_id", "product_support"), "product_id")
        .join(item_support.toDF("companion_id", "companion_support"), "companion_id")
        .select(
            "product_id",
            "position",
            "companion_id",
            "together",
            confidence.alias("confidence"),
            ratio(confidence, "companion_support").alias("lift"),
        )
    )


def frequent_baskets(
    star: Star,
    max_size: int = 4,
    min_orders: int = 3,
    min_support_pct: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` products, with support and lift."""
    itemsets = _find_frequent_itemsets(star, min_orders, min_support_pct, max_size)
    item_support = _single_item_support(itemsets)
    baskets = itemsets.filter("size(items) > 1")
    join = choose_join_strategy(item_support)
    lift = F.col("support")
    for position in range(max_size):
        baskets = baskets.withColumn("member", F.get("items", position))
        baskets = join(
            baskets, item_support.toDF("member", f"support_{position}"), ["member"]
        )
        lift = lift / F.coalesce(f"support_{position}", F.lit(1))
    return baskets.select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "orders",
        "support",
        lift.alias("lift"),
    )
