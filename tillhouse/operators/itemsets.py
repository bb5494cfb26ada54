"""Exact frequent itemsets of a bounded size, for baskets of any size.

Spark's FP-growth has no itemset size limit, so a few very large, similar baskets produce
exponentially many itemsets. This module extends frequent itemsets one item at a time (Apriori)
and counts support in two ways:

* Small baskets enumerate their itemsets. The basket size bounds how many there are.
* Each large basket is one bit in a per-item bitmap. A candidate that can still reach minimum
  support is checked against hundreds of baskets at a time with bitwise AND and a bit count.

An itemset can also be frequent in the large baskets alone. To find those, the pairs that occur
in large baskets are counted in chunks, and larger candidates are generated from frequent pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    Join,
    join_lookup,
    broadcast_if_small,
    choose_join_strategy,
)
from tillhouse.operators.rows import union_all
from tillhouse.session import checkpoint

MAX_SMALL_BASKET_SIZE = 12

# The 64-bit columns that make up one bitmap block.
_BITMAP_WORD_COLUMNS = tuple(f"word{i}" for i in range(12))

# Items per chunk. Large baskets are chunked to distribute pair generation across tasks.
_CHUNK = 64

# Approximate number of large baskets per group. One task assigns each group's bit positions.
_NUMBERING_GROUP_SIZE = 8192


def frequent_itemsets(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the itemsets of size 1 to ``max_size`` found in at least ``min_baskets`` baskets.

    Each result row has the sorted ``items`` and their support count, ``baskets``.
    ``basket_items`` has one row per basket and item, and should be stored or checkpointed.
    ``max_small_basket_size`` only selects each basket's counting method; results are the same.
    """
    item_counts = basket_items.groupBy(item_col).agg(F.count("*").alias("baskets"))
    frequent_items = checkpoint(item_counts.filter(F.col("baskets") >= min_baskets))

    # The collected lists are bounded: at most (input rows / ``min_baskets``) items are frequent.
    baskets = checkpoint(
        join_lookup(
            basket_items, frequent_items.select(item_col), [item_col], "left_semi"
        )
        .groupBy(*basket_cols)
        .agg(F.collect_list(item_col).alias("members"))
        .filter("size(members) > 1")
    )
    is_small = F.size("members") <= max_small_basket_size
    bitmaps = broadcast_if_small(
        checkpoint(_build_bitmaps(baskets.filter(~is_small), basket_cols))
    )

    level = checkpoint(
        frequent_items.toDF("item", "baskets")
        .join(bitmaps, "item", "left")
        .groupBy(F.array("item").alias("items"), "baskets")
        .agg(_count_bitmap_baskets())
    )
    small_sets = baskets.filter(is_small).select(
        "members", F.explode("members").alias("item")
    )
    small_sets = small_sets.select("members", F.array("item").alias("items"))

    levels = [level]
    for size in range(2, max_size + 1):
        join = choose_join_strategy(level)
        small_sets = _extend_itemsets(
            join(small_sets.drop("in_large"), level, ["items"], "inner")
        )
        frequent_in_large = level.filter(F.col("in_large") >= min_baskets)
        if size == 2:
            large_sets = count_item_pairs(
                baskets.filter(~is_small), basket_cols, frequent_in_large, join
            )
            large_sets = large_sets.filter(F.col("in_large") >= min_baskets)
        else:
            pairs = levels[1].filter(F.col("in_large") >= min_baskets)
            large_sets = _generate_candidates(frequent_in_large, pairs, size, join)
        candidates = (
            union_all([small_sets.withColumn("in_small", F.lit(1)), large_sets])
            .groupBy("items")
            .agg(
                F.count("in_small").alias("in_small"),
                F.max("in_large").alias("at_most"),
            )
            .filter(F.col("in_small") + F.col("at_most") >= min_baskets)
        )
        support_counts = _add_large_basket_counts(candidates, bitmaps, size)
        level = checkpoint(support_counts.filter(F.col("baskets") >= min_baskets))
        levels.append(level)
    return union_all(levels).select("items", "baskets")


def _count_bitmap_baskets() -> Column:
    """Return an aggregate expression that counts the baskets (set bits) across bitmap blocks."""
    block_bit_count = " + ".join(f"bit_count({word})" for word in _BITMAP_WORD_COLUMNS)
    return F.expr(f"zeroifnull(sum({block_bit_count})) AS in_large")


def _build_bitmaps(baskets: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    """Build a bitmap per ``item`` and ``block`` that marks the baskets containing the item."""
    num_groups = baskets.count() // _NUMBERING_GROUP_SIZE + 1
    grouped = baskets.withColumn(
        "group", F.pmod(F.xxhash64(*basket_cols), F.lit(num_groups))
    )
    basket_index = (
        F.row_number().over(Window.partitionBy("group").orderBy(*basket_cols)) - 1
    )
    bits = grouped.withColumn("number", basket_index).selectExpr(
        f"number div {64 * len(_BITMAP_WORD_COLUMNS)} * {num_groups} + group AS block",
        f"number div 64 % {len(_BITMAP_WORD_COLUMNS)} AS word",
        "shiftleft(1L, number % 64) AS bit",
        "explode(members) AS item",
    )
    return bits.groupBy("item", "block").agg(
        *[
            F.expr(f"bit_or(if(word = {i}, bit, 0)) AS {word}")
            for i, word in enumerate(_BITMAP_WORD_COLUMNS)
        ]
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each small-basket itemset with each item in the basket that sorts after its last."""
    return (
        itemsets.withColumn("item", F.explode("members"))
        .filter(F.col("item") > F.element_at("items", -1))
        .select(
            "members", F.concat("items", F.array("item")).alias("items"), "in_large"
        )
    )


def count_item_pairs(
    baskets: DataFrame,
    basket_cols: Sequence[str],
    frequent_items: DataFrame,
    join: Join,
) -> DataFrame:
    """Return each pair of ``items`` in the baskets' ``members``, with its count as ``in_large``.

    Only ``frequent_items`` are paired, and there are none once minimum support exceeds the
    number of large baskets. Each pair of chunks within a basket has its own join key, so even
    the largest basket can be distributed over as many tasks as it has chunk pairs.
    """
    items = baskets.select(
        *basket_cols, F.posexplode(F.sort_array("members")).alias("place", "item")
    )
    items = join(
        items.withColumn("items", F.array("item")),
        frequent_items,
        ["items"],
        "left_semi",
    )
    chunks = items.groupBy(*basket_cols, F.expr(f"place div {_CHUNK} AS chunk")).agg(
        F.collect_list("item").alias("members")
    )
    chunks = chunks.withColumn(
        "last", F.max("chunk").over(Window.partitionBy(*basket_cols))
    )
    lower = chunks.selectExpr(
        *basket_cols, "chunk", "explode(sequence(chunk, last))", "members"
    )
    upper = chunks.selectExpr(
        *basket_cols, "explode(sequence(0, chunk))", "chunk", "members"
    )
    join_keys = [*basket_cols, "low", "high"]
    return (
        lower.toDF(*join_keys, "firsts")
        .join(upper.toDF(*join_keys, "seconds").hint("merge"), join_keys)
        .select(F.explode("firsts").alias("first"), "seconds")
        .select("first", F.explode("seconds").alias("second"))
        .filter("first < second")
        .groupBy("first", "second")
        .count()
        .select(
            F.array("first", "second").alias("items"), F.col("count").alias("in_large")
        )
    )


def _generate_candidates(
    itemsets: DataFrame, pairs: DataFrame, size: int, join: Join
) -> DataFrame:
    """Extend each itemset with an item that forms a frequent pair with its last item.

    A candidate is kept only if replacing that last item with the new one gives a frequent itemset.
    """
    extensions = pairs.selectExpr("items[0] AS last", "items[1] AS ending")
    repartitioned = itemsets.repartition("items").withColumn(
        "last", F.element_at("items", -1)
    )
    extended = join_lookup(repartitioned, extensions, ["last"], "inner").select(
        F.concat("items", F.array("ending")).alias("grown"),
        F.concat(F.slice("items", 1, size - 2), F.array("ending")).alias("items"),
        "in_large",
    )
    return join(extended, itemsets, ["items"], "left_semi").selectExpr(
        "grown AS items", "in_large"
    )


def _add_large_basket_counts(
    candidates: DataFrame, bitmaps: DataFrame, size: int
) -> DataFrame:
    """Add large-basket support to each candidate's count by intersecting its items' bitmaps."""
    next_bitmaps = bitmaps.withColumnsRenamed(
        {word: f"next_{word}" for word in _BITMAP_WORD_COLUMNS}
    )
    intersection = [f"{word} & next_{word} AS {word}" for word in _BITMAP_WORD_COLUMNS]
    matches = candidates.withColumn("item", F.col("items")[0]).join(
        bitmaps, "item", "left"
    )
    for position in range(1, size):
        matches = (
            matches.withColumn("item", F.col("items")[position])
            .join(next_bitmaps, ["item", "block"], "left")
            .selectExpr("items", "in_small", "block", *intersection)
        )
    support_counts = matches.groupBy("items", "in_small").agg(_count_bitmap_baskets())
    return support_counts.selectExpr(
        "items", "in_small + in_large AS baskets", "in_large"
    )
