"""Recommend products a customer has not purchased, based on category affinity and popularity.

A product's score is the customer's affinity for its category times its share of that category's
buyers. Affinity is the number of distinct products purchased in the category, smoothed with a
prior from the overall purchase distribution, so short histories fall back to the best sellers.

No customer-product cross join is needed. The highest-scoring candidates are always among the most
popular unpurchased products in the customer's own categories or in the overall ranking.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import rank_descending
from tillhouse.operators.rows import union_all
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

# Pseudo-count of purchases added to each customer's history, following the overall distribution.
PRIOR_PURCHASES = 4

# Each product is ranked in two groups (the "shelf" column): its category and this global group.
_ALL_PRODUCTS = "all"

# Chunk size: the maximum consecutive rank positions that one task expands for a customer.
_RUN = 1024


def product_recommendations(
    star: Star, top_k: int = 5, before_year: int | None = None
) -> DataFrame:
    """Recommend up to ``top_k`` products per customer from purchases before ``before_year``.

    ``before_year`` defaults to the calendar's last year.
    """
    before_year = before_year or star.calendar.last_day.year
    in_history = F.col("is_net_revenue") & (F.year("order_date") < before_year)
    purchases = checkpoint(
        star.combinations("customer_id", "product_id", where=in_history)
    )
    rankings = checkpoint(_rank_by_popularity(star, purchases))

    category_weight = F.when(F.col("shelf") != _ALL_PRODUCTS, F.col("owned")).otherwise(
        0
    )
    score = category_weight * F.col("shelf_share") + PRIOR_PURCHASES * F.col(
        "range_share"
    )
    positions = _candidate_positions(purchases, rankings, top_k)
    candidates = join_lookup(positions, rankings, ["shelf", "position"], "inner")
    unpurchased = (
        union_all(
            [candidates.select(*purchases.columns, score.alias("score")), purchases]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_bought"),
        )
        .filter("NOT is_bought")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return unpurchased.select(
        "customer_id",
        F.row_number().over(rank_window).alias("position"),
        "product_id",
        "score",
    ).filter(F.col("position") <= top_k)


def _rank_by_popularity(star: Star, purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and overall, and add their purchase shares."""
    category_key = F.concat_ws(":", F.lit("category"), "product_category")
    group_keys = F.array(category_key, F.lit(_ALL_PRODUCTS))
    buyer_counts = checkpoint(
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(star.named_products, "product_id", "left")
        .select("product_id", "buyers", F.explode(group_keys).alias("shelf"))
    )
    totals = buyer_counts.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    ranked = rank_descending(buyer_counts, "buyers", "product_id", within=["shelf"])
    return join_lookup(ranked, totals, ["shelf"]).select(
        "shelf",
        "position",
        "product_id",
        (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
        F.try_divide("buyers", F.lit(purchases.count())).alias("range_share"),
    )


def _candidate_positions(
    purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Generate the rank positions to score for each customer and ranking group.

    With n purchases in a group, the best ``top_k`` unpurchased products rank in its top n + top_k.
    """
    max_position = F.col("owned") + top_k
    return (
        join_lookup(
            purchases, rankings.select("product_id", "shelf"), ["product_id"], "inner"
        )
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("run", F.explode(F.sequence(F.lit(1), max_position, F.lit(_RUN))))
        .repartition("customer_id", "run")
        .withColumn(
            "position",
            F.explode(
                F.sequence("run", F.least(max_position, F.col("run") + _RUN - 1))
            ),
        )
    )
