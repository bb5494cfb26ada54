"""Profit reports by category and by product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import rounded_mean, rounded_percent
from tillhouse.operators.ordering import rank_descending
from tillhouse.reports import measures as m
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star


def category_performance(star: Star) -> DataFrame:
    """Compute volume, margin, share of total profit and profit rank per category and subcategory.

    Lines are aggregated by product before the dimension join to avoid skew from best sellers.
    """
    products = (
        star.net_lines("product_id", "quantity", "sales_amount", "profit")
        .groupBy("product_id")
        .agg(m.transactions(), m.units_sold(), *m.revenue_and_profit())
    )
    categories = (
        products.join(star.named_products, "product_id", "left")
        .groupBy("product_category", "product_subcategory")
        .agg(
            *m.sum_counts("transactions", "units_sold"),
            *m.added_up("net_revenue", "net_profit"),
        )
    )
    total_profit = F.sum("net_profit").over(Window.partitionBy())
    return categories.select(
        "*",
        m.profit_margin_pct(),
        rounded_percent("net_profit", total_profit).alias("share_of_total_profit_pct"),
        F.rank()
        .over(Window.orderBy(F.desc_nulls_first("net_profit")))
        .alias("profit_rank"),
    )


def product_performance(star: Star) -> DataFrame:
    """Compute each product's metrics and its descending, ascending and in-category profit ranks.

    Ties share a rank, and a product with null profit ranks as the most profitable.
    """
    lines = star.net_lines(
        "product_id",
        "quantity",
        "sales_amount",
        "profit",
        "discount_percentage",
        "customer_rating",
    )
    metrics = lines.groupBy("product_id").agg(
        m.units_sold(),
        *m.revenue_and_profit(),
        rounded_mean("discount_percentage").alias("avg_discount_pct"),
        rounded_mean("customer_rating").alias("avg_rating"),
    )
    products = checkpoint(metrics.join(star.named_products, "product_id", "left"))
    return products.join(_profit_ranks(products), "product_id").select(
        "product_id",
        *PRODUCT_ATTRIBUTES,
        "units_sold",
        "net_revenue",
        "net_profit",
        m.profit_margin_pct(),
        "avg_discount_pct",
        "avg_rating",
        "profit_rank_desc",
        "profit_rank_asc",
        "rank_in_category",
    )


def _profit_ranks(products: DataFrame) -> DataFrame:
    """Compute all three rankings in one distributed sort, as the catalogue grows with the data."""
    null_score_sentinel = "-1e23BD"
    scores = products.selectExpr(
        "product_id",
        f"""stack(3,
            'profit_rank_desc', string(NULL), CAST(net_profit AS DECIMAL(26, 2)),
            'profit_rank_asc', string(NULL), coalesce(-net_profit, {null_score_sentinel}),
            'rank_in_category', product_category, CAST(net_profit AS DECIMAL(26, 2))
        ) AS (ranking, category, score)""",
    )
    ranked = rank_descending(
        scores, "score", "product_id", within=["ranking", "category"]
    )

    def pivot_rank(ranking: str) -> Column:
        return (
            F.max(F.when(F.col("ranking") == ranking, F.col("rank")))
            .cast("int")
            .alias(ranking)
        )

    return ranked.groupBy("product_id").agg(
        pivot_rank("profit_rank_desc"),
        pivot_rank("profit_rank_asc"),
        pivot_rank("rank_in_category"),
    )
