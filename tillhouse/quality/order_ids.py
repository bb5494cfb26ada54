"""Measure order ID reuse by POS terminals, the reason orders are counted by customer and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import percent, ratio
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import cross_join_summaries
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import ORDER_KEY_COLUMNS, Star


def order_id_collisions(star: Star) -> DataFrame:
    """Summarize order IDs that span multiple customer-days, and the AOV inflation, in one row."""
    is_net = F.col("is_net_revenue")
    id_usage = checkpoint(
        star.facts("order_id", *ORDER_KEY_COLUMNS, "sales_amount", "is_net_revenue")
        .groupBy("order_id", *ORDER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.bool_or(is_net).alias("is_net"),
            F.sum(F.when(is_net, F.col("sales_amount"))).alias("revenue"),
        )
    )
    id_stats = id_usage.groupBy("order_id").agg(
        (F.count("*") > 1).alias("collides"),
        F.sum("lines").alias("lines"),
        F.bool_or("is_net").alias("is_net"),
        F.sum("revenue").alias("revenue"),
    )
    totals = cross_join_summaries(
        id_stats.agg(
            F.count("*").alias("order_ids"),
            F.count_if("collides").alias("colliding_order_ids"),
            F.zeroifnull(F.sum("lines")).alias("total_lines"),
            F.zeroifnull(F.sum(F.when(F.col("collides"), F.col("lines")))).alias(
                "colliding_lines"
            ),
            F.count_if("is_net").alias("net_ids"),
            F.sum("revenue").alias("revenue"),
        ),
        id_usage.filter("is_net").agg(
            F.count_distinct(*ORDER_KEY_COLUMNS).alias("net_orders")
        ),
    )
    aov_by_id = ratio("revenue", "net_ids")
    aov_by_customer_day = ratio("revenue", "net_orders")
    return totals.select(
        "order_ids",
        "colliding_order_ids",
        "total_lines",
        "colliding_lines",
        percent("colliding_order_ids", "order_ids").alias("colliding_pct"),
        aov_by_id.alias("aov_by_order_id"),
        aov_by_customer_day.alias("aov_by_customer_day"),
        (100 * (ratio(aov_by_id, aov_by_customer_day) - 1)).alias("aov_inflation_pct"),
    )


def order_id_customer_clusters(star: Star) -> DataFrame:
    """Assign each customer to a connected component of customers linked by shared order IDs.

    Customers who share an order ID are linked to its minimum customer ID rather than pairwise, so
    the number of edges grows linearly instead of quadratically.
    """
    order_customers = checkpoint(star.combinations("order_id", "customer_id"))
    shared_ids = checkpoint(
        order_customers.groupBy("order_id")
        .agg(F.min("customer_id").alias("least_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    pairs = checkpoint(
        join_lookup(order_customers, shared_ids, ["order_id"], "inner").drop("order_id")
    )
    edges = pairs.filter("customer_id <> least_holder")
    members = checkpoint(connected_components(edges).toDF("customer_id", "component"))
    clusters = checkpoint(
        members.groupBy("component").agg(
            F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
    )
    customers = (
        order_customers.select("customer_id")
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(F.count("least_holder").alias("shared_order_ids"))
    )
    return customers.join(
        join_lookup(members, clusters, ["component"]), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        "shared_order_ids",
    )
