"""Connected components by randomised contraction.

In each iteration, every node points to its neighbour with the smallest hash and follows the
pointers to a leader. Edges are then rewritten between leaders. Each iteration removes most nodes,
so the iteration count is logarithmic in the graph's size rather than proportional to its diameter.
Adjacency lists are never collected, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Join, broadcast_join, choose_join_strategy
from tillhouse.session import checkpoint, scratch_table

# Pointer hops per iteration. Longer paths are rare and are merged in the next iteration.
_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge list.

    Each component is identified by one of its nodes. Endpoints must not be null. ``edges`` is
    read twice, so it should be stored or checkpointed.
    """
    return _contract_graph(edges.toDF("one", "other"), seed=0, join=None).toDF(
        "node", "component"
    )


def _contract_graph(edges: DataFrame, seed: int, join: Join | None) -> DataFrame:
    """Contract the graph recursively and return each node's final ``leader``.

    The node count only decreases, so once the nodes are broadcastable the size check is skipped.
    """
    pointers = checkpoint(_min_hash_neighbours(edges, seed))
    if join is not broadcast_join:
        join = choose_join_strategy(pointers)
    leaders = checkpoint(_find_roots(pointers, join))
    remaining_edges = scratch_table(_contract_edges(edges, leaders, join))
    if remaining_edges.isEmpty():
        return leaders
    leader_mapping = _contract_graph(remaining_edges, seed + 1, join).toDF(
        "leader", "final"
    )
    final_leader = F.coalesce("final", "leader").alias("leader")
    return join(leaders, leader_mapping, ["leader"]).select("node", final_leader)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """For each ``node``, return the neighbour with the smallest hash as ``next``."""
    neighbours = edges.selectExpr("stack(2, one, other, other, one) AS (node, next)")
    sort_key = F.struct(F.xxhash64(F.lit(str(seed)), "next"), "next")
    return neighbours.groupBy("node").agg(F.min(sort_key)["next"].alias("next"))


def _find_roots(pointers: DataFrame, join: Join) -> DataFrame:
    """Follow the pointers to a leader. Paths end in a two-node cycle, so use the smaller node."""
    paths = pointers
    for _ in range(_HOPS):
        paths = paths.select("node", F.col("next").alias("via"))
        paths = join(paths, pointers.toDF("via", "next"), ["via"])
    return paths.select("node", F.least("via", "next").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame, join: Join) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = join(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
    endpoints = ("one_leader", "other_leader")
    merged = edges.select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    )
    return merged.filter("one <> other").distinct()
