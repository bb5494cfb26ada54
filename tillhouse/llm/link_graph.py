"""Trust and distrust propagation over the host link graph.

Good sites seldom link to spam. Trust is therefore a personalised PageRank that starts at trusted
seeds and follows links. Distrust starts at blocked seeds and follows links in reverse, to the
hosts that link to them.

Distrust is divided among all hosts that link to a seed, so it is a weak signal when the seed has a
high in-degree. Exposure is normalised by the linking host's out-degree instead: it is the
probability that a random walk from that host reaches a blocked seed, continuing at each step with
probability ``damping``. It is independent of the seed's in-degree. All three share the same joins.

Every seed has a mass of 1, so scores are comparable across graph sizes. Mass that reaches a
dangling host is dropped rather than returned to the seeds, which scales all scores by one factor.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.urls import ascii_lower, extract_host
from tillhouse.operators.joins import join_lookup, is_broadcastable
from tillhouse.session import checkpoint, scratch_table

# Captures the host in an anchor's href, for http, https and protocol-relative URLs.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)

_NODE_KEY = ["kind", "host"]
_SCORE_KINDS = ["trust", "distrust", "exposure"]
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for propagating a ``damping`` fraction of each score for up to ``steps`` hops.

    To limit join skew, each host's edges are salted into groups of about ``lane_links``.
    """

    damping: float = 0.85
    steps: int = 20
    lane_links: int = 10_000


def extract_host_edges(pages: DataFrame, link_parents: bool = True) -> DataFrame:
    """Extract distinct ``source`` and ``target`` host pairs from anchors in the pages' ``html``.

    With ``link_parents``, each parent domain also gets an edge to its subdomains. They inherit
    its trust, and their distrust propagates to it without affecting their siblings. Links within
    a host, and pages without a host, produce no edge.
    """
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINK_HOST_PATTERN)
    )
    edges = pages.select(
        extract_host("url").alias("source"),
        F.explode_outer(F.array_distinct(linked_hosts)).alias("target"),
    )
    edges = edges.withColumn("target", ascii_lower(F.col("target")))
    if link_parents:
        parent = F.regexp_extract("source", r"^[^.]*+\.(.*\.[^.0-9][^.]*+)$", 1)
        edges = edges.withColumn("parent", parent).selectExpr(
            "stack(2, source, target, parent, source) AS (source, target)"
        )
    return edges.filter("source <> '' AND target <> '' AND source <> target").distinct()


def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``exposure`` for every ``host`` reachable from a seed.

    ``edges`` must be distinct. ``seeds`` has ``host`` and ``trusted``, which is false for a blocked
    host. Seeds with a null are ignored, duplicates count once, and a host can be both kinds.
    """
    restart = seeds.select(
        F.explode(F.lit(_SCORE_KINDS)).alias("kind"), "host", "trusted"
    )
    restart = (
        restart.filter("trusted = (kind = 'trust')")
        .select(*_NODE_KEY)
        .dropna()
        .distinct()
    )
    is_exposure = F.col("kind") == "exposure"
    seed_score = F.when(is_exposure, 1.0).otherwise(1 - settings.damping)
    restart = checkpoint(restart.withColumn("score", seed_score))
    salted_edges, salt_counts = _build_salted_edges(edges, settings)
    base_scores = scratch_table(
        restart.join(salt_counts, _NODE_KEY, "full").fillna({"score": 0.0})
    )
    can_broadcast = is_broadcastable(_salt_scores(base_scores))

    # A walk ends at the first blocked seed, so links back to one add nothing to its exposure.
    total = F.when(is_exposure, F.least(F.sum("score"), F.lit(1.0))).otherwise(
        F.sum("score")
    )
    scores = base_scores
    for step in range(1, settings.steps + 1):
        salted_scores = _salt_scores(scores.filter("score > 0"))
        contribs = salted_edges.join(
            F.broadcast(salted_scores) if can_broadcast else salted_scores,
            [*_NODE_KEY, "lane"],
        )
        contribs = contribs.selectExpr(
            "kind", "target AS host", "score * share AS score"
        )
        scores = (
            contribs.unionByName(base_scores, allowMissingColumns=True)
            .groupBy(*_NODE_KEY)
            .agg(total.alias("score"), F.max("lanes").alias("lanes"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = scratch_table(scores)
    by_kind = scores.filter("score > 0").groupBy("host").pivot("kind", _SCORE_KINDS)
    return by_kind.sum("score").fillna(0.0)


def _salt_scores(scores: DataFrame) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    return scores.filter("lanes > 0").select(*_NODE_KEY, "score", salt)


def _build_salted_edges(
    edges: DataFrame, settings: PropagationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges per kind with weight (``share``) and salt (``lane``), and node salt counts."""
    typed_edges = scratch_table(edges).selectExpr(
        "stack(3, 'trust', source, target, 'distrust', target, source, 'exposure', target, source)"
        " AS (kind, host, target)"
    )
    degrees = typed_edges.groupBy(*_NODE_KEY).count()
    degrees = checkpoint(
        degrees.withColumn("lanes", F.ceil(F.col("count") / settings.lane_links))
    )
    out_degrees = degrees.filter("kind = 'trust'").selectExpr(
        "host AS target", "count AS out_links"
    )
    divisor = F.when(F.col("kind") == "exposure", F.col("out_links")).otherwise(
        F.col("count")
    )
    typed_edges = join_lookup(
        join_lookup(typed_edges, degrees, _NODE_KEY), out_degrees, ["target"]
    ).select(
        *_NODE_KEY,
        "target",
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        (settings.damping / divisor).alias("share"),
    )
    return scratch_table(typed_edges), degrees.drop("count")
