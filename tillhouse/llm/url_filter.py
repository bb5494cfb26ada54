"""Allow or block pages by URL rules, falling back to host reputation when no rule matches.

Uses only built-in Spark functions; no Python runs on the executors.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.link_graph import PropagationConfig, extract_host_edges, propagate
from tillhouse.llm.urls import ascii_lower, domain_suffixes, extract_host, extract_path
from tillhouse.operators.joins import join_lookup
from tillhouse.session import checkpoint

# Keywords that flag a host as gambling, pornography, pill selling, advertising or spam.
BLOCKED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Build a small DataFrame of ``(host, path, verdict)`` rules. Read long lists from files."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    rows = rows.cast("array<struct<host string, path string, verdict string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    max_distrust: float = 0.1,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host scores per page.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    and ties resolve to block. If no rule matches, a page is blocked when its host is a blocked
    seed, or has a ``distrust`` or ``exposure`` of at least ``max_distrust`` that outweighs its
    ``trust``. Exposure detects hosts whose links lead to blocked seeds, regardless of the seeds'
    in-degree. Distrust detects hosts that supply a large share of a seed's inbound links,
    regardless of their own out-degree.

    Uses ``seeds`` if provided (see :func:`propagate`). Otherwise, hosts whose name contains one
    of the ``blocked_words`` become blocked seeds, and the rest are labelled by the rule matching
    their root path.

    A null URL, or one without ``://``, has an empty host and path, no rule and no reputation, and
    is allowed. Null HTML has no links. Rules with a null field or an empty host are ignored.
    Duplicate pages are preserved in the output but add no edges. Other columns are not read.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    edges = checkpoint(extract_host_edges(pages))
    linked_hosts = edges.select(F.explode(F.array("source", "target")))
    hosts = urls.select("host").union(linked_hosts).filter("host <> ''").distinct()
    hosts = checkpoint(_join_host_rules(hosts, rules))
    seeds = checkpoint(
        _label_seed_hosts(hosts, blocked_words) if seeds is None else seeds
    )

    blocklist = (
        seeds.filter("NOT trusted").groupBy("host").agg(F.lit(True).alias("listed"))
    )
    hosts = hosts.join(propagate(edges, seeds, propagation), "host", "left")
    scored = join_lookup(
        urls, checkpoint(hosts.join(blocklist, "host", "left")), ["host"]
    )
    scored = scored.fillna(
        {"trust": 0.0, "distrust": 0.0, "exposure": 0.0, "listed": False}
    )
    scored = scored.withColumn("fit", _longest_prefix_match(F.col("path")))

    distrusted = (F.col("distrust") >= max_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    # Rescale exposure: seeds start with an exposure of 1 but a trust of only 1 - damping.
    outweighs_trust = F.col("exposure") * (1 - propagation.damping) > F.col("trust")
    exposed = (F.col("exposure") >= max_distrust) & outweighs_trust
    reputation_verdict = F.when(
        F.col("listed") | distrusted | exposed, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    score_columns = ["trust", "distrust", "exposure"]
    return scored.select("page_id", "host", "path", "fit.rule", verdict, *score_columns)


def _join_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` that match each host or one of its parent domains."""
    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    name = F.concat("domain", "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("rule"), "path"
    )
    rules = checkpoint(
        rules.filter("domain <> ''").distinct().select("domain", rule.alias("rule"))
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0
    domains = hosts.withColumn("domain", F.explode(domain_suffixes("host", max_labels)))
    host_rules = join_lookup(domains, rules, ["domain"])
    return host_rules.groupBy("host").agg(F.collect_list("rule").alias("rules"))


def _longest_prefix_match(path: Column) -> Column:
    return F.array_max(F.filter("rules", lambda rule: F.startswith(path, rule["path"])))


def _label_seed_hosts(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    trusted = _longest_prefix_match(F.lit("/"))["verdict"] == "allow"
    if blocked_words:
        blocked_pattern = (
            f"(?<![a-z])({'|'.join(map(re.escape, blocked_words))})(?![a-z])"
        )
        trusted = F.when(F.col("host").rlike(blocked_pattern), False).otherwise(trusted)
    return hosts.select("host", trusted.alias("trusted"))
