"""Mix sources to target weights using hierarchical token budget allocation.

Documents are grouped into a tree by domain, language and source. Each node splits its budget among
its children by weight. If a child cannot fill its allocation even at the maximum number of epochs,
the rest is redistributed to its siblings; the shortfall passes to the parent's siblings only when
all of those are exhausted. Each leaf then samples its documents epoch by epoch, each epoch in its
own seeded order, until its budget is reached.

Full epochs need no ordering. For the final partial epoch only a cutoff is computed, so documents
are selected with a filter and their texts are never sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.rows import unique_column_name
from tillhouse.operators.joins import join_lookup
from tillhouse.session import checkpoint, scratch_table

LEVELS = ("domain", "lang", "source")

# Leading bits of the shuffle key used in each pass of the search for a partial epoch's cutoff.
_NARROWING_BITS = (8, 16, 64)


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` sets each node's weight relative to its siblings, keyed by path: ``("web",)``,
    ``("web", "en")`` or ``("web", "en", "forum")``. In a path, ``"*"`` is a wildcard, and the
    entry with the fewest wildcards applies. The default weight is 1, and weight 0 excludes a
    node. A document's domain is the first non-null value among its ``domain_column``, its
    source's entry in ``domains``, and ``default_domain``. The budget is ``tokens`` if given,
    and otherwise ``share`` of the corpus's tokens.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_column: str | None = None
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *self.weights.values()
            )
            < 0
        ):
            raise ValueError(
                "Weights and budgets cannot be negative, and one epoch is the least."
            )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words. This is the default token count."""
    return F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))


def mix(
    docs: DataFrame, settings: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per document sample, adding ``domain``, ``n_tokens``, ``epoch`` and ``draw``.

    Ordered by ``epoch`` (from 0) and ``draw``, a leaf's rows are the shortest prefix of whole
    documents that reaches its budget. ``tokens`` is a document's token count, by default in words.

    A null language or source forms its own node. Documents without tokens, including null texts,
    are never sampled. Rows with the same id and text get the same draws, so they are included or
    excluded together. Columns with the four added names are replaced; all others are preserved.
    """
    tokens = _token_count(tokens)
    sizes = _document_sizes(docs, settings, tokens)
    plans = checkpoint(_leaf_budgets(sizes, settings))
    plans = plans.join(
        _partial_epoch_cutoffs(sizes, plans, settings.seed), "leaf", "left"
    )

    leaf_col, plan_col, hash_col = [
        unique_column_name(docs, name) for name in ("leaf", "plan", "identity")
    ]
    plans = plans.select(
        F.col("leaf").alias(leaf_col), F.struct("epochs", "last_draw").alias(plan_col)
    )
    planned = join_lookup(
        docs.withColumn(leaf_col, _leaf_key(settings)),
        checkpoint(plans),
        [leaf_col],
        "inner",
    )
    planned = planned.withColumns(
        {
            hash_col: _document_hash(),
            "domain": F.col(leaf_col)["domain"],
            "n_tokens": tokens,
        }
    )

    full_epochs = F.col(plan_col)["epochs"]
    cutoff = F.col(plan_col)["last_draw"]
    in_partial_epoch = F.coalesce(
        _shuffle_key(settings.seed, full_epochs, hash_col) <= cutoff, F.lit(False)
    )
    n_copies = F.when(F.col("n_tokens") > 0, full_epochs + in_partial_epoch.cast("int"))
    sampled = planned.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    sampled = sampled.withColumn(
        "draw", _shuffle_key(settings.seed, F.col("epoch"), hash_col)
    )
    return sampled.drop(leaf_col, plan_col, hash_col)


def allocate_budgets(
    docs: DataFrame, settings: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``available`` tokens and the ``budget`` that :func:`mix` assigns it."""
    plans = _leaf_budgets(
        _document_sizes(docs, settings, _token_count(tokens)), settings
    )
    return plans.select("leaf.*", "available", "budget")


def _token_count(tokens: Column | None) -> Column:
    return F.coalesce(word_count() if tokens is None else tokens, F.lit(0)).cast("long")


def _leaf_key(settings: MixtureConfig) -> Column:
    domain = F.lit(settings.default_domain)
    if settings.domains:
        domain_map = F.create_map(
            *[F.lit(name) for entry in settings.domains.items() for name in entry]
        )
        domain = F.coalesce(F.try_element_at(domain_map, F.col("source")), domain)
    if settings.domain_column:
        domain = F.coalesce(settings.domain_column, domain)
    return F.struct(domain.alias("domain"), "lang", "source")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _shuffle_key(seed: int, epoch: Column, hash_col: str) -> Column:
    """Return a document's seeded pseudo-random sort key within an epoch."""
    return F.xxhash64(F.lit(seed).cast("long"), epoch.cast("long"), hash_col)


def _document_sizes(
    docs: DataFrame, settings: MixtureConfig, tokens: Column
) -> DataFrame:
    sizes = docs.select(_leaf_key(settings), _document_hash(), tokens).toDF(
        "leaf", "identity", "tokens"
    )
    return scratch_table(sizes).filter("tokens > 0")


def _weight(settings: MixtureConfig, depth: int) -> Column:
    """Return the weight of a leaf's ancestor at the given depth."""
    weight = F.lit(1.0)
    paths = [path for path in settings.weights if len(path) == depth]
    for path in sorted(paths, key=lambda path: -path.count("*")):
        matches_path = F.lit(True)
        for level, name in zip(LEVELS, path):
            matches_path &= F.lit(name == "*") | F.col(level).eqNullSafe(name)
        weight = F.when(matches_path, float(settings.weights[path])).otherwise(weight)
    return weight


def _leaf_budgets(sizes: DataFrame, settings: MixtureConfig) -> DataFrame:
    """Compute the ``budget`` per ``leaf``, split into full ``epochs`` and a token ``remainder``."""
    leaves = checkpoint(sizes.groupBy("leaf").agg(F.sum("tokens").alias("available")))
    total_budget = settings.tokens
    if total_budget is None:
        total_budget = settings.share * (leaves.agg(F.sum("available")).first()[0] or 0)

    depths = range(1, len(LEVELS) + 1)
    leaves = leaves.select("leaf.*", "available")
    leaves = leaves.filter(F.least(*[_weight(settings, depth) for depth in depths]) > 0)
    parents = None
    for depth in depths:
        nodes = leaves.groupBy(*LEVELS[:depth]).agg(
            F.sum("available").alias("available")
        )
        nodes = nodes.withColumn("weight", _weight(settings, depth))
        if parents is None:
            nodes = nodes.withColumn("shared", F.lit(float(total_budget)))
        else:
            parent = F.struct(*LEVELS[: depth - 1])
            nodes = nodes.withColumn("parent", parent).join(parents, "parent")
        nodes = _allocate_sibling_budgets(nodes, LEVELS[:depth], settings.max_epochs)
        parents = nodes.select(F.struct(*LEVELS[:depth]), "budget").toDF(
            "parent", "shared"
        )

    budget = F.round("budget").cast("long").alias("budget")
    return nodes.select(
        F.struct(*LEVELS).alias("leaf"), "available", budget
    ).selectExpr(
        "*", "int(budget div available) AS epochs", "budget % available AS remainder"
    )


def _allocate_sibling_budgets(
    nodes: DataFrame, path_cols: tuple[str, ...], max_epochs: int
) -> DataFrame:
    """Split the ``shared`` budget among siblings by weight, up to their capacity (water-filling).

    For each sibling in saturation order, compute a candidate rate assuming that earlier siblings
    are at capacity and the rest split the remainder. The maximum is the true rate per unit weight.
    """
    capacity = F.col("available") * float(max_epochs)
    sibling_window = Window.partitionBy(*path_cols[:-1])
    saturation_window = sibling_window.orderBy(
        capacity / F.col("weight"), path_cols[-1]
    )
    reverse_window = sibling_window.orderBy(
        (capacity / F.col("weight")).desc(), F.desc(path_cols[-1])
    )
    allocated = F.sum(capacity).over(saturation_window) - capacity
    with_rate = nodes.withColumn(
        "rate", (F.col("shared") - allocated) / F.sum("weight").over(reverse_window)
    )
    fair_share = F.max("rate").over(sibling_window) * F.col("weight")
    return with_rate.withColumn("budget", F.least(capacity, fair_share))


def _partial_epoch_cutoffs(sizes: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Find the inclusive shuffle key cutoff (``last_draw``) for each leaf with a partial epoch.

    The key range is split into 256 buckets, and the bucket containing the cutoff is split again.
    Only the documents in the final bucket are sorted, so no task ever holds an entire leaf.
    """
    partial_plans = plans.filter("remainder > 0")
    keyed_docs = join_lookup(
        sizes, partial_plans.select("leaf", "epochs"), ["leaf"], "inner"
    )
    keyed_docs = keyed_docs.select(
        "leaf", "tokens", _shuffle_key(seed, F.col("epochs"), "identity").alias("draw")
    )
    cutoffs = partial_plans.select("leaf", "remainder")
    join_keys = ["leaf"]
    for bits in _NARROWING_BITS:
        bucket = F.shiftright("draw", 64 - bits)
        candidates = join_lookup(keyed_docs, cutoffs, join_keys, "inner").withColumn(
            "stretch", bucket
        )
        cutoffs = checkpoint(_find_cutoff_bucket(candidates))
        keyed_docs = keyed_docs.withColumn("stretch", bucket)
        join_keys = ["leaf", "stretch"]
    return cutoffs.select("leaf", F.col("stretch").alias("last_draw"))


def _find_cutoff_bucket(candidates: DataFrame) -> DataFrame:
    """Find the bucket that reaches each leaf's ``remainder``, and the tokens needed from it."""
    buckets = candidates.groupBy("leaf", "remainder", "stretch").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("stretch")
    ) - F.col("tokens")
    buckets = buckets.withColumn("remainder", F.col("remainder") - preceding_tokens)
    return buckets.filter("remainder > 0 AND remainder <= tokens").drop("tokens")
