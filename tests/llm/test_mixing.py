"""Test token budgets against known values, and sampling against a full sort of every epoch."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.writing import table, make_oversized_text
from tillhouse.llm import queries
from tillhouse.llm.inputs import read_table
from tillhouse.llm.mixing import MixtureConfig, allocate_budgets, mix

SIZED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string, size long"
LEAVES = [
    (1, "", "en", "forum", 10),
    (2, "", "en", "crawl", 1000),
    (3, "", "fr", "crawl", 1000),
    (4, "", "en", "novels", 5000),
    (5, "", None, None, 1000),
]
WEIGHTS = {("web",): 3, ("books",): 1, ("other",): 0, ("*", "en"): 9, ("web", "en"): 2}
DOMAINS = {"forum": "web", "crawl": "web", "novels": "books"}


@pytest.mark.parametrize(
    "tokens, forum, crawl, french, novels",
    [
        (40, 10, 10, 10, 10),
        (400, 20, 180, 100, 100),
        (4800, 20, 2000, 1580, 1200),
        (8000, 20, 2000, 2000, 3980),
        (99_999, 20, 2000, 2000, 10_000),
    ],
    ids=[
        "by weight",
        "to a sibling",
        "to another language",
        "to another domain",
        "all is used",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, forum, crawl, french, novels
):
    config = MixtureConfig(WEIGHTS, DOMAINS, tokens=tokens, max_epochs=2)
    budgets_df = allocate_budgets(
        table(spark, LEAVES, SIZED_DOCS_SCHEMA), config, F.col("size")
    )
    assert {(row.lang, row.source): row.budget for row in budgets_df.collect()} == {
        ("en", "forum"): forum,
        ("en", "crawl"): crawl,
        ("fr", "crawl"): french,
        ("en", "novels"): novels,
    }


def assert_shortest_prefixes(
    docs, config: MixtureConfig, token_count, mixed_df
) -> None:
    epoch = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1))).alias("epoch")
    draw = F.expr(f"xxhash64({config.seed}L, bigint(epoch), xxhash64(doc_id, text))")
    candidates_df = docs.select("*", epoch).select(
        "epoch", draw, "doc_id", "lang", "source", token_count
    )
    budgets = allocate_budgets(docs, config, token_count).collect()
    remaining_budget = defaultdict(
        int, {(row.lang, row.source): row.budget for row in budgets}
    )
    expected = []
    for epoch, draw, doc_id, lang, source, size in sorted(candidates_df.collect()):
        if remaining_budget[lang, source] > 0 and size:
            remaining_budget[lang, source] -= size
            expected.append((epoch, draw, doc_id))
    assert sorted(mixed_df.select("epoch", "draw", "doc_id").collect()) == expected


def test_budget_cutoff_is_exact_for_large_leaf(as_at_scale):
    docs = as_at_scale.range(20_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 9 = 0, NULL, 'en') AS lang",
        "if(id % 50 = 0, 'rare', 'hot') AS source",
        "id % 7 AS size",
    )
    config = MixtureConfig(share=0.8, max_epochs=3, seed=7)
    assert_shortest_prefixes(
        docs, config, F.col("size"), mix(docs, config, F.col("size"))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b", None, None, "x", "p"),
        (1, "a b", None, None, "x", "p"),
        (None, make_oversized_text(), "en", "s", "x", None),
        (2, None, "en", "s", "x", "q"),
        (3, " ", "de", "s", "x", "r"),
    ]
    schema = "doc_id long, text string, lang string, source string, epoch string, plan string"
    mixed_df = mix(
        table(spark, rows, schema), MixtureConfig(share=2, domain_column="plan")
    )
    assert Counter(map(tuple, mixed_df.drop("text", "draw").collect())) == {
        (1, None, None, 0, "p", "p", 2): 2,
        (1, None, None, 1, "p", "p", 2): 2,
        (None, "en", "s", 0, None, "other", 380_000): 1,
        (None, "en", "s", 1, None, "other", 380_000): 1,
    }


def test_empty_input_zero_budget_and_negative_weight(spark):
    assert mix(table(spark, [], SIZED_DOCS_SCHEMA), MixtureConfig()).collect() == []
    assert (
        mix(
            table(spark, LEAVES, SIZED_DOCS_SCHEMA),
            MixtureConfig(tokens=0),
            F.col("size"),
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})


def test_sample_mixture_matches_domain_weights(spark, sample_dir):
    mixed_df = queries.source_mixture(spark, sample_dir)
    word_count = F.size(F.regexp_extract_all("text", F.lit(r"(\S+)")))
    docs = read_table(spark, sample_dir, "documents")
    assert_shortest_prefixes(docs, queries.TRAINING_MIX, word_count, mixed_df)
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    for domain, n_tokens in tokens_by_domain.items():
        target = queries.TRAINING_MIX.weights[domain,]
        assert n_tokens / sum(tokens_by_domain.values()) == pytest.approx(
            target, abs=0.03
        )
