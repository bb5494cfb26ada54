"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import format_conversations
from tillhouse.llm.compression_classifier import classify, fit_classifier
from tillhouse.llm.decontamination import contamination_report
from tillhouse.llm.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.language_model import score_within_corpus
from tillhouse.llm.licence_templates import BASE_PHRASES
from tillhouse.llm.licences import build_index, scan_licences
from tillhouse.llm.mixing import MixtureConfig, mix
from tillhouse.llm.ngram_classifier import fit_ngram_classifier
from tillhouse.llm.quality_rules import apply_rules
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_counts import build_counter, count_tokens
from tillhouse.llm.training import labelled_sample
from tillhouse.llm.url_filter import filter_urls, rule_table

# The token budget equals the corpus size, weighted towards edited sources and English.
TRAINING_MIX = MixtureConfig(
    domains={
        **dict.fromkeys(["src1", "src2"], "encyclopedia"),
        **dict.fromkeys(["src3", "src4", "src5", "src6"], "books"),
        **dict.fromkeys(["src7", "src8", "src9"], "news"),
    },
    default_domain="web",
    weights={
        ("web",): 0.45,
        ("books",): 0.25,
        ("encyclopedia",): 0.2,
        ("news",): 0.1,
        ("*", "en"): 3.0,
    },
    share=1.0,
    max_epochs=2,
)

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, whether it holds a benchmark item, as written or with other parameters."""
    return contamination_report(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = classify(
        docs_df, fit_classifier(labelled_sample(docs_df, train_labels_df))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_within_corpus(_read_texts(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix."""
    mixed_df = mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mixed_df.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 512-token context."""
    docs_df = _read_texts(spark, data_dir)
    return count_tokens(
        docs_df, build_counter(docs_df, resolve_tokenizer_path()), limit=512
    ).drop("text")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the coverage of its best match."""
    docs_df = _read_texts(spark, data_dir)
    scanned_df = scan_licences(docs_df, build_index(docs_df))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def _format_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs_df = _read_texts(spark, data_dir)
    sample = labelled_sample(docs_df, read_table(spark, data_dir, "labels"))
    return apply_rules(docs_df, fit_ngram_classifier(sample)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted text, token ids and loss mask for each conversation."""
    turns_df = read_table(spark, data_dir, "conversations")
    return format_conversations(turns_df, resolve_tokenizer_path(CHAT_TOKENIZER))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision for each page's URL and the rule or reputation behind it."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )
