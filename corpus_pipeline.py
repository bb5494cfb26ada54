"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four only filter rows and preserve all columns, regardless of their names. Null and empty texts are
dropped no later than the quality rules stage, and duplicate rows by the near-duplicate stage.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.compression_classifier import fit_classifier, filter_by_quality
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.inputs import read_table
from tillhouse.llm.mixing import mix
from tillhouse.llm.ngram_classifier import fit_ngram_classifier
from tillhouse.llm.quality_rules import keep_passing
from tillhouse.llm.queries import TRAINING_MIX
from tillhouse.llm.simhash import SimHash, drop_near_duplicates
from tillhouse.llm.training import Sample, labelled_sample
from tillhouse.sources.folder import TableFolder


def _training_sample(spark: SparkSession, sf_dir: str) -> Sample:
    """Sample from the unfiltered documents, since earlier stages remove the negative examples."""
    documents, labels = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return labelled_sample(documents, labels)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the compression classifier predicts to be low quality."""
    return filter_by_quality(docs, fit_classifier(_training_sample(spark, sf_dir)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are short, repetitive or rejected by the n-gram classifier."""
    return keep_passing(docs, fit_ngram_classifier(_training_sample(spark, sf_dir)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=4, radius=4))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with domain, tokens, epoch and in-epoch position."""
    return mix(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output to ``out_dir`` (default: the shared folder)."""
    folder = TableFolder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs
