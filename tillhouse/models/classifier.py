"""Logistic regression pipeline shared by the return risk and repeat purchase models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.session import checkpoint


def fit(
    examples: DataFrame, features: Sequence[str], label_column: str
) -> PipelineModel:
    """Fit on the boolean ``label_column``. String features are categorical, the rest numeric.

    Duplicate examples are aggregated into weighted rows, so each iteration scans far fewer rows.
    Feature hashing handles nulls and unseen values. One example per class with all-null features
    is added so that the fit is defined even with little or no training data.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"id = 1 AS {label_column}"
    )
    weighted_examples = (
        union_all([examples, prior])
        .groupBy(*features, F.col(label_column).cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions(*features, "label")
    )
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=4096),
        LogisticRegression(weightCol="weight", regParam=0.002, maxIter=50, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(checkpoint(weighted_examples))


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the positive-class probability as ``output_column``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_column))
