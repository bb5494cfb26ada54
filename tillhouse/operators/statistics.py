"""Exact medians and modes, computed from counts so that no task holds all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each key's exact ``median`` and its number of ``observations`` to a histogram.

    Each row of ``counts`` represents ``weight_col`` observations of ``value_col``; nulls are
    ignored. For an even count, the median is the mean of the two middle values.
    """
    window = Window.partitionBy(*keys)
    cumulative = window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    with_totals = counts.withColumns(
        {
            "_through": F.sum(weight).over(cumulative),
            "observations": F.sum(weight).over(window),
        }
    )
    running_count = F.col("_through")
    observations = F.col("observations")
    spans_midpoint = observations.between(
        2 * (running_count - weight), 2 * running_count
    )
    middle_value = F.when(spans_midpoint, F.col(value_col).cast("decimal(20,4)"))
    median = (F.min(middle_value).over(window) + F.max(middle_value).over(window)) / 2
    return with_totals.withColumn("median", median).drop("_through")


def most_frequent(counts: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the mode of each string column per key, ignoring nulls.

    Ties resolve to the smallest value. Each row of ``counts`` represents ``count`` rows.
    """
    unpivoted = counts.unpivot([key, "count"], list(columns), "attribute", "value")
    frequencies = unpivoted.groupBy(key, "attribute", "value").agg(
        F.sum("count").alias("votes")
    )
    sort_key = F.struct(-F.col("votes"), "value")

    def get_mode(name: str) -> Column:
        is_candidate = (F.col("attribute") == name) & F.col("value").isNotNull()
        return F.min(F.when(is_candidate, sort_key))["value"].alias(name)

    return frequencies.groupBy(key).agg(*[get_mode(name) for name in columns])
