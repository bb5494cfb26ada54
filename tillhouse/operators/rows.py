"""Helpers for selecting, deduplicating and combining rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_computed(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    where: Column | None,
) -> DataFrame:
    """Return ``df.where(where).select(*keys, *columns)``, evaluating expensive columns once.

    Predicate pushdown inlines the projected expressions that a filter references. Over a chain
    of rules, that repeats every parse dozens of times. Filters are not pushed through a
    generator, so each column is computed once regardless of this or any downstream filter.
    """
    if not columns and where is None:
        return df.select(*keys)
    record = F.array(F.struct(F.lit(True).alias("_kept"), *columns))
    filtered_record = record if where is None else F.when(where, record)
    return df.select(*keys, F.inline(filtered_record)).drop("_kept")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only its first row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
