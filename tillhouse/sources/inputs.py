"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import (
    can_tune_shuffle_partitions,
    tune_shuffle_partitions,
    tune_task_size,
)
from tillhouse.sources.files import path_size_bytes


def input_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    """Read an input table and tune shuffle partitions for its size, unless the user has set them."""
    path = input_path(data_dir, table)
    df = spark.read.schema(schema).parquet(path)
    if can_tune_shuffle_partitions(spark):
        tune_shuffle_partitions(spark, path_size_bytes(spark, path))
    return df


def _read_lines(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    df = read_input(spark, data_dir, table, schema)
    tune_task_size(spark, path_size_bytes(spark, input_path(data_dir, table)))
    return df


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales extract as 36 string columns, including duplicate deliveries of a line."""
    return _read_lines(spark, data_dir, "pos_lines", schemas.RAW_SCHEMA)


def read_extract_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract with the schema stored in its files, for schema validation."""
    return spark.read.parquet(input_path(data_dir, "pos_lines"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the POS feed, in which each message inserts or updates a sales line."""
    return _read_lines(spark, data_dir, "pos_feed", schemas.FEED_SCHEMA)


def stream_feed(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = 2**30
) -> DataFrame:
    """Read the POS feed as a stream that picks up new files as they arrive.

    A backlog is processed in micro-batches of bounded size. This also limits the input to a single
    task when a POS terminal keeps redelivering the same message.
    """
    reader = spark.readStream.schema(schemas.FEED_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    return reader.parquet(input_path(data_dir, "{pos_feed}"))


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per file."""
    return read_input(spark, data_dir, "pos_exports", schemas.EXPORT_ARCHIVE_SCHEMA)


def read_store_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained mapping of stores to their canonical regions."""
    return read_input(spark, data_dir, "store_regions", schemas.STORE_REGIONS_SCHEMA)


def read_field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data dictionary that documents each extract column's name and type."""
    return read_input(spark, data_dir, "field_dictionary", schemas.DICTIONARY_SCHEMA)


def read_reference_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a small lookup table, such as store regions, from Parquet or a CSV file with a header.

    The first column is the join key. Null or duplicate keys raise ``ValueError``, since duplicates
    would cause join fan-out.
    """
    reader = spark.read.schema(schema)
    if path.lower().endswith(".csv"):
        df = reader.csv(path, header=True, escape='"', multiLine=True, mode="FAILFAST")
    else:
        df = reader.parquet(path)
    key = df.columns[0]
    if (
        violation := df.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .first()
    ):
        raise ValueError(
            f"{path} has {violation['count']} rows with the {key} {violation[key]!r}."
        )
    return df
