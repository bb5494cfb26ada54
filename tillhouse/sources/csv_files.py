"""CSV ingestion. Fields are read as strings so bad values and malformed records do not fail a load.

Fields are comma-separated and may be double-quoted. Quoted fields may contain commas and line
breaks, and quotes are escaped by doubling. The first record of each file is its header. Every file
is read by Spark's built-in parser regardless of size, with one task per file and no shuffle.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import RAW_COLUMNS, text_schema
from tillhouse.session import (
    PARTITIONS_SETTING,
    checkpoint,
    unique_scratch_path,
    run_in_parallel,
)
from tillhouse.sources import files

log = logging.getLogger(__name__)

MALFORMED = "malformed_record"

FILES_SCHEMA = "file_name string, delivered_at timestamp, was_read boolean"

_RECORD_SCHEMA = text_schema(*RAW_COLUMNS, MALFORMED)

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED,
    # Pruned columns are not counted, so records with too few fields would go undetected.
    "columnPruning": "false",
    "recursiveFileLookup": "true",
}

# Initial size of the parser's field buffer (maxColumns) and its growth factor per retry.
_FIRST_BUFFER, _BUFFER_GROWTH = 2**16, 16


@dataclass(frozen=True)
class LandingZone:
    """A directory of CSV files. For an unpacked archive, ``names`` maps files to original names."""

    path: str
    names: DataFrame | None = None


def unpack_archive(archive_df: DataFrame) -> LandingZone:
    """Write each archived delivery to a separate file in a new scratch directory.

    Spark numbers output files by partition ID and write order, both determined by ``file_name``.
    """
    spark = archive_df.sparkSession
    path = unique_scratch_path(spark)
    num_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    partition_id = F.pmod(F.hash("file_name"), F.lit(num_partitions))
    contents_df = archive_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("file_name")
    file_index = (
        F.row_number().over(Window.partitionBy(partition_id).orderBy("file_name")) - 1
    )
    names_df = archive_df.select(
        partition_id.alias("task"),
        file_index.alias("number"),
        "file_name",
        "delivered_at",
    )
    names_df, _ = run_in_parallel(
        spark,
        lambda: checkpoint(names_df),
        lambda: contents_df.select("content")
        .write.option("maxRecordsPerFile", 1)
        .text(path),
    )
    return LandingZone(path, names_df)


def load_deliveries(
    spark: SparkSession, landing: LandingZone, write_fn: Callable[[DataFrame], object]
) -> DataFrame:
    """Pass all parsed records to ``write_fn`` and return a file listing with ``FILES_SCHEMA``.

    Each record has ``file_name``, the 36 string columns and ``malformed_record``, which holds the
    raw text if the field count is wrong and is null otherwise.

    The parser cannot resize its buffer during a read. If a record overflows it, for example in a
    file with missing line breaks, ``write_fn`` is retried with a larger buffer until every record
    fits. It must therefore overwrite any output from a previous attempt.
    """
    max_columns = _FIRST_BUFFER
    while True:
        # Use a random nullValue sentinel so that only unquoted empty fields are parsed as null.
        reader = spark.read.options(
            **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, maxColumns=max_columns
        )
        parsed_df = reader.csv(landing.path, _RECORD_SCHEMA)
        try:
            write_fn(
                _with_file_names(parsed_df, landing).select(
                    "file_name", *RAW_COLUMNS, MALFORMED
                )
            )
        except Py4JJavaError as error:
            if (
                f"Index {max_columns} out of bounds for length {max_columns}"
                not in str(error)
            ):
                raise
            log.warning(
                "A record has over %d fields; reading again with more room.",
                max_columns,
            )
            max_columns *= _BUFFER_GROWTH
        else:
            return _list_delivered_files(parsed_df, landing)


def _with_file_names(parsed_df: DataFrame, landing: LandingZone) -> DataFrame:
    physical_name = F.col("_metadata.file_name")
    if landing.names is None:
        return parsed_df.withColumn("file_name", _decode_file_name(physical_name))
    join_keys = {
        name: F.regexp_extract(physical_name, pattern, 1).cast("int")
        for name, pattern in (("task", r"^part-(\d+)"), ("number", r"c(\d+)\.txt$"))
    }
    return join_lookup(parsed_df.withColumns(join_keys), landing.names, list(join_keys))


def _list_delivered_files(parsed_df: DataFrame, landing: LandingZone) -> DataFrame:
    if landing.names is not None:
        return landing.names.selectExpr("file_name", "delivered_at", "true AS was_read")
    spark = parsed_df.sparkSession
    hidden_files = files.list_hidden_files(spark, landing.path)
    if hidden_files:
        log.warning(
            "Not loaded, as their names start with _ or a dot: %s",
            ", ".join(hidden_files),
        )
    loaded_files = [
        (uri.rpartition("/")[2], None, True) for uri in parsed_df.inputFiles()
    ]
    files_df = spark.createDataFrame(
        loaded_files + [(name, None, False) for name in hidden_files], FILES_SCHEMA
    )
    name = F.when(F.col("was_read"), _decode_file_name(F.col("file_name"))).otherwise(
        F.col("file_name")
    )
    return files_df.withColumn("file_name", name)


def _decode_file_name(encoded_name: Column) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
