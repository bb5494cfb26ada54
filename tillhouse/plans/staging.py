"""Stage 1: load delivered CSV files into a staging table of string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.schemas import RAW_COLUMNS, text_schema
from tillhouse.sources.csv_files import (
    FILES_SCHEMA,
    MALFORMED,
    LandingZone,
    load_deliveries,
)
from tillhouse.sources.folder import TableFolder

_DELIVERED_SCHEMA = text_schema("file_name", *RAW_COLUMNS, MALFORMED, "outcome")


def stage_deliveries(landing: LandingZone | str, folder: TableFolder) -> DataFrame:
    """Load the CSV files under ``landing`` and return the staging table.

    A single write puts valid records in the ``outcome=staged`` partition and malformed records in
    ``outcome=quarantined``, so both always come from the same run. Duplicates are kept. Files whose
    names start with ``_`` or a dot are uploads in progress: they are skipped and marked as unread.
    """
    outcome = F.when(F.isnull(MALFORMED), "staged").otherwise("quarantined")

    def write_records(records: DataFrame) -> None:
        folder.write(
            "delivered_records", records.withColumn("outcome", outcome), ["outcome"]
        )

    landing = LandingZone(landing) if isinstance(landing, str) else landing
    folder.write(
        "delivered_files", load_deliveries(folder.spark, landing, write_records)
    )
    return staged_records(folder)


def delivered_files(folder: TableFolder) -> DataFrame:
    """Return every file found in the landing zone, including those with no records."""
    return folder.read("delivered_files", FILES_SCHEMA)


def staged_records(folder: TableFolder) -> DataFrame:
    """Return the staging table: ``file_name`` and the 36 fields of every valid record."""
    records = folder.read("delivered_records", _DELIVERED_SCHEMA)
    return records.filter("outcome = 'staged'").drop(MALFORMED, "outcome")


def quarantined_records(folder: TableFolder) -> DataFrame:
    """Return the ``file_name`` and raw text of every record with the wrong number of fields."""
    records = folder.read("delivered_records", _DELIVERED_SCHEMA)
    return records.filter("outcome = 'quarantined'").select("file_name", MALFORMED)


def delivery_receipts(folder: TableFolder) -> DataFrame:
    """Count staged, quarantined and missing-ID records per file, including empty files."""
    is_staged = F.col("outcome") == "staged"
    rows = union_all(
        [folder.read("delivered_records", _DELIVERED_SCHEMA), delivered_files(folder)]
    )
    return rows.groupBy("file_name").agg(
        F.count("outcome").alias("records"),
        F.count_if(is_staged).alias("staged"),
        F.count_if(~is_staged).alias("quarantined"),
        F.count_if(is_staged & F.isnull("transaction_id")).alias("staged_without_id"),
        F.bool_and("was_read").alias("was_read"),
    )
