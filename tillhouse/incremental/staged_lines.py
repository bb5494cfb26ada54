"""Maintain the staged raw lines by upserting new and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY, deduplicate_lines
from tillhouse.incremental.messages import with_null_version, filter_newer_messages
from tillhouse.schemas import FEED_SCHEMA, RAW_COLUMNS
from tillhouse.session import run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.keyed_table import KeyedTable


class StagedLines:
    """A table of one raw row per transaction, and a quarantine for messages with a null key."""

    def __init__(self, folder: TableFolder):
        self.table = KeyedTable(folder, "staged_lines", [KEY], FEED_SCHEMA)
        self.quarantine = KeyedTable(
            folder, "messages_without_id", ["message_id"], FEED_SCHEMA
        )

    def start_from(self, extract: DataFrame) -> None:
        """Load the deduplicated extract, unless the table already exists."""
        if not self.table.exists():
            self.table.load(with_null_version(deduplicate_lines(extract)))

    def merge(self, batch: DataFrame) -> None:
        """Upsert the latest message per transaction, replacing the entire stored row."""
        run_in_parallel(
            batch.sparkSession,
            lambda: self.table.apply(filter_newer_messages(batch, self.table)),
            lambda: self.quarantine.apply(batch.filter(F.isnull(KEY)).distinct()),
        )

    def read(self) -> DataFrame:
        """Return the current lines with their source ``message_id`` (null for extract lines)."""
        return self.table.read().select(*RAW_COLUMNS, "message_id")
