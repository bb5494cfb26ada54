"""Shared streaming job setup: checkpoint location, on-disk state store and run modes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import PARTITIONS_SETTING, overriding, temporary_defaults
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.keyed_table import KeyedTable

# State is never evicted and would outgrow the heap, so use RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a ``read`` callable for its output table.

    When restarted in the same folder, it resumes from its checkpoint.
    """

    name: str
    folder: TableFolder
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query with a Spark trigger, such as ``processingTime="1 minute"``.

        ``state_partitions`` cannot change after the first run, so size it for long-term state
        growth. It defaults to the session's shuffle partitions if set, otherwise the core count.
        """
        checkpoint_path = self.folder.path(f"stream_progress/{self.name}")
        spark = self.folder.spark
        # Streams do not coalesce small partitions, and each partition opens its own state stores.
        defaults = {PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        overrides = (
            {PARTITIONS_SETTING: str(state_partitions)} if state_partitions else {}
        )
        with overriding(spark, overrides), temporary_defaults(
            spark, STATE_SETTINGS | defaults
        ):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path
            )

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available messages, stop, and return the output table."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()


def build_append_job(
    name: str, folder: TableFolder, df: DataFrame, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends to a Parquet table. The sink's log ensures exactly-once output."""
    path = folder.path(name)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamJob(
        name, folder, writer, lambda: folder.spark.read.schema(df.schema).parquet(path)
    )


def build_upsert_job(
    name: str, folder: TableFolder, agg_df: DataFrame, keys: Sequence[str]
) -> StreamJob:
    """Build a job that materializes a streaming aggregate by upserting only the changed groups."""
    table = KeyedTable(folder, name, keys, agg_df.schema.toDDL())
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.apply(batch_df, version=batch_id)
    )
    return StreamJob(name, folder, writer, table.read)
