"""Registry of the live tables that can be maintained from the POS feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.incremental import starting
from tillhouse.incremental.refresh import merge_messages
from tillhouse.incremental.staged_lines import StagedLines
from tillhouse.sources import inputs
from tillhouse.sources.folder import TableFolder
from tillhouse.streaming import events, monitors, totals
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.release import Release

# Tables whose only input is the feed.
_FEED_JOB_BUILDERS = {
    "margin_alerts": events.margin_alerts,
    "sale_returns": events.sale_to_return,
    "feed_quality": monitors.quality_monitor,
    "latest_stock": monitors.latest_stock,
    "store_days": totals.daily_store_revenue,
    "customer_totals": totals.customer_totals,
}

# Live tables that maintain all or part of the star schema, mapped to the table each one exposes.
_STAR_TABLE_BY_LIVE_TABLE = {
    "live_sales": "fact_sales",
    "live_customers": "dim_customer",
    "star": "fact_sales",
}

LIVE_TABLES = (
    "clean_messages",
    *_FEED_JOB_BUILDERS,
    "staged_lines",
    *_STAR_TABLE_BY_LIVE_TABLE,
)


def build_live_table_job(name: str, data_dir: str, folder: TableFolder) -> StreamJob:
    """Build the job that maintains one of :data:`LIVE_TABLES` in ``folder`` from ``data_dir``."""
    spark = folder.spark
    feed = inputs.stream_feed(spark, data_dir)
    if name == "clean_messages":
        return events.build_clean_feed_job(
            feed, inputs.read_store_regions(spark, data_dir), folder
        )
    if name in _FEED_JOB_BUILDERS:
        return _FEED_JOB_BUILDERS[name](feed, folder)

    def build_job(
        merge: Callable[[DataFrame], object], read: Callable[[], DataFrame]
    ) -> StreamJob:
        """Build a job that merges each batch. Merges are idempotent, so no batch ID is needed."""
        writer = feed.writeStream.foreachBatch(lambda batch_df, _: merge(batch_df))
        return StreamJob(name, folder, writer, read)

    extract = inputs.read_extract(spark, data_dir)
    if name == "staged_lines":
        lines = StagedLines(folder)
        lines.start_from(extract)
        return build_job(lines.merge, lines.read)

    table = _STAR_TABLE_BY_LIVE_TABLE[name]
    if name == "live_sales":
        starting.bootstrap_facts(folder, extract)
    elif name == "live_customers":
        starting.bootstrap_customers(folder, extract)
    else:
        starting.bootstrap_star(
            folder, extract, inputs.read_store_regions(spark, data_dir)
        )
    return build_job(
        partial(merge_messages, folder), lambda: Release.current(folder, ()).read(table)
    )
