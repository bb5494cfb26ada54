"""Resolve the latest version of each line by send time, breaking ties by highest message id."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY
from tillhouse.operators.rows import first_per_key
from tillhouse.session import checkpoint
from tillhouse.sources.keyed_table import KeyedTable

VERSION_COLUMNS = ("sent_at", "message_id")


def with_null_version(lines: DataFrame) -> DataFrame:
    """Add null version columns to extract lines, so they sort as older than any message."""
    return lines.selectExpr(
        "*", "timestamp(NULL) AS sent_at", "bigint(NULL) AS message_id"
    )


def filter_newer_messages(
    messages: DataFrame, table: KeyedTable, recall: Sequence[str] = ()
) -> DataFrame:
    """Return the latest message per transaction, unless ``table`` has that or a newer version.

    The ``replaced`` struct holds the ``recall`` columns of the stored line, or null for a new
    line. Stale, duplicate and redelivered messages are dropped here, so downstream jobs give the
    same result regardless of batch boundaries and batch order.
    """
    keyed_messages = messages.filter(F.col(KEY).isNotNull())
    latest = checkpoint(
        first_per_key(keyed_messages, [KEY], [F.desc(name) for name in VERSION_COLUMNS])
    )
    stored = table.find(latest).select(
        KEY, F.struct(*VERSION_COLUMNS, *recall).alias("replaced")
    )
    stored_version = F.struct(*[f"replaced.{name}" for name in VERSION_COLUMNS])
    return latest.join(stored, KEY, "left").filter(
        F.struct(*VERSION_COLUMNS) > stored_version
    )


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of messages into ``num_batches`` equal intervals of ``sent_at``."""
    sent_micros = F.unix_micros("sent_at")
    min_micros, max_micros = feed.agg(F.min(sent_micros), F.max(sent_micros)).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + interval * i))
        for i in range(num_batches + 1)
    ]
    return [
        feed.filter((F.col("sent_at") >= start) & (F.col("sent_at") < end))
        for start, end in pairwise(bounds)
    ]
