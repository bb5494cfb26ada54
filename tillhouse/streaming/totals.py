"""Running totals with retractions for cancelled, corrected or reassigned lines.

Streaming aggregates do not support retractions. These jobs keep a ledger of each line's latest
contribution, turn every newer version into two deltas (retract the old, add the new), and apply
them to the affected totals. Each batch reads the tables as of the previous batch and writes with
its batch ID as the version, so replaying it after a restart is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.functions.arithmetic import MONEY, sum_or_zero
from tillhouse.incremental.messages import VERSION_COLUMNS, filter_newer_messages
from tillhouse.operators.rows import union_all
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import clean_schema
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.job import StreamJob


@dataclass(frozen=True)
class DailyTotals:
    """Daily transaction count, revenue and profit by ``owner`` (a store or customer ID column)."""

    folder: TableFolder
    name: str
    owner: str
    rules: CleaningRules

    @property
    def table(self) -> KeyedTable:
        schema = (
            f"{self.owner} string, order_date date, transactions bigint,"
            f" net_revenue {MONEY}, net_profit {MONEY}"
        )
        return KeyedTable(self.folder, self.name, [self.owner, "order_date"], schema)

    def post(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a micro-batch to the ledger and totals, and return its net deltas."""
        columns = (self.owner, "order_date", "is_net_revenue", "sales_amount", "profit")
        ledger = KeyedTable(
            self.folder,
            f"{self.name}_ledger",
            [KEY],
            clean_schema(KEY, *VERSION_COLUMNS, *columns),
        )
        versions = Lines(batch_df, self.rules).select_with_copies(
            *VERSION_COLUMNS, *columns
        )
        changes = checkpoint(
            filter_newer_messages(versions, ledger.at(batch_id - 1), recall=columns)
        )
        additions = self._entries(changes, 1)
        retractions = self._entries(changes.select("replaced.*"), -1)
        deltas, _ = run_in_parallel(
            batch_df.sparkSession,
            lambda: checkpoint(self._summed(additions, retractions)),
            lambda: ledger.apply(changes, version=batch_id),
        )
        totals = self._summed(deltas, self.table.at(batch_id - 1).find(deltas))
        self.table.apply(totals, deleted=F.col("transactions") == 0, version=batch_id)
        return deltas

    def _entries(self, lines: DataFrame, sign: int) -> DataFrame:
        revenue_lines = lines.filter("is_net_revenue").dropna(
            subset=[self.owner, "order_date"]
        )
        return revenue_lines.select(
            self.owner,
            "order_date",
            F.lit(sign).alias("transactions"),
            (sign * F.col("sales_amount")).alias("net_revenue"),
            (sign * F.col("profit")).alias("net_profit"),
        )

    def _summed(self, *dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy(self.owner, "order_date")
            .agg(
                F.sum("transactions").alias("transactions"),
                sum_or_zero("net_revenue").alias("net_revenue"),
                sum_or_zero("net_profit").alias("net_profit"),
            )
        )


def daily_store_revenue(
    feed: DataFrame, folder: TableFolder, rules: CleaningRules = DEFAULT_RULES
) -> StreamJob:
    """Maintain net transaction count, revenue and profit per store and order date."""
    daily = DailyTotals(folder, "store_days", "store_id", rules)
    return StreamJob(
        daily.name, folder, feed.writeStream.foreachBatch(daily.post), daily.table.read
    )


def customer_totals(
    feed: DataFrame, folder: TableFolder, rules: CleaningRules = DEFAULT_RULES
) -> StreamJob:
    """Maintain each customer's last order date, number of purchase days and net spend.

    Only net revenue lines count. A maximum date cannot be retracted by subtraction, so totals are
    stored per customer and day, and each batch re-aggregates them for the affected customers.
    """
    daily = DailyTotals(folder, "customer_days", "customer_id", rules)
    schema = (
        f"customer_id string, last_order_date date, frequency bigint, monetary {MONEY}"
    )
    customers = KeyedTable(folder, "customer_totals", ["customer_id"], schema)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids = daily.post(batch_df, batch_id).select("customer_id")
        customer_days = daily.table.at(batch_id).find(affected_ids)
        totals = (
            union_all([affected_ids, customer_days])
            .groupBy("customer_id")
            .agg(
                F.max("order_date").alias("last_order_date"),
                F.count("order_date").alias("frequency"),
                sum_or_zero("net_revenue").alias("monetary"),
            )
        )
        customers.apply(totals, deleted=F.col("frequency") == 0, version=batch_id)

    return StreamJob(
        customers.name, folder, feed.writeStream.foreachBatch(upsert), customers.read
    )
