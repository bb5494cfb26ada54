"""Maintain line counts per group incrementally from each batch's signed deltas."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse.release import Release

# In line deltas, 1 adds a new version and -1 retracts the version it replaces.
COUNT_COLUMN = "line_count"


@dataclass(frozen=True)
class IncrementalAggregate:
    """A running ``line_count`` per ``group``. The first grouping column is the entity key.

    If ``best`` is set to ``F.min`` or ``F.max``, each group also tracks the minimum or maximum
    ``leader``, a value that is unique per line. A min or max cannot be updated by subtraction, so
    the per-line values are stored too. They are read only when a group's current ``leader`` is
    retracted.
    """

    name: str
    group: Sequence[str]
    best: Callable[[Column | str], Column] | None = None

    def start(self, release: Release, lines: DataFrame) -> None:
        """Initialise the aggregate from all lines of a build."""
        if self.best:
            lines = checkpoint(lines.select(*self.group, "leader", COUNT_COLUMN))
            self._members(release, lines).load(lines, version=0)
        self._groups(release, lines).load(self._summed(lines), version=0)

    def post(self, release: Release, deltas: DataFrame) -> DataFrame:
        """Apply a batch's deltas and return all groups of the affected entity keys.

        Groups whose last line was just retracted are included, with a count of zero.
        """
        key_columns = [*self.group, "leader"] if self.best else self.group
        deltas = deltas.groupBy(*key_columns).agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
        )
        deltas = checkpoint(deltas.filter(F.col(COUNT_COLUMN) != 0))
        table = self._groups(release, deltas)
        stored = table.at(release.batch - 1).find(deltas.select(self.group[0]))
        combined = union_all([stored, deltas.withColumn("is_changed", F.lit(True))])
        is_changed = F.max("is_changed").alias("is_changed")
        if self.best:
            groups = self._with_leaders(release, deltas, combined, is_changed)
        else:
            groups = checkpoint(self._summed(combined, is_changed))
        table.apply(
            groups.filter("is_changed"), F.col(COUNT_COLUMN) == 0, release.batch
        )
        return groups.drop("is_changed")

    def _groups(self, release: Release, df: DataFrame) -> KeyedTable:
        return release.keyed(self.name, self.group, _schema_ddl(self._summed(df)))

    def _members(self, release: Release, df: DataFrame) -> KeyedTable:
        key_columns = [*self.group, "leader"]
        return release.keyed(
            f"{self.name}_lines", key_columns, _schema_ddl(df.select(*key_columns))
        )

    def _summed(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        leader_aggs = (
            [self._leader(F.col(COUNT_COLUMN) > 0).alias("leader")] if self.best else []
        )
        return df.groupBy(*self.group).agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN), *leader_aggs, *extra_aggs
        )

    def _leader(self, condition: Column) -> Column:
        return self.best(F.when(condition, F.col("leader")))

    def _with_leaders(
        self,
        release: Release,
        deltas: DataFrame,
        combined: DataFrame,
        is_changed: Column,
    ) -> DataFrame:
        members = self._members(release, deltas)
        is_retracted = self._leader(F.col(COUNT_COLUMN) > 0).eqNullSafe(
            self._leader(F.col(COUNT_COLUMN) < 0)
        )
        needs_recompute = (is_retracted & (F.sum(COUNT_COLUMN) > 0)).alias(
            "is_leaderless"
        )
        groups, _ = run_in_parallel(
            deltas.sparkSession,
            lambda: checkpoint(self._summed(combined, is_changed, needs_recompute)),
            lambda: members.apply(deltas, F.col(COUNT_COLUMN) < 0, release.batch),
        )
        valid_groups = groups.filter("NOT is_leaderless").drop("is_leaderless")
        stale_groups = groups.filter("is_leaderless").select(*self.group)
        if stale_groups.isEmpty():
            return valid_groups
        lines = members.find(stale_groups).withColumns(
            {COUNT_COLUMN: F.lit(1), "is_changed": F.lit(True)}
        )
        return valid_groups.unionByName(checkpoint(self._summed(lines, is_changed)))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
