"""Deduplicate extract lines to one row per transaction."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.screening import apply_line_rules
from tillhouse.operators.joins import broadcast_join, is_broadcastable
from tillhouse.operators.rows import select_computed
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.session import checkpoint
from tillhouse.sources import inputs

KEY = "transaction_id"


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Return one row per transaction, with its occurrence count in ``copies``.

    Rows that share an id must be identical. Duplicates are detected on the key alone. If the
    duplicate keys are few enough to broadcast, only their rows are shuffled with all columns.
    """
    raw = raw.select(*RAW_COLUMNS)

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))

    duplicate_keys = checkpoint(
        raw.groupBy(KEY).count().filter("count > 1").select(KEY)
    )
    if not is_broadcastable(duplicate_keys):
        return deduplicate(raw)
    unique_rows = broadcast_join(raw, duplicate_keys, [KEY], "left_anti").selectExpr(
        "*", "1L AS copies"
    )
    return unique_rows.union(
        deduplicate(broadcast_join(raw, duplicate_keys, [KEY], "left_semi"))
    )


def deduplicate_by_min_value(raw: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_lines`, but allow rows that share an id to differ.

    Keeps the minimum row, comparing column by column with nulls first. The result is
    deterministic regardless of file layout or input order.
    """
    min_rows = raw.groupBy(KEY).agg(
        F.min(F.struct(*RAW_COLUMNS[1:])).alias("least"), F.count("*").alias("copies")
    )
    return min_rows.select(KEY, "least.*", "copies")


class Lines:
    """A cleaned view of an extract's lines, deduplicated by transaction.

    Only the columns that a job selects are read, computed and shuffled for deduplication.
    ``has_copies=False`` skips that shuffle for a table that is already deduplicated.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        has_copies: bool = True,
    ):
        self.raw = raw
        self.rules = rules
        self.has_copies = has_copies

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "Lines":
        """Create an instance from the extract in ``data_dir``, using the default rules."""
        return cls(inputs.read_extract(spark, data_dir))

    @cached_property
    def _screened(self) -> DataFrame:
        return apply_line_rules(self.raw, self.rules)

    def select(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None
    ) -> DataFrame:
        """Select ``transaction_id`` and ``columns`` from deduplicated lines matching both filters.

        ``among`` is pushed down to the scan, so excluded lines are never cleaned. Use it for ids,
        dates and status. ``where`` is applied after cleaning. Use it for reconciled values.
        """
        df = self.select_with_copies(*columns, among=among, where=where)
        return df.distinct() if self.has_copies else df

    def select_with_copies(
        self,
        *columns: Column | str,
        among: Column | None = None,
        where: Column | None = None
    ) -> DataFrame:
        """Like :meth:`select`, but skip the deduplication shuffle for duplicate-tolerant jobs."""
        df = self._screened if among is None else self._screened.filter(among)
        return select_computed(df, [KEY], columns, where)
