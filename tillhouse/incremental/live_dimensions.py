"""Maintain the dimensions incrementally, recomputing only the ids that a batch affects.

Each dimension is derived from an aggregate with one row per id and variant, regardless of line
count. A message for a hot key, such as the walk-in account or a best seller, therefore reads a
few rows rather than its full history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning import lookups
from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.cleaning.sales import REGIONS
from tillhouse.incremental.tally import COUNT_COLUMN, IncrementalAggregate
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.release import Release


@dataclass(frozen=True)
class IncrementalDimension:
    """A dimension derived from an incremental aggregate.

    ``evidence`` returns the line columns to aggregate, and ``settle`` builds dimension rows from
    the aggregated groups.
    """

    name: str
    tally: IncrementalAggregate
    evidence: Callable[[], list[Column | str]]
    settle: Callable[[DataFrame, Release], DataFrame]

    @property
    def key(self) -> str:
        return self.tally.group[0]

    def start(self, release: Release, lines: Lines) -> None:
        """Sort the built dimension by its key and initialise its aggregate state."""
        run_in_parallel(
            release.folder.spark,
            lambda: release.table(self.name).load(
                release.as_built(self.name), version=0
            ),
            lambda: self.tally.start(release, self._entries(lines)),
        )

    def post(self, release: Release, deltas: Lines) -> None:
        """Log and apply the dimension inserts, updates and deletes caused by the line deltas."""
        groups = self.tally.post(release, self._entries(deltas))
        table = release.table(self.name)
        before = table.at(release.batch - 1).find(groups.select(self.key))
        after = self.settle(groups.filter(F.col(COUNT_COLUMN) > 0), release)
        changes = diff_snapshots(before, after, self.key)
        change_log = release.updates.write(self._report(release.batch), changes)
        table.apply(change_log, F.col("change_type") == "delete", release.batch)

    def unreported_changes(self, release: Release) -> DataFrame:
        """Return the net changes since the last call, whichever job applied the batches."""
        bookmark = f"{self.name}_changes/reported"
        table = release.table(self.name)
        last_batch = next(release.updates.notes_descending(bookmark), {"batch": 0})[
            "batch"
        ]
        log_paths = [
            release.updates.path(self._report(n + 1))
            for n in range(last_batch, release.batch)
        ]
        ids = release.folder.spark.read.schema(f"{self.key} string").parquet(*log_paths)
        changes = checkpoint(
            diff_snapshots(table.at(last_batch).find(ids), table.find(ids), self.key)
        )
        release.updates.write_note(
            f"{bookmark}/{release.batch:010d}", {"batch": release.batch}
        )
        return changes

    def _report(self, batch: int) -> str:
        return f"{self.name}_changes/batch-{batch:08d}"

    def _entries(self, lines: Lines) -> DataFrame:
        return lines.select(
            *self.evidence(), COUNT_COLUMN, among=F.col(self.key).isNotNull()
        )


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a dimension."""
    attributes = [name for name in before.columns if name != key]
    old, new = (
        snapshot.select(key, F.struct(*attributes).alias(side))
        for side, snapshot in (("old", before), ("new", after))
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        old.join(new, key, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("shown", F.coalesce("new", "old"))
        .select(key, change_type.alias("change_type"), "shown.*")
    )


def _customer_state_columns() -> list[Column | str]:
    """Return the customer state columns. ``leader`` orders lines by date and time, nulls last."""
    sort_key = F.struct(
        F.isnull("order_date").alias("is_undated"),
        "order_date",
        F.isnull("order_time").alias("is_untimed"),
        "order_time",
        KEY,
        "customer_segment",
    )
    return ["customer_id", *lookups.identity_columns(), sort_key.alias("leader")]


def _build_customer_rows(groups: DataFrame, release: Release) -> DataFrame:
    latest_lines = groups.select("*", "leader.*")
    return dimensions.dim_customer(
        latest_lines, lookups.resolve_customer_candidates(latest_lines, release.rules)
    )


def _product_state_columns() -> list[Column | str]:
    attributes = [F.col(f"raw_{name}").alias(name) for name in PRODUCT_ATTRIBUTES]
    return ["product_id", *attributes, F.col(KEY).alias("leader")]


def _build_product_rows(groups: DataFrame, release: Release) -> DataFrame:
    first_lines = groups.withColumnRenamed("leader", KEY)
    return dimensions.dim_product(first_lines, lookups.product_lookup(first_lines))


def _build_store_rows(groups: DataFrame, release: Release) -> DataFrame:
    variant_counts = groups.withColumnRenamed(COUNT_COLUMN, "count")
    return dimensions.dim_store_of_spellings(
        variant_counts, release.as_built(REGIONS.name)
    )


CUSTOMERS = IncrementalDimension(
    "dim_customer",
    IncrementalAggregate(
        "customer_claims", ("customer_id", "age_text", "age", "name", "gender"), F.max
    ),
    _customer_state_columns,
    _build_customer_rows,
)
PRODUCTS = IncrementalDimension(
    "dim_product",
    IncrementalAggregate("product_namings", ("product_id", *PRODUCT_ATTRIBUTES), F.min),
    _product_state_columns,
    _build_product_rows,
)
STORES = IncrementalDimension(
    "dim_store",
    IncrementalAggregate("store_spellings", dimensions.RAW_STORE_COLUMNS),
    lambda: list(dimensions.RAW_STORE_COLUMNS),
    _build_store_rows,
)
DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
