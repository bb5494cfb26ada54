"""Maintain the fact and reject tables incrementally, with the same result as a full rebuild.

Every new version of a line is written to both tables, as an upsert in one and a delete in the
other. Missing delivery days are imputed from a histogram that each batch updates. Lines with
missing days are indexed by shipping method, so a changed median restates only those lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning import lookups
from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.functions import dates
from tillhouse.incremental.tally import COUNT_COLUMN
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import union_all
from tillhouse.schemas import RAW_COLUMNS, text_schema
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse import facts
from tillhouse.warehouse.release import Release

_HISTOGRAM_SCHEMA = f"shipping_method string, days decimal(6,2), {COUNT_COLUMN} bigint"
_MISSING_DAYS_KEY = ("shipping_method", KEY)
_LINE_COLUMNS = (
    *[name for name in facts.SOURCE_COLUMNS[1:] if name != "delivery_days"],
    "reported_delivery_days",
)


@dataclass(frozen=True)
class FactBatch:
    """The cleaned lines of a batch, and the fact and reject rows written for them."""

    clean: DataFrame
    facts: DataFrame
    rejects: DataFrame


def start(release: Release, lines: Lines) -> None:
    """Initialise a build's delivery days histogram and its index of lines with missing days."""
    _write_histogram(release, lookups.reported_deliveries(lines, COUNT_COLUMN))
    _get_missing_days_table(release).load(
        checkpoint(_select_missing_days(lines)), version=0
    )


def post(release: Release, deltas: Lines) -> FactBatch:
    """Clean the incoming line versions and upsert each into the fact or reject table."""
    missing_days = (
        _select_missing_days(deltas)
        .groupBy(*_MISSING_DAYS_KEY)
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    )
    medians, _ = run_in_parallel(
        release.folder.spark,
        lambda: _update_medians(release, deltas),
        lambda: _get_missing_days_table(release).apply(
            missing_days, F.col(COUNT_COLUMN) < 0, release.batch
        ),
    )
    upserts = deltas.raw.filter(F.col(COUNT_COLUMN) > 0).select(*RAW_COLUMNS)
    changed_methods = medians.filter("has_moved").select("shipping_method")
    if not changed_methods.isEmpty():
        imputed_lines = release.lines.find(
            checkpoint(_get_missing_days_table(release).find(changed_methods))
        )
        upserts = upserts.union(imputed_lines.select(*RAW_COLUMNS)).distinct()
    lines = Lines(upserts, release.rules, has_copies=False).select(*_LINE_COLUMNS)
    lines = join_lookup(lines, medians.drop("has_moved"), ["shipping_method"])
    delivery_days = lookups.imputed_delivery_days(release.rules)
    cleaned = checkpoint(lines.withColumn("delivery_days", delivery_days))

    is_valid = facts.is_valid_line(release.calendar)
    date_key = dates.date_key("order_date").alias("date_key")
    rows = cleaned.select("*", date_key, dates.year(), facts.reasons(release.calendar))
    stored = run_in_parallel(
        release.folder.spark,
        lambda: release.table("fact_sales").apply(rows, ~is_valid, release.batch),
        lambda: release.table("rejected_lines").apply(rows, is_valid, release.batch),
    )
    return FactBatch(cleaned, *stored)


def _get_missing_days_table(release: Release) -> KeyedTable:
    return release.keyed(
        "lines_without_days", _MISSING_DAYS_KEY, text_schema(*_MISSING_DAYS_KEY)
    )


def _select_missing_days(lines: Lines) -> DataFrame:
    is_missing_days = F.expr(
        "shipping_method IS NOT NULL AND reported_delivery_days IS NULL"
    )
    return lines.select("shipping_method", COUNT_COLUMN, where=is_missing_days)


def _histogram_name(batch: int) -> str:
    return f"delivery_days/batch-{batch:08d}"


def _write_histogram(release: Release, partial_counts: DataFrame) -> DataFrame:
    """Write the full histogram for a batch. Its size does not grow with the number of lines."""
    counts = partial_counts.groupBy("shipping_method", "days").agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
    )
    return release.updates.write(
        _histogram_name(release.batch), counts.filter(F.col(COUNT_COLUMN) > 0)
    )


def _update_medians(release: Release, deltas: Lines) -> DataFrame:
    """Update the histogram and return ``median_days`` and ``has_moved`` per shipping method."""
    previous_histogram = release.updates.read(
        _histogram_name(release.batch - 1), _HISTOGRAM_SCHEMA
    )
    partial_counts = union_all(
        [previous_histogram, lookups.reported_deliveries(deltas, COUNT_COLUMN)]
    )
    before, after = map(
        lookups.delivery_medians,
        (previous_histogram, _write_histogram(release, partial_counts)),
    )
    combined = union_all([before.withColumnRenamed("median_days", "before"), after])
    median = F.max("median_days")
    has_changed = ~median.eqNullSafe(F.max("before"))
    by_method = combined.groupBy("shipping_method")
    return checkpoint(
        by_method.agg(median.alias("median_days"), has_changed.alias("has_moved"))
    )
