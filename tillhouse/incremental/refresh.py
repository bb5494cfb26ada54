"""Propagate new line versions to the released tables of a warehouse folder.

Batches follow write-audit-publish: read the current release, write under the next batch number,
validate the rows actually stored, then publish. After an interruption or a failed check, readers
still see the previous release, and the next batch replaces the unpublished one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.functions import dates
from tillhouse.incremental import live_facts
from tillhouse.incremental.live_dimensions import DIMENSIONS, IncrementalDimension
from tillhouse.incremental.messages import with_null_version, filter_newer_messages
from tillhouse.incremental.tally import COUNT_COLUMN
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import FEED_SCHEMA, RAW_COLUMNS
from tillhouse.session import checkpoint, run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse import audit
from tillhouse.warehouse.dimensions import dim_date
from tillhouse.warehouse.release import Release


def merge_messages(
    folder: TableFolder, batch: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Release:
    """Apply a batch of till messages and return the resulting release."""
    current_release = prepared(folder, rules)
    next_release = current_release.following()
    new_versions = checkpoint(
        filter_newer_messages(batch, current_release.lines, recall=RAW_COLUMNS)
    )
    replaced = new_versions.filter("replaced IS NOT NULL").select("replaced.*")
    run_in_parallel(
        folder.spark,
        lambda: upsert_versions(next_release, new_versions, replaced),
        lambda: quarantine(next_release).apply(
            batch.filter(F.isnull(KEY)).distinct(), version=next_release.batch
        ),
    )
    next_release.issue()
    return next_release


def quarantine(release: Release) -> KeyedTable:
    """Return the quarantine table of raw messages that have no transaction id."""
    return release.keyed("messages_without_id", ["message_id"], FEED_SCHEMA)


def prepared(folder: TableFolder, rules: CleaningRules = DEFAULT_RULES) -> Release:
    """Return the current release. Once per build, sort lines by id and initialise aggregates."""
    release = Release.current(folder, needed=(), rules=rules)
    if not release.updates.read_note("prepared"):
        initial_lines = with_null_version(release.as_built("unique_lines"))
        lines = Lines(
            _with_count_delta(initial_lines, 1), release.rules, has_copies=False
        )
        initialisers = [
            dimension.start for dimension in _get_active_dimensions(release)
        ]
        initialisers += [live_facts.start] if "fact_sales" in release.tables else []
        run_in_parallel(
            folder.spark,
            lambda: release.lines.load(initial_lines, version=0),
            *[partial(initialise, release, lines) for initialise in initialisers],
        )
        release.updates.write_note("prepared", {"build": release.build})
    return release


def upsert_versions(
    release: Release, new_versions: DataFrame, replaced: DataFrame
) -> None:
    """Write and validate an unpublished release in which ``new_versions`` supersede ``replaced``.

    ``new_versions`` must already be checkpointed.
    """
    deltas = _with_count_delta(new_versions, 1).union(_with_count_delta(replaced, -1))
    deltas = Lines(deltas, release.rules, has_copies=False)

    def upsert_lines_and_facts() -> live_facts.FactBatch | None:
        release.lines.apply(new_versions, version=release.batch)
        return (
            live_facts.post(release, deltas) if "fact_sales" in release.tables else None
        )

    fact_batch, *_ = run_in_parallel(
        new_versions.sparkSession,
        upsert_lines_and_facts,
        *[
            partial(dimension.post, release, deltas)
            for dimension in _get_active_dimensions(release)
        ],
    )
    if fact_batch:
        _validate_batch(release, fact_batch)


def _get_active_dimensions(release: Release) -> list[IncrementalDimension]:
    return [dimension for dimension in DIMENSIONS if dimension.name in release.tables]


def _with_count_delta(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select(*RAW_COLUMNS, F.lit(sign).alias(COUNT_COLUMN))


def _validate_batch(release: Release, fact_batch: live_facts.FactBatch) -> None:
    """Run the full build's checks on the rows this batch wrote. Other rows have already passed."""
    date_dimension = dim_date(release.folder.spark, release.calendar)

    def check_keys() -> None:
        dimensions = _get_active_dimensions(release)
        lookups = [
            partial(release.table(dimension.name).find, fact_batch.facts)
            for dimension in dimensions
        ]
        dimension_rows = run_in_parallel(date_dimension.sparkSession, *lookups)
        keys = [dimension.key for dimension in dimensions]
        audit.enforce_keys(
            fact_batch.facts,
            {"date_key": date_dimension, **dict(zip(keys, dimension_rows))},
        )

    def check_totals() -> None:
        stored = fact_batch.facts.withColumn(
            "order_date", dates.key_to_date("date_key")
        )
        audit.require_checks_passed(
            audit.reconcile(
                fact_batch.clean, stored, fact_batch.rejects, date_dimension
            )
        )

    run_in_parallel(date_dimension.sparkSession, check_keys, check_totals)
