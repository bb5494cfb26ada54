"""Append delivered files to the fact table, atomically per file.

Files take precedence in delivery order. A file's new lines are its distinct records, excluding
exact duplicates of lines already loaded. The file is rejected if a new line violates a fact table
constraint, or shares its id with a different line in the same file or in the loaded data.

All files in a run are validated and released together. Order matters only for the few files that
contain different lines with the same id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import KEY, Lines
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.incremental.messages import with_null_version
from tillhouse.incremental.refresh import prepared, upsert_versions
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import union_all
from tillhouse.plans import staging
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import RAW_COLUMNS, text_schema
from tillhouse.session import checkpoint, run_in_parallel, scratch_table
from tillhouse.sources.csv_files import MALFORMED, LandingZone
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse import facts
from tillhouse.warehouse.release import Release

LOADED = "loaded"
BROKEN = "broken_constraint"
DUPLICATE = "duplicate_key"


def get_load_log(release: Release) -> KeyedTable:
    """Return the table of load outcomes per file. Logged files are not reprocessed."""
    schema = "file_name string, outcome string, new_lines bigint"
    return release.keyed("deliveries", ["file_name"], schema)


def refused_lines(release: Release) -> KeyedTable:
    """Return the table of lines that caused a file to be rejected, with their ``reasons``."""
    schema = text_schema("file_name", "digest", "reasons", *RAW_COLUMNS)
    return release.keyed("refused_lines", ["file_name", "digest"], schema)


def malformed_records(release: Release) -> KeyedTable:
    """Return the table of records with the wrong field count. These do not fail their file."""
    schema = text_schema("file_name", "digest", MALFORMED) + ", count bigint"
    return release.keyed("malformed_records", ["file_name", "digest"], schema)


def _get_lineage_table(release: Release) -> KeyedTable:
    return release.keyed("line_origins", [KEY], text_schema(KEY, "file_name"))


def append_deliveries(
    folder: TableFolder,
    landing: LandingZone | str,
    rules: CleaningRules = DEFAULT_RULES,
) -> Release:
    """Validate unprocessed files, append the accepted ones, and publish a new release."""
    current_release = prepared(folder, rules)
    scratch = TableFolder(folder.spark)
    next_release = current_release.following()
    staged = staging.stage_deliveries(landing, scratch)
    files = staging.delivered_files(scratch).filter("was_read")
    files = files.join(
        get_load_log(current_release).find(files), "file_name", "left_anti"
    )
    delivery_order = F.struct("delivered_at", "file_name").alias("turn")
    files = checkpoint(files.select("file_name", delivery_order).distinct())

    lines = checkpoint(
        _with_digest(join_lookup(staged, files, ["file_name"], "inner").distinct())
    )
    candidates = checkpoint(_get_candidate_lines(lines, current_release))
    accepted_files = _select_accepted_files(candidates)
    classified = checkpoint(
        _classify_candidates(
            candidates,
            join_lookup(candidates, accepted_files, ["file_name"], "left_semi"),
        )
    )

    def filter_lines(condition: str) -> DataFrame:
        matching = classified.filter(condition).select("file_name", "digest", "reasons")
        return join_lookup(lines, matching, ["file_name", "digest"], "inner")

    new_lines = checkpoint(with_null_version(filter_lines("is_added")))
    malformed = join_lookup(
        staging.quarantined_records(scratch), files, ["file_name"], "left_semi"
    )
    malformed = malformed.groupBy(
        "file_name", F.sha2(MALFORMED, 256).alias("digest"), MALFORMED
    )
    run_in_parallel(
        folder.spark,
        lambda: upsert_versions(next_release, new_lines, replaced=new_lines.limit(0)),
        lambda: _get_lineage_table(next_release).apply(
            new_lines, version=next_release.batch
        ),
        lambda: get_load_log(next_release).apply(
            _summarise_file_outcomes(files, classified), version=next_release.batch
        ),
        lambda: refused_lines(next_release).apply(
            filter_lines("reasons IS NOT NULL"), version=next_release.batch
        ),
        lambda: malformed_records(next_release).apply(
            malformed.count(), version=next_release.batch
        ),
    )
    next_release.issue()
    return next_release


def delivery_outcomes(release: Release) -> DataFrame:
    """Return the load log with each file's stored ``facts`` count and ``net_revenue``."""
    revenue = F.when(F.col("is_net_revenue"), F.col("sales_amount"))
    loaded = release.read("fact_sales").join(_get_lineage_table(release).read(), KEY)
    rows = union_all([get_load_log(release).read(), loaded])
    return rows.groupBy("file_name").agg(
        F.max("outcome").alias("outcome"),
        F.max("new_lines").alias("new_lines"),
        F.count(KEY).alias("facts"),
        sum_or_zero(revenue).alias("net_revenue"),
    )


def _with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumn("digest", F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))


def _get_candidate_lines(lines: DataFrame, release: Release) -> DataFrame:
    """Return each file's unloaded lines, with rejection ``reasons`` independent of other files."""
    violations = F.when(F.isnull(KEY), "null_transaction_id").when(
        ~facts.is_valid_line(release.calendar), facts.reasons(release.calendar)
    )
    cleaned = Lines(lines, release.rules, has_copies=False)
    candidates = cleaned.select(
        "file_name", "turn", "digest", violations.alias("broken")
    )

    stored = _with_digest(release.lines.find(lines)).select(
        KEY, F.col("digest").alias("stored")
    )
    candidates = join_lookup(candidates, checkpoint(stored), [KEY]).filter(
        "stored IS DISTINCT FROM digest"
    )
    duplicate_keys = lines.groupBy("file_name", KEY).count().filter("count > 1")
    candidates = join_lookup(candidates, checkpoint(duplicate_keys), ["file_name", KEY])
    duplicate_reason = F.when(
        F.col("stored").isNotNull() | F.col("count").isNotNull(), DUPLICATE
    )
    reasons = F.coalesce("broken", duplicate_reason).alias("reasons")
    return candidates.select(KEY, "file_name", "turn", "digest", reasons)


def _select_accepted_files(candidates: DataFrame) -> DataFrame:
    """Return the valid files that have no key conflict with an earlier accepted file.

    A file is accepted once no earlier pending file conflicts with any of its ids, and the files
    that conflict with it are then rejected. Each iteration resolves at least the earliest pending
    file of every conflict, and nearly always all of them.
    """
    rejected_files = [
        checkpoint(
            candidates.filter("reasons IS NOT NULL").select("file_name").distinct()
        )
    ]
    pending_lines = join_lookup(
        candidates, rejected_files[0], ["file_name"], "left_anti"
    )
    while True:
        versions_by_key = (
            pending_lines.groupBy(KEY, "digest")
            .agg(F.min("turn").alias("turn"))
            .groupBy(KEY)
        )
        first_versions = versions_by_key.agg(
            F.min_by("digest", "turn").alias("first"), F.count("*").alias("versions")
        )
        first_versions = checkpoint(
            first_versions.filter("versions > 1").select(KEY, "first")
        )
        if first_versions.isEmpty():
            return checkpoint(
                candidates.select("file_name")
                .distinct()
                .subtract(union_all(rejected_files))
            )
        conflicts = scratch_table(
            join_lookup(pending_lines, first_versions, [KEY], "inner")
        )
        later_versions = conflicts.filter("digest <> first")
        earliest_conflicts = checkpoint(
            later_versions.groupBy(KEY).agg(F.min("turn").alias("challenged"))
        )
        blocked = join_lookup(conflicts, earliest_conflicts, [KEY]).filter(
            "turn >= challenged"
        )
        blocked = checkpoint(blocked.select("file_name").distinct())
        accepted_keys = (
            join_lookup(conflicts, blocked, ["file_name"], "left_anti")
            .select(KEY)
            .distinct()
        )
        rejected_lines = join_lookup(
            later_versions, checkpoint(accepted_keys), [KEY], "left_semi"
        )
        rejected_files.append(checkpoint(rejected_lines.select("file_name").distinct()))
        pending_files = checkpoint(blocked.subtract(rejected_files[-1]))
        pending_lines = join_lookup(
            conflicts.drop("first"), pending_files, ["file_name"], "left_semi"
        )


def _classify_candidates(candidates: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Derive ``is_new`` (as of delivery), ``is_added`` and the final ``reasons`` per candidate."""
    first_accepted = accepted_lines.groupBy(KEY).agg(
        F.min(F.struct("turn", "digest")).alias("owner")
    )
    is_key_loaded = F.coalesce(F.col("owner.turn") < F.col("turn"), F.lit(False))
    has_same_digest = F.col("owner.digest").eqNullSafe(F.col("digest"))
    return join_lookup(candidates, checkpoint(first_accepted), [KEY]).select(
        "file_name",
        "digest",
        (~(is_key_loaded & has_same_digest)).alias("is_new"),
        F.col("owner.turn").eqNullSafe(F.col("turn")).alias("is_added"),
        F.coalesce(
            "reasons", F.when(is_key_loaded & ~has_same_digest, DUPLICATE)
        ).alias("reasons"),
    )


def _summarise_file_outcomes(files: DataFrame, classified: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.count_if(F.col("reasons") != DUPLICATE) > 0, BROKEN)
        .when(F.count("reasons") > 0, DUPLICATE)
        .otherwise(LOADED)
    )
    by_file = union_all([files.select("file_name"), classified]).groupBy("file_name")
    return by_file.agg(
        outcome.alias("outcome"), F.count_if("is_new").alias("new_lines")
    )
