"""End-to-end pipeline from delivered CSV files to published reports."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.plans.cleaning import clean_staged, validate_stored
from tillhouse.plans.staging import stage_deliveries, staged_records
from tillhouse.plans.star_schema import build_star
from tillhouse.reports.publishing import publish_views
from tillhouse.rules import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, CleaningRules
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import LandingZone
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.audit import require_checks_passed
from tillhouse.warehouse.release import withdraw_release
from tillhouse.warehouse.star import StoredStar

STAGES = ("stage", "clean", "star", "publish")


def rebuild(
    landing: LandingZone | str,
    store_regions: DataFrame,
    folder: TableFolder,
    start_at: str = "stage",
    rules: CleaningRules = DEFAULT_RULES,
    calendar: Calendar = DEFAULT_CALENDAR,
    control_totals: Mapping[str, int | Decimal] | None = None,
) -> StoredStar:
    """Stage, clean, build the star schema and, if it passes its checks, publish the views.

    Stages are idempotent: each depends only on stored upstream tables and overwrites all its
    outputs, so an interrupted run can be recovered by rerunning it. ``start_at`` skips stages
    known to be complete; any table they left partially written is rejected on read.
    """
    stages_to_run = STAGES[STAGES.index(start_at) :]
    if "stage" in stages_to_run:
        withdraw_release(folder)
        stage_deliveries(landing, folder)
    if "clean" in stages_to_run:
        clean_staged(staged_records(folder), store_regions, folder, rules)
    if "star" in stages_to_run:
        checks, _ = run_in_parallel(
            folder.spark,
            lambda: build_star(folder, calendar, control_totals),
            lambda: folder.write("validation_checks", validate_stored(folder, rules)),
        )
        require_checks_passed(checks)
    star = StoredStar(folder, rules)
    publish_views(star)
    return star
