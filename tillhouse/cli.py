"""Build, check and query the warehouse from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import all_queries
from tillhouse.incremental import deliveries
from tillhouse.plans import cleaning, staging, star_schema
from tillhouse.plans.rebuild import STAGES, rebuild
from tillhouse.reports.publishing import publish_views, materialize_views
from tillhouse.rules import DEFAULT_CALENDAR, Calendar
from tillhouse.schemas import RAW_SCHEMA, STORE_REGIONS_SCHEMA
from tillhouse.session import session_builder, tune_shuffle_partitions, tune_task_size
from tillhouse.sources.files import path_size_bytes
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.inputs import read_reference_table
from tillhouse.streaming.live_tables import LIVE_TABLES, build_live_table_job
from tillhouse.warehouse.audit import require_checks_passed
from tillhouse.warehouse.star import StoredStar


def _create_session(input_path: str) -> SparkSession:
    spark = session_builder().getOrCreate()
    input_bytes = path_size_bytes(spark, input_path)
    tune_shuffle_partitions(spark, input_bytes)
    tune_task_size(spark, input_bytes)
    return spark


def _open_warehouse(args: Namespace, input_path: str | None = None) -> TableFolder:
    return TableFolder(_create_session(input_path or args.warehouse), args.warehouse)


def _read_store_regions(folder: TableFolder, args: Namespace) -> DataFrame:
    return read_reference_table(folder.spark, args.store_regions, STORE_REGIONS_SCHEMA)


def _rebuild(args: Namespace) -> None:
    """Run the full pipeline, from source CSV files to materialised reports."""
    folder = _open_warehouse(args, args.deliveries)
    rebuild(
        args.deliveries,
        _read_store_regions(folder, args),
        folder,
        start_at=args.start_at,
        calendar=Calendar(args.first_day, args.last_day),
        control_totals=dict(args.control_total),
    )
    materialize_views(folder, args.database)


def _stage(args: Namespace) -> None:
    """Load source CSV files as strings, and quarantine malformed records."""
    staging.stage_deliveries(args.deliveries, _open_warehouse(args, args.deliveries))


def _clean(args: Namespace) -> None:
    """Clean the staged records, or a Parquet extract, and write the quality log."""
    folder = _open_warehouse(args, args.extract)
    if args.extract:
        extract = folder.spark.read.schema(RAW_SCHEMA).parquet(args.extract)
        cleaning.clean_extract(extract, _read_store_regions(folder, args), folder)
    else:
        cleaning.clean_staged(
            staging.staged_records(folder), _read_store_regions(folder, args), folder
        )


def _star(args: Namespace) -> None:
    """Build the dimension and fact tables, and fail if any quality check fails."""
    calendar = Calendar(args.first_day, args.last_day)
    checks = star_schema.build_star(
        _open_warehouse(args), calendar, dict(args.control_total)
    )
    checks.show(truncate=False)
    require_checks_passed(checks)


def _append(args: Namespace) -> None:
    """Append new CSV files to an existing warehouse, loading each file atomically."""
    release = deliveries.append_deliveries(
        _open_warehouse(args, args.deliveries), args.deliveries
    )
    deliveries.get_load_log(release).read().groupBy("outcome").count().show()


def _publish(args: Namespace) -> None:
    """Materialise the nine reports from a validated star schema."""
    folder = _open_warehouse(args)
    publish_views(StoredStar(folder))
    materialize_views(folder, args.database)


def _validate(args: Namespace) -> None:
    """Validate the cleaned table without modifying it."""
    cleaning.validate_stored(_open_warehouse(args)).show(vertical=True)


def _query(args: Namespace) -> None:
    """Run one query on a folder of raw tables, or a report or analysis on a warehouse."""
    query = all_queries()[args.name]
    writes_tables = "out_dir" in inspect.signature(query).parameters
    options = {"out_dir": args.tables} if writes_tables else {}
    result = query(_create_session(args.data), args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _follow(args: Namespace) -> None:
    """Run a streaming job that updates a table from new files in the till feed."""
    job = build_live_table_job(args.table, args.data, _open_warehouse(args, args.data))
    if args.every:
        job.start(args.state_partitions, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.state_partitions)


def _list(args: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:31}{inspect.getdoc(query)}")


def _parse_control_total(text: str) -> tuple[str, Decimal]:
    measure, value = text.split("=")
    return measure, Decimal(value)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--deliveries": {"required": True, "help": "the folder of the delivered CSV files"},
    "--store-regions": {
        "required": True,
        "help": "CSV or Parquet with store_id, region_clean",
    },
    "--extract": {"help": "a Parquet extract to clean in place of the staged records"},
    "--start-at": {
        "choices": STAGES,
        "default": STAGES[0],
        "help": "skip the earlier stages",
    },
    "--first-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.first_day},
    "--last-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.last_day},
    "--control-total": {
        "type": _parse_control_total,
        "action": "append",
        "default": [],
        "metavar": "MEASURE=FIGURE",
    },
    "--database": {"help": "a catalog database in which to keep a view of each report"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--tables": {"help": "where the query keeps the tables that it stores"},
    "--every": {
        "help": "an interval such as '1 minute'; without one, catch up and stop"
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed for good when a stream first starts",
    },
    "--result": {"help": "a new folder for the result, which is otherwise shown"},
}
_STAR_OPTIONS = ("--warehouse", "--first-day", "--last-day", "--control-total")

_COMMANDS = {
    "rebuild": (
        _rebuild,
        ("--deliveries", "--store-regions", *_STAR_OPTIONS, "--start-at", "--database"),
    ),
    "stage": (_stage, ("--deliveries", "--warehouse")),
    "clean": (_clean, ("--store-regions", "--warehouse", "--extract")),
    "star": (_star, _STAR_OPTIONS),
    "append": (_append, ("--deliveries", "--warehouse")),
    "publish": (_publish, ("--warehouse", "--database")),
    "validate": (_validate, ("--warehouse",)),
    "query": (_query, ("--data", "--tables", "--result")),
    "follow": (_follow, ("--data", "--warehouse", "--every", "--state-partitions")),
    "list": (_list, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    subparsers.choices["follow"].add_argument("table", choices=LIVE_TABLES)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(args)
