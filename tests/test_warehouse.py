"""Tests for the stored warehouse: tables, data quality checks, views and failure recovery."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.building import make_messy_lines, to_csv_text, create_data_dir, make_line
from tests.comparing import assert_matches_reference, run_reference_sql
from tests.stopping import stopped_while_writing
from tillhouse import cli
from tillhouse.catalogue import all_queries
from tillhouse.plans.cleaning import stored_sales
from tillhouse.plans.star_schema import build_star
from tillhouse.reports.publishing import VIEWS
from tillhouse.sources.folder import IncompleteTableError, TableFolder
from tillhouse.warehouse import audit
from tillhouse.warehouse.release import NotReleasedError
from tillhouse.warehouse.star import StoredStar, open_star

LINES = make_messy_lines(400)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the same lines as an extract and as overlapping CSV files in ``deliveries``."""
    path = tmp_path_factory.mktemp("delivered")
    (path / "deliveries").mkdir()
    (path / "deliveries" / "first.csv").write_text(
        to_csv_text([*LINES[:300], make_line(None)])
    )
    (path / "deliveries" / "second.csv").write_text(to_csv_text(LINES[200:]))
    return create_data_dir(path, LINES)


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> TableFolder:
    """A warehouse that was rebuilt after its first build was interrupted."""
    warehouse = TableFolder(spark, tmp_path_factory.mktemp("warehouse"))
    command = [
        "rebuild",
        "--deliveries",
        f"{data_dir}/deliveries",
        "--warehouse",
        warehouse.root,
        "--store-regions",
        f"{data_dir}/store_regions.parquet",
        "--database",
        "dashboards",
        "--control-total",
        "row_count=400",
    ]
    with stopped_while_writing("sales_clean"):
        cli.main(command)
    with pytest.raises(IncompleteTableError):
        cli.main([*command, "--start-at", "star"])
    cli.main(command)
    return warehouse


@pytest.fixture
def copied(spark, folder, tmp_path) -> TableFolder:
    return TableFolder(spark, shutil.copytree(folder.root, tmp_path / "copy"))


@pytest.mark.parametrize(
    "table", ["dim_date", "dim_store", "dim_product", "dim_customer"]
)
def test_stored_dimensions_match_reference(folder, data_dir, table):
    assert_matches_reference(folder.read(table), table, data_dir)


def test_every_record_is_loaded_or_rejected(folder, data_dir):
    assert_matches_reference(
        folder.read("fact_sales").drop("year"), "fact_sales", data_dir
    )
    columns = run_reference_sql("rejected_lines", data_dir).column_names
    assert_matches_reference(
        folder.read("rejected_lines").select(*columns), "rejected_lines", data_dir
    )
    assert folder.read("records_without_id").count() == 1


def test_rebuild_writes_data_quality_log_and_checks(folder, data_dir):
    assert_matches_reference(
        folder.read("post_clean_checks"), "post_clean_checks", data_dir
    )
    assert_matches_reference(
        folder.read("validation_checks"), "validation_checks", data_dir
    )
    log = {row.rule: row for row in folder.read("data_quality_log").collect()}
    assert all(row.description and row.logged_at for row in log.values())
    for rule in run_reference_sql("data_quality_log", data_dir).to_pylist():
        extra_duplicates = 100 if rule["rule"] == "duplicates" else 0
        assert (
            log[rule["rule"]].rows_affected == rule["rows_affected"] + extra_duplicates
        )


@pytest.mark.parametrize("view", VIEWS)
def test_views_are_queryable_from_another_session(spark, folder, data_dir, view):
    assert_matches_reference(
        spark.newSession().sql(f"SELECT * FROM dashboards.{view}"), view, data_dir
    )


@pytest.mark.parametrize(
    "name", ["customer_lifecycle", "demographic_mix", "q4_margin_comparison"]
)
def test_analyses_run_on_stored_star_schema(spark, folder, data_dir, name):
    assert_matches_reference(all_queries()[name](spark, folder.root), name, data_dir)


def test_date_range_filter_is_pushed_down(folder, data_dir, capsys):
    november = StoredStar(folder).between(date(2023, 11, 1), date(2023, 11, 30))
    date_keys = run_reference_sql("fact_sales", data_dir)["date_key"].to_pylist()
    assert (
        november.facts().count() == sum(key // 100 == 202311 for key in date_keys) > 0
    )
    assert november.screened_net_lines().count() == november.net_lines().count()
    november.facts().explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date_key,20231101)" in plan
    assert "PartitionFilters: [isnotnull(year" in plan


def test_duplicate_and_orphan_keys_are_detected(folder, copied):
    copied.write("dim_product", folder.read("dim_product").filter("product_id <> 'P1'"))
    stores = folder.read("dim_store")
    copied.write("dim_store", stores.union(stores.filter("store_id = 'S1'")))
    star = StoredStar(copied)
    with pytest.raises(
        audit.IntegrityError, match="1 duplicate store_id, 1 orphan product_id"
    ):
        audit.enforce_keys(star.fact_sales, audit.get_dimensions_by_key(star))

    clean_sales = stored_sales(folder)
    checks = audit.audit_constraints(
        clean_sales.union(clean_sales.filter("transaction_id = 'T7'")),
        StoredStar(copied),
    )
    violations = dict(checks.select("check_name", "violations").collect())
    assert violations["duplicate_transaction_id"] == 2
    assert (
        violations["orphan_product"]
        >= clean_sales.filter("product_id = 'P1'").count()
        > 0
    )


def test_missing_facts_and_wrong_control_totals_fail_reconciliation(folder, copied):
    copied.write(
        "fact_sales", folder.read("fact_sales").filter("NOT is_cancelled"), ["year"]
    )
    star = StoredStar(copied)
    checks = audit.reconcile(
        stored_sales(folder),
        star.dated_facts,
        star.rejected_lines,
        star.dim_date,
        {"net_revenue": 1},
    )
    with pytest.raises(
        audit.IntegrityError, match="cancelled_rows, control_net_revenue, row_count"
    ):
        audit.require_checks_passed(checks)


def assert_publish_rejected(folder: TableFolder) -> None:
    with pytest.raises(NotReleasedError):
        open_star(folder.spark, folder.root)
    with pytest.raises(NotReleasedError):
        cli.main(["publish", "--warehouse", folder.root])


def test_build_with_duplicate_keys_is_not_released(folder, copied):
    copied.write("sales_clean", stored_sales(folder).union(stored_sales(folder)))
    with pytest.raises(audit.IntegrityError, match="duplicate transaction_id"):
        build_star(copied)
    assert_publish_rejected(copied)


def test_build_with_control_total_mismatch_is_not_released(copied):
    checks = build_star(copied, control_totals={"row_count": 401})
    assert audit.failed_checks(checks) == ["control_row_count"]
    assert_publish_rejected(copied)


def test_interrupted_rebuild_is_not_released(spark, copied, data_dir):
    with stopped_while_writing("unique_lines"):
        all_queries()["build_star_schema"](spark, data_dir, copied.root)
    assert_publish_rejected(copied)


def test_views_are_not_published_after_a_failed_build(spark, data_dir, monkeypatch):
    monkeypatch.setattr(audit, "failed_checks", lambda checks: ["row_count"])
    session = spark.newSession()
    with pytest.raises(NotReleasedError):
        all_queries()["publish_report_views"](session, data_dir)
    assert not session.catalog.tableExists("v_monthly_kpis")


def test_duplicate_store_in_region_lookup_is_rejected_on_read(copied, tmp_path):
    (tmp_path / "regions.csv").write_text("store_id,region_clean\nS1,North\nS1,South\n")
    region_args = ["--store-regions", str(tmp_path / "regions.csv")]
    with pytest.raises(ValueError, match="2 rows with the store_id 'S1'"):
        cli.main(["clean", *region_args, "--warehouse", copied.root])


def test_date_dimension_reports_out_of_range_lines(spark, tmp_path):
    order_dates = {
        "T1": "2021-12-31",
        "T2": "2022-01-01",
        "T3": "2026-01-01",
        "T4": "soon",
        "T5": None,
    }
    lines = [make_line(txn_id, order_date=day) for txn_id, day in order_dates.items()]
    out = TableFolder(spark, tmp_path / "out")
    dim_date = all_queries()["dim_date"](
        spark, create_data_dir(tmp_path, lines * 2), out.root
    )
    assert (dim_date.count(), out.read("date_coverage").collect()) == (1461, [(2,)])
    assert min(dim_date.collect()) == (
        20220101,
        date(2022, 1, 1),
        2022,
        1,
        1,
        "January",
        "2022-01",
        date(2022, 1, 1),
        52,
        1,
        6,
        "Saturday",
        True,
    )


def test_validation_is_read_only(spark, folder, data_dir, capsys):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in Path(folder.root).rglob("*")}

    mtimes_before = get_file_mtimes()
    cli.main(["validate", "--warehouse", folder.root])
    assert "dropped_rows" in capsys.readouterr().out
    checks = all_queries()["validation_checks"](spark, folder.root)
    assert_matches_reference(checks, "validation_checks", data_dir)
    assert get_file_mtimes() == mtimes_before


def test_stages_run_individually_and_overwrite_existing_tables(spark, copied, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "only.csv").write_text(
        to_csv_text([make_line("T1", order_date="2031-05-06")])
    )
    (tmp_path / "regions.csv").write_text("store_id,region_clean\nS1,Far North\n")
    warehouse_args = ["--warehouse", copied.root]
    cli.main(["stage", "--deliveries", str(tmp_path / "landing"), *warehouse_args])
    cli.main(
        ["clean", "--store-regions", str(tmp_path / "regions.csv"), *warehouse_args]
    )
    cli.main(
        [
            "star",
            "--first-day",
            "2031-01-01",
            "--last-day",
            "2031-12-31",
            *warehouse_args,
        ]
    )
    cli.main(["publish", *warehouse_args])

    assert copied.read("fact_sales").select("date_key").collect() == [(20310506,)]
    stores = spark.sql("SELECT region, net_revenue FROM v_store_region_performance")
    assert stores.collect() == [("Far North", 90)]


def test_cli_runs_query_by_name(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "v_payment_mix",
            "--data",
            data_dir,
            "--result",
            str(tmp_path / "mix"),
        ]
    )
    assert_matches_reference(
        spark.read.parquet(str(tmp_path / "mix")), "v_payment_mix", data_dir
    )
