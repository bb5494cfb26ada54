"""Tests for large-data code paths and physical query plans."""

import re

import pytest

from tests.comparing import assert_matches_reference
from tillhouse.catalogue import all_queries
from tillhouse.session import (
    PARTITIONS_SETTING,
    SHARED_FOLDER_SETTING,
    unique_scratch_path,
    tune_shuffle_partitions,
    temporary_defaults,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "correction_trail",
        "v_customer_rfm",
        "v_product_performance",
        "v_return_cancel_rates",
        "price_outliers",
        "product_bundles",
        "incremental_customer_refresh",
        "dedup_transactions",
        "stage_csv_exports",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    as_at_scale, awkward_dir, name
):
    assert_matches_reference(
        all_queries()[name](as_at_scale, awkward_dir), name, awkward_dir
    )


def test_report_prunes_columns_and_parses_each_once(spark, sample_dir, capsys):
    plan = get_query_plan(all_queries()["v_monthly_kpis"](spark, sample_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 14
    assert len(re.findall(r"RLIKE\(sales_amount", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["product_lookup", "dim_customer", "top_bottom_products", "return_reasons"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, capsys, name):
    plan = get_query_plan(all_queries()[name](spark, sample_dir), capsys)
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("v_category_performance", 2, 5),
        ("resolve_customers", 1, 3),
        ("typed_values", 1, 1),
    ],
)
def test_no_redundant_scans_or_shuffles(
    as_at_scale, sample_dir, capsys, name, scans, shuffles
):
    plan = get_query_plan(all_queries()[name](as_at_scale, sample_dir), capsys)
    operators = re.findall(r"^\(\d+\) (Scan parquet|Exchange)", plan, re.MULTILINE)
    assert (operators.count("Scan parquet"), operators.count("Exchange")) == (
        scans,
        shuffles,
    )
    assert "REPARTITION" not in plan


def test_dedup_shuffles_full_rows_only_for_duplicates(spark, sample_dir, capsys):
    all_queries()["dedup_transactions"](spark, sample_dir).explain()
    operators = re.findall(
        "LeftAnti|LeftSemi|Exchange hashpartitioning", capsys.readouterr().out
    )
    assert operators == ["LeftAnti", "Exchange hashpartitioning", "LeftSemi"]


def test_scratch_path_uses_configured_shared_folder(spark):
    assert unique_scratch_path(spark).startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_temporary_defaults_preserves_user_config_and_restores_unset_keys(spark):
    user_key = PARTITIONS_SETTING
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_defaults(spark, {user_key: "1", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_shuffle_partitions_scale_with_input_size_unless_set_by_user(spark, sample_dir):
    session = spark.newSession()
    tune_shuffle_partitions(session, input_bytes=2**40)
    assert session.conf.get(PARTITIONS_SETTING) == "8"
    session.conf.unset(PARTITIONS_SETTING)
    all_queries()["typed_values"](session, sample_dir)
    assert session.conf.get(PARTITIONS_SETTING) == "2"
    tune_shuffle_partitions(session, input_bytes=2**40)
    assert session.conf.get(PARTITIONS_SETTING) == "16384"
