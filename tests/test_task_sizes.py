"""Tests that input which is large for its session is partitioned into small tasks."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import create_data_dir, make_line, make_message, make_money_fields
from tests.comparing import assert_matches_reference
from tests.watching import tasks_per_stage
from tillhouse.catalogue import all_queries
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tillhouse.session import PARTITIONS_SETTING
from tillhouse.sources.inputs import read_extract

LINE_COUNT = 3000
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """A data directory of synthetic lines, distributed evenly across customers and dates."""
    lines = [
        make_line(
            f"T{number:05d}",
            customer_id=f"C{number % 1499}",
            customer_age=str(20 + number % 50),
            order_date=str(date(2024, 1, 1) + timedelta(number % 360)),
            **make_money_fields(1, f"{number + 1}.50"),
        )
        for number in range(LINE_COUNT)
    ]
    messages = [make_message(1, 0, make_line("T00007"))]
    return create_data_dir(tmp_path_factory.mktemp("sized"), lines, messages)


def undersized_session(data_dir: str, spark):
    """Create a session with two partitions and a target task size of 1/12 of the extract."""
    session = spark.newSession()
    extract_bytes = Path(data_dir, "pos_lines.parquet").stat().st_size
    session.conf.set(PARTITIONS_SETTING, 2)
    session.conf.set("spark.tillhouse.inputBytesPerTask", extract_bytes // 12)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, 10_000)
    return session


@pytest.fixture
def outgrown(spark, data_dir):
    return undersized_session(data_dir, spark)


def max_rows_per_task(folder: Path, table: str) -> int:
    """Return the most rows any task wrote to a table, using the task IDs in its file names."""
    row_counts = Counter()
    for file in folder.glob(f"{table}/**/part-*.parquet"):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(row_counts.values())


def test_user_partition_settings_are_preserved(outgrown, data_dir):
    user_settings = {
        INITIAL_PARTITIONS_KEY: "3",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    for name, value in user_settings.items():
        outgrown.conf.set(name, value)
    read_extract(outgrown, data_dir)
    assert {name: outgrown.conf.get(name) for name in user_settings} == user_settings


def test_initial_partitions_scale_with_input_but_not_below_shuffle_partitions(
    outgrown, data_dir
):
    read_extract(outgrown, f"{data_dir}*")
    assert (
        outgrown.conf.get(PARTITIONS_SETTING),
        outgrown.conf.get(INITIAL_PARTITIONS_KEY),
    ) == ("2", "12")
    outgrown.conf.set(PARTITIONS_SETTING, 30)
    read_extract(outgrown, data_dir)
    assert outgrown.conf.get(INITIAL_PARTITIONS_KEY) == "30"


def test_drilldown_processes_customers_in_small_tasks(outgrown, data_dir):
    outgrown.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    result = all_queries()["profit_drilldown"](outgrown, data_dir)
    with tasks_per_stage(outgrown) as task_counts:
        result.collect()
    assert max(task_counts) == 12
    assert_matches_reference(result, "profit_drilldown", data_dir)


def test_fact_refresh_writes_lines_and_facts_in_small_tasks(
    outgrown, data_dir, tmp_path
):
    facts = all_queries()["incremental_fact_refresh"](
        outgrown, data_dir, str(tmp_path), batches=1
    )
    assert max_rows_per_task(tmp_path, "updates/*/lines/snapshot-*") < LINE_COUNT / 4
    assert max_rows_per_task(tmp_path, "fact_sales") < LINE_COUNT / 4
    assert_matches_reference(facts, "incremental_fact_refresh", data_dir)


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    """Clean the lines, build and publish the star schema, and return the session and folder."""
    session = undersized_session(data_dir, spark)
    folder = tmp_path_factory.mktemp("published")
    all_queries()["publish_report_views"](session, data_dir, str(folder))
    return session, folder


def test_lines_are_joined_to_customers_in_small_tasks(published):
    _, folder = published
    assert max_rows_per_task(folder, "sales_clean") < LINE_COUNT / 4


def test_upsert_sorts_lines_in_small_tasks(outgrown, data_dir, tmp_path):
    lines = all_queries()["merge_feed_upsert"](
        outgrown, data_dir, str(tmp_path), batches=1
    )
    assert max_rows_per_task(tmp_path, "staged_lines/snapshot-*") < LINE_COUNT / 4
    assert_matches_reference(lines, "merge_feed_upsert", data_dir)


def test_line_versions_are_compared_in_small_tasks(outgrown, data_dir):
    outgrown.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    result = all_queries()["restated_months"](outgrown, data_dir)
    with tasks_per_stage(outgrown) as task_counts:
        result.collect()
    assert max(task_counts) >= 6
    assert_matches_reference(result, "restated_months", data_dir)


def test_star_build_writes_facts_in_small_tasks(published):
    _, folder = published
    assert max_rows_per_task(folder, "fact_sales") < LINE_COUNT / 4


def test_published_view_is_computed_in_small_tasks(published, data_dir):
    session, _ = published
    view = session.table("v_customer_rfm")
    row_counts = Counter(
        row.task for row in view.selectExpr("*", "spark_partition_id() task").collect()
    )
    assert max(row_counts.values()) < row_counts.total() / 4
    assert_matches_reference(view, "v_customer_rfm", data_dir)


def test_conflicts_are_scanned_and_counted_in_small_tasks(spark, data_dir, tmp_path):
    lines = pq.read_table(Path(data_dir, "pos_lines.parquet"))
    pq.write_table(
        lines, tmp_path / "pos_lines.parquet", row_group_size=LINE_COUNT // 12
    )
    session = undersized_session(str(tmp_path), spark)
    result = all_queries()["attribute_conflicts"](session, str(tmp_path))
    with tasks_per_stage(session) as task_counts:
        result.collect()
    assert read_extract(session, str(tmp_path)).rdd.getNumPartitions() >= 6
    assert len([count for count in task_counts if count >= 4]) >= 2
    assert_matches_reference(result, "attribute_conflicts", data_dir)
