"""Tests for incremental loads: out-of-order batches, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from tests.building import create_data_dir, make_line, make_message
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
)
from tests.stopping import stopped_while_writing
from tests.watching import tasks_per_stage
from tillhouse.incremental import queries
from tillhouse.incremental.messages import split_into_batches
from tillhouse.incremental.refresh import merge_messages
from tillhouse.incremental.staged_lines import StagedLines
from tillhouse.operators import joins
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.inputs import read_extract, read_feed
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.warehouse.release import Release


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "tables")


def released(folder: TableFolder, table: str):
    return Release.current(folder, [table]).read(table)


def test_keyed_table_upserts_deletes_and_compacts(spark, folder):
    def make_df(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value)")

    table = KeyedTable(folder, "stock", ["key"], "key string, value int", merge_every=2)
    assert table.read().collect() == []
    table.load(make_df("('a', 1), ('b', 1), (NULL, 1)"))
    table.apply(make_df("('a', 2), ('b', 0), ('c', 2)"), deleted=F.col("value") == 0)
    table.apply(make_df("('c', 3)"))
    with stopped_while_writing("stock/changes-.*"):
        table.apply(make_df("('a', 99)"))
    table.apply(make_df("('b', 4), (NULL, 4)"))

    assert dict(table.read().collect()) == {"a": 2, "b": 4, "c": 3, None: 4}
    assert dict(table.at(1).read().collect()) == {"a": 2, "c": 2, None: 1}
    assert table.read().count() == 4
    assert table.find(make_df("('b', 0), ('z', 0)")).collect() == [("b", 4)]
    assert not any("snapshot-00000000" in file for file in table.read().inputFiles())


def test_small_batch_prunes_files_and_does_not_rewrite_snapshot(as_at_scale, tmp_path):
    as_at_scale.conf.set("spark.sql.shuffle.partitions", 40)
    folder = TableFolder(as_at_scale, tmp_path)
    ids_df = as_at_scale.range(20_000)
    table = KeyedTable(folder, "stock", ["id"], "id bigint, value int", merge_every=2)
    table.load(ids_df.withColumn("value", F.lit(0)))
    snapshot_files = set(table.read().inputFiles())
    for value in (1, 2, 3):
        changes_df = ids_df.filter(f"id IN (7, {value})").withColumn(
            "value", F.lit(value)
        )
        table.apply(changes_df, deleted=F.col("id") == 1)

    matched_df = table.find(ids_df.filter("id IN (1, 2, 7, 19999)"))
    assert dict(matched_df.collect()) == {2: 2, 7: 3, 19_999: 0}
    assert (
        len(snapshot_files),
        len(snapshot_files & set(matched_df.inputFiles())),
    ) == (40, 2)
    new_files = set(table.read().inputFiles()) - snapshot_files
    assert {file.split("/")[-2].split("-")[0] for file in new_files} == {
        "merged",
        "changes",
    }
    assert table.read().count() == 19_999


def test_find_collects_file_names_but_not_keys(spark, folder, monkeypatch):
    table = KeyedTable(folder, "stock", ["id"], "id bigint")
    table.load(spark.range(20_000))
    keys_df, collected = spark.range(0, 30_000, 2), []
    original_collect = type(keys_df).collect

    def spy_collect(df):
        collected.extend(result := original_collect(df))
        return result

    monkeypatch.setattr(type(keys_df), "collect", spy_collect)
    assert table.find(keys_df).count() == 10_000
    assert len(collected) < 20


def test_batch_too_large_to_broadcast_prefilters_rows_before_shuffle(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_join = joins.join_null_safe
    join_row_counts = []
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, 20_000)
    table = KeyedTable(
        TableFolder(session, tmp_path), "stock", ["key"], "key string, id bigint"
    )
    df = session.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id")
    batch = df.filter("id % 20 = 0").withColumn("id", F.lit(-1))
    table.load(df)
    table.apply(batch)

    def spy_join(left, *args):
        join_row_counts.append(left.count())
        return original_join(left, *args)

    monkeypatch.setattr(joins, "join_null_safe", spy_join)
    assert_same_rows(table.find(batch).toArrow(), batch.toArrow())
    assert_same_rows(
        table.read().toArrow(), df.filter("id % 20 > 0").union(batch).toArrow()
    )
    assert len(join_row_counts) == 2 and max(join_row_counts) < 2500


@pytest.mark.parametrize(
    "kind, stored, wanted",
    [
        ("string collate UTF8_LCASE", "'k' || id", "('K' || id) COLLATE UTF8_LCASE"),
        ("bigint", "id", "int(id)"),
    ],
)
def test_large_batch_finds_equal_keys_with_different_hashes(
    spark, tmp_path, kind, stored, wanted
):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, 2000)
    table = KeyedTable(TableFolder(session, tmp_path), "stock", ["key"], f"key {kind}")
    table.load(session.range(200).selectExpr(f"{stored} AS key"))
    assert table.find(session.range(100).selectExpr(f"{wanted} AS key")).count() == 100


def test_large_lookup_prunes_files_without_sorting_keys(as_at_scale, tmp_path):
    table = KeyedTable(TableFolder(as_at_scale, tmp_path), "stock", ["id"], "id bigint")
    table.load(as_at_scale.range(0, 400_000, 10))
    with tasks_per_stage(as_at_scale) as task_counts:
        matched_df = table.find(as_at_scale.range(110_000, 190_001))
    assert matched_df.count() == 8001
    assert len(matched_df.inputFiles()) <= 4
    assert max(task_counts) <= 8


def test_find_deduplicates_lookup_keys(as_at_scale, tmp_path):
    table = KeyedTable(TableFolder(as_at_scale, tmp_path), "stock", ["id"], "id bigint")
    table.load(as_at_scale.range(1000))
    as_at_scale.conf.set(joins.BROADCAST_LIMIT_SETTING, joins.DEFAULT_BROADCAST_LIMIT)
    matched_df = table.find(
        as_at_scale.range(100_000).selectExpr("if(id = 0, 0L, 999L) AS id")
    )
    assert sorted(matched_df.collect()) == [(0,), (999,)]
    assert len([file for file in matched_df.inputFiles() if "snapshot" in file]) == 2


def test_file_pruning_uses_spark_key_ordering(spark, folder):
    table = KeyedTable(
        folder, "stock", ["key", "day"], "key string collate UTF8_LCASE, day int"
    )
    df = spark.sql(
        "SELECT * FROM VALUES ('a', NULL), ('B', 1), ('c', 2) AS t(key, day)"
    )
    table.load(df)
    keys_df = df.selectExpr("key COLLATE UTF8_LCASE AS key", "day")
    assert table.find(keys_df.filter("day = 1").select("key")).collect() == [("B", 1)]
    assert table.find(keys_df.filter("day IS NULL")).collect() == [("a", None)]


def test_update_to_high_volume_customer_avoids_history_scan(
    spark, folder, tmp_path, monkeypatch
):
    lines = [make_line(f"T{i:04d}", customer_segment=f"S{i}") for i in range(2000)]
    queries.incremental_customer_refresh(
        spark, create_data_dir(tmp_path / "start", lines), folder.root
    )
    original_find, rows_read = KeyedTable.find, []

    def spy_find(table, keys_df):
        matched_df = original_find(table, keys_df)
        rows_read.append(matched_df.count())
        return matched_df

    def merge_and_get_segment(seq: int, payload: dict) -> str:
        feed_dir = create_data_dir(
            tmp_path / str(seq), messages=[make_message(seq, seq, payload)]
        )
        merge_messages(folder, read_feed(spark, feed_dir))
        return (
            released(folder, "dim_customer")
            .filter("customer_id = 'C1'")
            .first()
            .latest_segment
        )

    monkeypatch.setattr(KeyedTable, "find", spy_find)
    assert (
        merge_and_get_segment(1, make_line("T0005", order_date="2025-01-01"))
        == "Premium"
    )
    assert sum(rows_read) == 3
    assert merge_and_get_segment(2, make_line("T0005", customer_id="C2")) == "S1999"


def test_merge_handles_out_of_order_and_replayed_batches(spark, folder, awkward_dir):
    lines = StagedLines(folder)
    feed = read_feed(spark, awkward_dir)
    lines.start_from(read_extract(spark, awkward_dir))
    first_batch, second_batch = split_into_batches(feed, 2)
    for batch in (second_batch, first_batch, second_batch):
        lines.merge(batch)
    assert_matches_reference(lines.read(), "merge_feed_upsert", awkward_dir)
    missing_id_df = feed.filter("transaction_id IS NULL").distinct()
    assert lines.quarantine.read().count() == missing_id_df.count() > 0


@pytest.mark.parametrize(
    "table", ["fact_sales/changes-0*2-.*", "delivery_days/batch-0*1"]
)
def test_fact_refresh_recovers_from_interrupted_write(
    spark, folder, awkward_dir, table
):
    with stopped_while_writing(table):
        queries.incremental_fact_refresh(spark, awkward_dir, folder.root, batches=2)
    facts = queries.incremental_fact_refresh(spark, awkward_dir, folder.root, batches=1)
    assert_matches_reference(facts, "incremental_fact_refresh", awkward_dir)
    rejected_count = released(folder, "rejected_lines").count()
    assert (
        facts.count() + rejected_count
        == run_reference_sql("merged_lines", awkward_dir).num_rows
    )


def test_updates_move_lines_between_facts_and_rejects_and_recompute_median(
    spark, folder, tmp_path
):
    lines = [
        make_line("untouched", delivery_days=None),
        make_line("broken"),
        make_line("mended", store_id=None),
    ]
    messages = [
        make_message(1, 0, make_line("broken", order_date="soon", delivery_days="8")),
        make_message(2, 0, make_line("mended", delivery_days="9")),
    ]
    data_dir = create_data_dir(tmp_path / "data", lines, messages)
    facts = queries.incremental_fact_refresh(spark, data_dir, folder.root)
    assert dict(facts.select("transaction_id", "delivery_days").collect()) == {
        "untouched": 8.5,
        "mended": 9,
    }
    rejects = released(folder, "rejected_lines").select("transaction_id", "reasons")
    assert rejects.collect() == [("broken", "null_order_date")]


def test_customers_are_inserted_updated_and_deleted_exactly_once(
    spark, folder, tmp_path
):
    lines = [
        make_line("T1", customer_id="gone"),
        make_line("T2", customer_id="older"),
        make_line("T3", customer_id="same"),
    ]
    messages = [
        make_message(1, 0, make_line("T1", customer_id="new")),
        make_message(2, 0, make_line("T2", customer_id="older", customer_age="70")),
        make_message(
            3, 0, make_line("T4", customer_id="same", order_date="2025-09-01")
        ),
    ]
    data_dir = create_data_dir(tmp_path / "data", lines, messages)
    for path_prefix in (
        "customer_claims/snapshot",
        "lines/changes",
        "customer_claims_lines/changes",
        "customer_claims/changes",
        "dim_customer_changes/batch",
        "dim_customer/changes",
        "messages_without_id/changes",
        "released/",
        "reported/",
    ):
        with stopped_while_writing(f"{path_prefix}.*"):
            queries.incremental_customer_refresh(spark, data_dir, folder.root)

    changes_df = queries.incremental_customer_refresh(spark, data_dir, folder.root)
    assert dict(changes_df.select("customer_id", "change_type").collect()) == {
        "gone": "delete",
        "new": "insert",
        "older": "update",
    }
    assert (
        queries.incremental_customer_refresh(spark, data_dir, folder.root).count() == 0
    )
    customers = released(folder, "dim_customer").select("customer_id", "age_band")
    assert sorted(customers.collect()) == [
        ("new", "35-44"),
        ("older", "65+"),
        ("same", "35-44"),
    ]


def test_empty_feed_produces_no_restatements(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, [make_line("T1")])
    assert queries.restated_months(spark, data_dir).count() == 0
    assert queries.merge_feed_upsert(spark, data_dir).select(
        "message_id"
    ).collect() == [(None,)]
