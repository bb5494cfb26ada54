"""Streaming tests covering multiple batches, late and duplicate messages, and restarts."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    make_messy_messages,
    create_data_dir,
    append_to_feed,
    make_line,
    make_message,
)
from tests.comparing import assert_matches_reference
from tests.stopping import stopped_while_writing
from tillhouse import cli
from tillhouse.catalogue import all_queries
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.inputs import stream_feed
from tillhouse.streaming import queries, totals
from tillhouse.streaming.live_tables import LIVE_TABLES, build_live_table_job

STREAMING_QUERIES = [name for name in all_queries() if name.startswith("stream_")]


@pytest.fixture
def session(spark):
    """A session with few shuffle partitions, because each one opens its own state stores."""
    streaming_session = spark.newSession()
    streaming_session.conf.set("spark.sql.shuffle.partitions", 2)
    return streaming_session


def delete_last_commit(out_dir: str) -> None:
    """Simulate a failure between writing the last batch and committing it to the checkpoint."""
    (commits_dir,) = Path(out_dir).glob("stream_progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restarted_stream_matches_uninterrupted_run(session, tmp_path, name):
    messages = make_messy_messages(400, seed=5)
    data_dir = create_data_dir(tmp_path / "data", messages=messages[:250])
    out_dir = str(tmp_path / "out")
    run_query = all_queries()[name]
    run_query(session, data_dir, out_dir)
    delete_last_commit(out_dir)
    append_to_feed(data_dir, messages[200:])
    assert_matches_reference(run_query(session, data_dir, out_dir), name, data_dir)


@pytest.mark.parametrize("table", ["customer_days", "customer_totals"])
def test_totals_apply_retractions_exactly_once_across_restart(session, tmp_path, table):
    sales = [
        make_message(1, 0, make_line("T1", order_date="2025-09-01")),
        make_message(2, 0, make_line("T2", order_date="2025-09-09")),
        make_message(3, 0, make_line("T3", customer_id="mistaken")),
    ]
    data_dir = create_data_dir(tmp_path / "data", messages=sales)
    folder = TableFolder(session, tmp_path / "out")
    corrections = [
        make_message(
            4, 1, make_line("T2", order_date="2025-09-09", order_status="Cancelled")
        ),
        make_message(5, 1, make_line("T3", order_date="2025-09-01")),
        make_message(6, -1, make_line("T1", order_status="Cancelled")),
    ]
    append_to_feed(data_dir, corrections)

    def build_file_per_batch_job():
        return totals.customer_totals(
            stream_feed(session, data_dir, bytes_per_batch=1), folder
        )

    with stopped_while_writing(f"{table}/changes-0*1-.*"):
        build_file_per_batch_job().catch_up()
    assert build_file_per_batch_job().catch_up().collect() == [
        ("C1", date(2025, 9, 1), 1, 180)
    ]


def test_messages_without_an_id_are_quarantined(session, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", messages=[make_message(1, 0, make_line(None))] * 2
    )
    assert (
        queries.stream_clean_feed(session, data_dir, str(tmp_path / "out")).count() == 0
    )
    stored = session.read.parquet(str(tmp_path / "out" / "clean_messages"))
    assert stored.select("message_id", "outcome").collect() == [(1, "quarantined")]
    assert stored.first().raw_line.asDict() == make_line(None)


def test_state_partition_count_is_configurable(session, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", messages=[make_message(1, 0, make_line("T1"))]
    )
    folder = TableFolder(session, tmp_path / "out")
    build_live_table_job("margin_alerts", data_dir, folder).catch_up(state_partitions=3)
    assert len(list(Path(folder.root).glob("stream_progress/*/state/0/[0-9]"))) == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"


def test_returns_are_joined_to_a_late_arriving_sale(session, tmp_path):
    returns = [
        make_message(hours, hours, make_line("T1", return_flag="yes"))
        for hours in (0, 1, 720, 721)
    ]
    data_dir = create_data_dir(tmp_path / "data", messages=returns)
    out_dir = str(tmp_path / "out")
    assert queries.stream_sale_to_return(session, data_dir, out_dir).count() == 0
    append_to_feed(data_dir, [make_message(9999, 0, make_line("T1"))])
    matches = queries.stream_sale_to_return(session, data_dir, out_dir)
    assert sorted(row.hours_to_return for row in matches.collect()) == [1, 720]


def test_every_live_table_has_a_streaming_job(session, tmp_path):
    data_dir = create_data_dir(tmp_path / "data")
    folder = TableFolder(session, tmp_path / "out")
    jobs = [
        build_live_table_job(name, data_dir, folder.subfolder(name))
        for name in LIVE_TABLES
    ]
    assert tuple(job.name for job in jobs) == LIVE_TABLES


@pytest.mark.parametrize("table", ["staged_lines", "live_sales", "live_customers"])
def test_tables_seeded_from_extract_ingest_new_feed_files(spark, tmp_path, table):
    data_dir = create_data_dir(
        tmp_path / "data", [make_line("T1")], [make_message(1, 0, make_line("T2"))]
    )
    folder = TableFolder(spark, tmp_path / "out")
    command = ["follow", table, "--data", data_dir, "--warehouse", folder.root]
    cli.main(command)
    append_to_feed(data_dir, [make_message(2, 1, make_line("T1", customer_id="C2"))])
    cli.main(command)
    stored = build_live_table_job(table, data_dir, folder).read()
    assert sorted(row.customer_id for row in stored.collect()) == ["C1", "C2"]
