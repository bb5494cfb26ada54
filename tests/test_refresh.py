"""Compare an incrementally refreshed warehouse with a full rebuild from the merged lines."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_messy_lines,
    make_messy_messages,
    to_csv_text,
    create_data_dir,
    make_line,
    make_message,
)
from tests.comparing import assert_matches_reference, run_reference_sql
from tests.stopping import stopped_while_writing
from tillhouse import cli
from tillhouse.catalogue import all_queries
from tillhouse.incremental import queries
from tillhouse.incremental.live_dimensions import IncrementalDimension
from tillhouse.incremental.messages import split_into_batches
from tillhouse.incremental.refresh import merge_messages, quarantine
from tillhouse.reports.publishing import VIEWS
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.inputs import read_feed
from tillhouse.warehouse.audit import IntegrityError
from tillhouse.warehouse.star import StoredStar


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return create_data_dir(
        tmp_path_factory.mktemp("fed"), make_messy_lines(200), make_messy_messages(500)
    )


@pytest.fixture(scope="module")
def merged_dir(tmp_path_factory, data_dir) -> str:
    """Create a data directory whose extract is the `data_dir` extract with its feed merged in."""
    output_dir = create_data_dir(tmp_path_factory.mktemp("merged"))
    pq.write_table(
        run_reference_sql("merged_lines", data_dir),
        Path(output_dir, "pos_lines.parquet"),
    )
    return output_dir


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> TableFolder:
    """Build a warehouse, interrupt its first batch, then apply both batches in reverse order."""
    warehouse = TableFolder(spark, tmp_path_factory.mktemp("refreshed"))
    all_queries()["build_star_schema"](spark, data_dir, warehouse.root)
    first_batch, second_batch = split_into_batches(read_feed(spark, data_dir), 2)
    with stopped_while_writing("dim_product/changes.*"):
        merge_messages(warehouse, first_batch)
    assert_matches_reference(
        StoredStar(warehouse).fact_sales.drop("year"), "fact_sales", data_dir
    )
    for batch in (second_batch, first_batch):
        merge_messages(warehouse, batch)
    return warehouse


@pytest.fixture
def copied(spark, folder, tmp_path) -> TableFolder:
    return TableFolder(spark, shutil.copytree(folder.root, tmp_path / "copy"))


@pytest.mark.parametrize(
    "table", ["fact_sales", "dim_store", "dim_product", "dim_customer"]
)
def test_tables_match_full_rebuild(folder, merged_dir, table):
    assert_matches_reference(
        getattr(StoredStar(folder), table).drop("year"), table, merged_dir
    )


@pytest.mark.parametrize("name", [*VIEWS, "customer_lifecycle"])
def test_reports_match_full_rebuild(spark, folder, merged_dir, name):
    assert_matches_reference(all_queries()[name](spark, folder.root), name, merged_dir)


def test_rejects_and_quarantine_are_up_to_date(spark, folder, data_dir, merged_dir):
    star = StoredStar(folder)
    columns = run_reference_sql("rejected_lines", merged_dir).column_names
    assert_matches_reference(
        star.rejected_lines.select(*columns), "rejected_lines", merged_dir
    )
    missing_id_df = (
        read_feed(spark, data_dir).filter("transaction_id IS NULL").distinct()
    )
    assert quarantine(star.release).read().count() == missing_id_df.count() > 0


def test_customer_changes_are_reported_when_feed_was_already_applied(
    spark, copied, data_dir
):
    changes_df = queries.incremental_customer_refresh(spark, data_dir, copied.root)
    assert_matches_reference(changes_df, "incremental_customer_refresh", data_dir)


def test_batch_with_orphan_key_is_not_published(
    spark, copied, merged_dir, tmp_path, monkeypatch
):
    feed_dir = create_data_dir(
        tmp_path / "feed",
        messages=[make_message(10**6, 0, make_line("N", store_id="new"))],
    )
    monkeypatch.setattr(IncrementalDimension, "post", lambda *args: None)
    with pytest.raises(IntegrityError, match="1 orphan store_id"):
        merge_messages(copied, read_feed(spark, feed_dir))
    assert_matches_reference(
        StoredStar(copied).fact_sales.drop("year"), "fact_sales", merged_dir
    )


def test_appending_files_updates_facts_and_dimensions(copied, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "a.csv").write_text(
        to_csv_text([make_line("A1", product_id="new")])
    )
    (tmp_path / "later" / "b.csv").write_text(
        to_csv_text([make_line("B1"), make_line("B2", store_id=None)])
    )
    cli.main(
        ["append", "--deliveries", str(tmp_path / "later"), "--warehouse", copied.root]
    )
    star = StoredStar(copied)
    appended_df = star.fact_sales.filter("transaction_id < 'C'").join(
        star.dim_product, "product_id"
    )
    assert appended_df.select("transaction_id", "product_name").collect() == [
        ("A1", "Kettle")
    ]


def test_full_rebuild_ignores_previously_applied_batches(spark, copied, data_dir):
    all_queries()["build_star_schema"](spark, data_dir, copied.root)
    assert_matches_reference(
        StoredStar(copied).fact_sales.drop("year"), "fact_sales", data_dir
    )
