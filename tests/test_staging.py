"""Tests for staging delivered CSV files. The malformed records are synthetic."""

from collections import Counter

from tests.building import make_messy_lines, to_csv_text, create_data_dir, make_line
from tillhouse.plans import queries
from tillhouse.plans.staging import (
    delivery_receipts,
    quarantined_records,
    stage_deliveries,
)
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.csv_files import MALFORMED, LandingZone, load_deliveries
from tillhouse.sources.folder import TableFolder


def test_csv_files_round_trip_in_a_single_scan(spark, tmp_path, capsys):
    long_note = 'first "line",\n\n' * 400
    lines = [
        *make_messy_lines(150),
        make_line("long", return_reason=long_note),
        make_line("#last"),
    ]
    lines += [make_line("marker", city="\ufffe\uffff", region="null")]
    (tmp_path / "unix 1+1.csv").write_bytes(
        ("\n" + to_csv_text(lines) + "a,b").encode()
    )
    (tmp_path / "windows.csv").write_bytes(
        to_csv_text(lines, "\r\n").encode("utf-8-sig")
    )

    session, loaded = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    load_deliveries(session, LandingZone(str(tmp_path)), loaded.append)
    records = loaded[0].collect()

    assert [row[MALFORMED] for row in records if row[MALFORMED]] == ["a,b"]
    assert Counter(row[:-1] for row in records if not row[MALFORMED]) == Counter(
        (name, *[row[column] for column in RAW_COLUMNS])
        for name in ("unix 1+1.csv", "windows.csv")
        for row in lines
    )
    loaded[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_every_file_gets_a_receipt_even_if_malformed_or_skipped(spark, tmp_path):
    valid_csv = to_csv_text([make_line(f"T{number}") for number in range(1000)])
    oversized_record = "x," * 250_000 + "x"
    contents = {
        "inch mark.csv": valid_csv.replace("Kettle,", '12" pizza,', 1),
        "lost its line breaks.csv": valid_csv.replace(
            "T500,", oversized_record + "\nT500,"
        ),
        "header 100%.csv": to_csv_text([]),
        "empty.csv": "",
        "_uploading.csv": valid_csv,
        "week 2/.uploading.csv": valid_csv,
    }
    (tmp_path / "landing" / "week 2").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_text(content)
    folder = TableFolder(spark, tmp_path / "tables")
    staged = stage_deliveries(str(tmp_path / "landing"), folder)

    assert staged.filter("""product_name = '12" pizza'""").count() == 1
    assert quarantined_records(folder).collect() == [
        ("lost its line breaks.csv", oversized_record)
    ]
    assert sorted(delivery_receipts(folder).collect()) == [
        (".uploading.csv", 0, 0, 0, 0, False),
        ("_uploading.csv", 0, 0, 0, 0, False),
        ("empty.csv", 0, 0, 0, 0, True),
        ("header 100%.csv", 0, 0, 0, 0, True),
        ("inch mark.csv", 1000, 1000, 0, 0, True),
        ("lost its line breaks.csv", 1001, 1000, 1, 0, True),
    ]


def test_archived_files_keep_their_names(spark, tmp_path):
    exports = {
        f"{number}.csv": to_csv_text([make_line(f"{number}.csv")])
        for number in range(120)
    }
    staged = queries.stage_csv_exports(
        spark, create_data_dir(tmp_path, exports=exports)
    )
    assert staged.filter("file_name = transaction_id").count() == 120
    assert (
        queries.delivery_receipts(spark, create_data_dir(tmp_path / "none")).count()
        == 0
    )


def test_malformed_records_are_quarantined_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    folder = TableFolder(spark, tmp_path / "tables")
    landing.mkdir()
    (landing / "monday.csv").write_text(
        to_csv_text([make_line("T1")]) + "too,few\n" + "x," * 36 + "x\n"
    )
    assert stage_deliveries(str(landing), folder).count() == 1
    assert sorted(quarantined_records(folder).collect()) == [
        ("monday.csv", "too,few"),
        ("monday.csv", "x," * 36 + "x"),
    ]

    (landing / "monday.csv").write_text(to_csv_text([make_line("T2")]))
    assert [
        row.transaction_id for row in stage_deliveries(str(landing), folder).collect()
    ] == ["T2"]
    assert quarantined_records(folder).count() == 0
