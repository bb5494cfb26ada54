"""Test batch loading of delivered files against a sequential load. All data errors are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import to_csv_text, create_data_dir, make_line
from tests.comparing import assert_matches_reference, run_reference_sql
from tests.stopping import stopped_while_writing
from tillhouse.incremental import deliveries
from tillhouse.incremental.queries import atomic_delivery_load
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.release import Release


def simulate_sequential_load(
    data_dir: str, scratch_dir: Path
) -> tuple[list[tuple], list[dict]]:
    """Simulate loading files in delivery order, returning each file's outcome and the loaded lines."""
    rows_by_file = defaultdict(set)
    for row in run_reference_sql("stage_csv_exports", data_dir).to_pylist():
        rows_by_file[row.pop("file_name")].add(tuple(row.values()))
    distinct_rows = list(set().union(*rows_by_file.values()))
    rekeyed_rows = [
        dict(zip(RAW_COLUMNS, (str(n), *row[1:])))
        for n, row in enumerate(distinct_rows)
    ]
    revenue = {
        distinct_rows[int(fact["transaction_id"])]: fact["is_net_revenue"]
        and fact["sales_amount"]
        or 0
        for fact in run_reference_sql(
            "fact_sales", create_data_dir(scratch_dir, rekeyed_rows)
        ).to_pylist()
    }
    outcomes, loaded_by_id = [], {}
    files = pq.read_table(f"{data_dir}/pos_exports.parquet").to_pylist()
    for _, name in sorted((file["delivered_at"], file["file_name"]) for file in files):
        new_rows = [
            row for row in rows_by_file[name] if loaded_by_id.get(row[0]) != row
        ]
        ids = {row[0] for row in new_rows}
        if None in ids or any(row not in revenue for row in new_rows):
            outcomes.append((name, "broken_constraint", len(new_rows), 0, 0))
        elif len(ids) < len(new_rows) or ids & loaded_by_id.keys():
            outcomes.append((name, "duplicate_key", len(new_rows), 0, 0))
        else:
            loaded_by_id |= {row[0]: row for row in new_rows}
            outcomes.append(
                (
                    name,
                    "loaded",
                    len(new_rows),
                    len(new_rows),
                    sum(map(revenue.get, new_rows)),
                )
            )
    return sorted(outcomes), [
        dict(zip(RAW_COLUMNS, row)) for row in loaded_by_id.values()
    ]


def test_sample_deliveries_match_sequential_load(spark, sample_dir, tmp_path):
    outcomes = atomic_delivery_load(spark, sample_dir)
    assert (
        sorted(outcomes.collect()) == simulate_sequential_load(sample_dir, tmp_path)[0]
    )


def test_handles_key_conflicts_across_runs_and_interrupted_write(spark, tmp_path):
    rng = random.Random(3)
    exports = {
        f"{i:02d}.csv": to_csv_text(
            make_line(
                f"T{rng.randrange(50)}", delivery_days=rng.choice([None, "2", "9"])
            )
            for _ in range(rng.randint(0, 3))
        )
        for i in range(70)
    }
    initial_dir = create_data_dir(
        tmp_path / "early", exports=dict(list(exports.items())[:25])
    )
    data_dir = create_data_dir(tmp_path / "all", exports=exports)
    folder = TableFolder(spark, tmp_path)
    initial_count = sum(
        row.facts
        for row in atomic_delivery_load(spark, initial_dir, folder.root).collect()
    )
    with stopped_while_writing("deliveries/changes.*"):
        atomic_delivery_load(spark, data_dir, folder.root)
    assert Release.current(folder, ()).read("fact_sales").count() == initial_count > 0

    expected, lines = simulate_sequential_load(data_dir, tmp_path / "scratch")
    assert (
        sorted(atomic_delivery_load(spark, data_dir, folder.root).collect()) == expected
    )
    facts = Release.current(folder, ()).read("fact_sales").drop("year")
    assert_matches_reference(
        facts, "fact_sales", create_data_dir(tmp_path / "loaded", lines)
    )


def test_rejected_file_records_reasons_without_affecting_other_files(spark, tmp_path):
    exports = {
        "a": to_csv_text([make_line("T1"), make_line("T1")]) + "too,short\n",
        "b": to_csv_text(
            [make_line("T2"), make_line("T3", store_id=None), make_line(None)]
        ),
        "c": to_csv_text([make_line("T1", city=""), make_line("T4")]),
        "d": to_csv_text(
            [
                make_line("T1"),
                make_line("T2", city=None),
                make_line("T4", order_status="Cancelled"),
            ]
        ),
        "e": to_csv_text([make_line("T5"), make_line("T5", city="Elsewhere")]),
        "f": to_csv_text([make_line("T1")]),
        "g": "",
    }
    folder = TableFolder(spark, tmp_path / "out")
    outcomes = atomic_delivery_load(
        spark, create_data_dir(tmp_path, exports=exports), folder.root
    )
    assert sorted(outcomes.collect()) == [
        ("a", "loaded", 1, 1, 90),
        ("b", "broken_constraint", 3, 0, 0),
        ("c", "duplicate_key", 2, 0, 0),
        ("d", "loaded", 2, 2, 90),
        ("e", "duplicate_key", 2, 0, 0),
        ("f", "loaded", 0, 0, 0),
        ("g", "loaded", 0, 0, 0),
    ]
    release = Release.current(folder, ())
    rejected_df = deliveries.refused_lines(release).read()
    assert sorted(
        rejected_df.select("file_name", "reasons", "transaction_id").collect()
    ) == [
        ("b", "null_store_id", "T3"),
        ("b", "null_transaction_id", None),
        ("c", "duplicate_key", "T1"),
        *[("e", "duplicate_key", "T5")] * 2,
    ]
    malformed_df = deliveries.malformed_records(release).read()
    assert malformed_df.select("file_name", "malformed_record").collect() == [
        ("a", "too,short")
    ]
