"""Builders for point-of-sale (POS) test data. All names, ids and data errors are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import FIELD_TYPES, RAW_COLUMNS

VALID_LINE = {
    "order_id": "O1",
    "customer_id": "C1",
    "customer_name": "Ada Quill",
    "customer_age": "42",
    "customer_gender": "Female",
    "customer_segment": "Premium",
    "order_date": "2024-03-05",
    "order_time": "10:15:00",
    "sales_channel": "Online",
    "store_id": "S1",
    "store_name": "Harbour Gate",
    "country": "Norland",
    "region": "North",
    "city": "Port Vale",
    "product_id": "P1",
    "product_name": "Kettle",
    "product_category": "Kitchen",
    "product_subcategory": "Kettles",
    "quantity": "2",
    "unit_price": "50.00",
    "discount_percentage": "10",
    "sales_amount": "90.00",
    "cost_amount": "60.00",
    "profit": "30.00",
    "payment_method": "Cash",
    "order_status": "Completed",
    "shipping_method": "Standard",
    "delivery_days": "4",
    "return_flag": "No",
    "return_reason": None,
    "sales_representative": None,
    "promotion_code": None,
    "customer_rating": "4",
    "inventory_level": "30",
    "order_year": "2024",
}

STORE_REGIONS = {"S1": "North", "S2": "North", "S3": "Île-du-Sud", "S9": "Closed"}

FEED_START = datetime(2025, 9, 1, tzinfo=UTC)

_TEXT_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]
_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")

_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "1e3",
    "NaN",
    "1,299.00",
    "5.",
    ".5",
    "3\t",
    "٣",
    "0",
    "-0",
    "-2",
    "+3",
    " 3 ",
    "007",
    "2.5",
    "-2.5",
    "12",
    "17.50",
    "46.405",
    "99.995",
    "100",
    "150",
    "9999.995",
    "2147483647",
    "2147483647.5",
    "1" + "0" * 40,
    "0." + "4" * 45,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "2024-02-29",
    "2024-1-5",
    "17/06/2023",
    " 2022-01-01 ",
    "2021-12-31",
    "2025-12-31",
    "2026-01-01",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-03-05 10:00",
    "2024-03-05\n",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "24:00:00",
    "25:61:00",
    "9:15:00",
    " 23:59:59",
    "00:00:00",
]
_EDGE_CASE_TEXTS = [
    None,
    None,
    None,
    "",
    "  ",
    "o'NEIL-smith 2nd",
    "ÉCLAIR noir",
    "\tкафе ",
    'a,"b"\nc\\',
    "🙁 late",
    "～",
    "Unknown",
    "Unknown Customer",
    "De bit CARD",
    " PAYPAL",
    "non binary ",
]


def make_line(transaction_id: str | None, **overrides: str | None) -> dict:
    """Build a valid line item, then apply the given field overrides."""
    return {"transaction_id": transaction_id, **VALID_LINE, **overrides}


def make_money_fields(
    quantity: int, unit_price: str, discount: int = 0, unit_cost: str = "0"
) -> dict:
    """Return mutually consistent values for the six pricing fields of a line item."""
    unrounded = quantity * Decimal(unit_price) * (100 - discount) / 100
    sales = unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)
    cost = quantity * Decimal(unit_cost)
    return {
        "quantity": str(quantity),
        "unit_price": unit_price,
        "discount_percentage": str(discount),
        "sales_amount": str(sales),
        "cost_amount": str(cost),
        "profit": str(sales - cost),
    }


def make_message(message_id: int, offset_hours: float, payload: dict) -> dict:
    """Build a POS message sent ``offset_hours`` after ``FEED_START``."""
    return {
        "message_id": message_id,
        "sent_at": FEED_START + timedelta(hours=offset_hours),
        **payload,
    }


def to_csv_text(lines: Iterable[dict], ending: str = "\n") -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value == "" or any(char in (value or "") for char in ',"\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    records = [
        RAW_COLUMNS,
        *[[format_field(row[name]) for name in RAW_COLUMNS] for row in lines],
    ]
    return "".join(",".join(record) + ending for record in records)


def create_data_dir(
    path: Path,
    lines: Iterable[dict] = (),
    messages: Iterable[dict] = (),
    exports: dict[str, str] | None = None,
) -> str:
    """Write the five input tables. The feed is a directory so that files can be appended later."""
    path.mkdir(parents=True, exist_ok=True)
    _write_parquet(path / "pos_lines.parquet", lines, _TEXT_FIELDS)
    append_to_feed(str(path), messages)
    _write_parquet(
        path / "pos_exports.parquet",
        [
            {"file_name": name, "delivered_at": FEED_START, "content": content}
            for name, content in (exports or {}).items()
        ],
        [
            ("file_name", pa.string()),
            ("delivered_at", _TIMESTAMP_TYPE),
            ("content", pa.string()),
        ],
    )
    regions = {
        "store_id": list(STORE_REGIONS),
        "region_clean": list(STORE_REGIONS.values()),
    }
    pq.write_table(pa.table(regions), path / "store_regions.parquet")
    pq.write_table(_make_field_dictionary(), path / "field_dictionary.parquet")
    return str(path)


def append_to_feed(data_dir: str, messages: Iterable[dict]) -> None:
    """Append one Parquet file of messages to the feed in ``data_dir``."""
    feed_dir = Path(data_dir, "pos_feed.parquet")
    feed_dir.mkdir(exist_ok=True)
    fields = [("message_id", pa.int64()), ("sent_at", _TIMESTAMP_TYPE), *_TEXT_FIELDS]
    _write_parquet(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet", messages, fields
    )


def _write_parquet(path: Path, rows: Iterable[dict], fields: list[tuple]) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def _make_field_dictionary() -> pa.Table:
    """Build a data dictionary that omits ``city`` and documents a nonexistent field."""
    type_labels = {"int": "Integer", "dec": "Decimal", "dat": "Date", "tim": "Time"}
    names = [name for name in RAW_COLUMNS if name != "city"] + ["loyalty_points"]
    types = [type_labels.get(FIELD_TYPES.get(name, "")[:3], "Text") for name in names]
    doc_columns = dict.fromkeys(
        ("description", "example_value", "business_meaning"), names
    )
    return pa.table(
        {
            "column_name": [name.title() for name in names],
            "data_type": types,
            **doc_columns,
        }
    )


def make_messy_lines(count: int, seed: int = 0) -> list[dict]:
    """Generate lines with ties, nulls, duplicates and invalid values; a third share a customer."""
    rng = random.Random(seed)
    lines = [_make_messy_line(rng, f"T{i}") for i in range(count)]
    lines += rng.choices(lines, k=count // 10) + [lines[0]] * (count // 10)
    rng.shuffle(lines)
    return lines


def make_messy_messages(count: int, seed: int = 1) -> list[dict]:
    """Generate out-of-order messages with redeliveries, line updates and tied send times."""
    rng = random.Random(seed)
    transaction_ids = [
        None,
        *[f"{prefix}{i}" for prefix in "TF" for i in range(count // 6)],
    ]
    hour_offsets = [0, 1, 23.99, 24, 400, 720, 721, 1440, 2000]
    messages = [
        make_message(
            i,
            rng.choice(hour_offsets),
            _make_messy_line(rng, rng.choice(transaction_ids)),
        )
        for i in range(count)
    ]
    messages += rng.choices(messages, k=count // 5)
    rng.shuffle(messages)
    return messages


def make_messy_exports() -> dict[str, str]:
    """Generate CSVs in every supported format, with malformed records and conflicting duplicates."""
    first_batch = make_messy_lines(120, seed=2)
    second_batch = make_messy_lines(80, seed=3)
    return {
        "plain.csv": to_csv_text(first_batch),
        "sent again 100%+ü=1.csv": to_csv_text(first_batch),
        "_windows.csv": "﻿" + to_csv_text(second_batch, ending="\r\n") + "\r\n\r\n",
        "no/final:end.csv.gz": to_csv_text(
            [make_line("X1"), make_line(None), make_line("")]
        ).rstrip("\n"),
        "broken.csv": "\n"
        + to_csv_text([make_line("#X2")])
        + "a,b\n\n \n"
        + "," * 36
        + "\n"
        + "," * 35,
        "run together.csv": to_csv_text([make_line("X3")]) + "x," * 30_000,
        "header only.csv": to_csv_text([]),
        "empty.csv": "",
    }


def _make_messy_line(rng: random.Random, transaction_id: str | None) -> dict:
    product = rng.randint(1, 12)
    store = rng.randint(1, 4)
    order_date = date(
        rng.randint(2022, 2025), rng.choice([1, 2, 6, 10, 11, 12]), rng.randint(1, 2)
    )
    price = rng.choice(["10.00", "10.00", "10.00", "12.35", "100.00"])
    row = make_line(
        transaction_id,
        order_id=f"O{rng.randint(1, 900)}",
        customer_id="C0" if rng.random() < 1 / 3 else f"C{rng.randint(1, 150)}",
        customer_age=rng.choice(["4", "24", "25", "42", "42.0", "65", "112"]),
        customer_gender=rng.choice(["Female", "female", " MALE", "x", None]),
        customer_segment=rng.choice(["Premium", "New Customer", "returning customer"]),
        order_date=str(order_date),
        order_time=rng.choice(["09:00:00", "17:30:00"]),
        sales_channel=rng.choice(["Online", "IN-STORE"]),
        store_id=f"S{store}",
        country=["Norland", "Norland", "Sudmark", None][store - 1],
        product_id=f"P{product}",
        product_name=None if product == 12 else f"Article {product}",
        product_category=["kitchen", "Toys & GAMES", None][product % 3],
        order_status=rng.choice(["Completed"] * 5 + ["CANCELLED ", "returned"]),
        shipping_method=rng.choice(["Standard", "express", "Pickup"]),
        delivery_days=rng.choice([None, "0", "1", "2.25", "6", "11", "-1", "61"]),
        return_flag=rng.choice(["No"] * 4 + ["yes"]),
        return_reason=rng.choice(
            [None, "", "too BIG", "Broken", "late", "dull", "torn", "wet"]
        ),
        sales_representative=rng.choice([None, "Bo", "Cy", "Di"]),
        promotion_code=rng.choice([None, "SAVE", "save"]),
        customer_rating=rng.choice([None, "1", "3", "4.5", "5", "6"]),
        inventory_level=rng.choice([None, "0", "5", "19", "20", "60", "-3"]),
        **make_money_fields(
            rng.randint(1, 3), price, rng.choice(range(0, 35, 5)), unit_cost="8.40"
        ),
    )
    for name in RAW_COLUMNS[1:]:
        if rng.random() < 0.06 and not (name == "product_name" and product == 12):
            edge_cases = {
                None: _EDGE_CASE_TEXTS,
                "date": _EDGE_CASE_DATES,
                "time": _EDGE_CASE_TIMES,
            }
            row[name] = rng.choice(
                edge_cases.get(FIELD_TYPES.get(name), _EDGE_CASE_NUMBERS)
            )
    return row
