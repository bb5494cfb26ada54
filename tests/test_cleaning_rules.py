"""Test each cleaning rule on synthetic lines. The valid baseline is 2 x 50.00, 10% off, with cost 60."""

from decimal import Decimal

import pytest

from tests.building import create_data_dir, make_line
from tillhouse.cleaning import queries
from tillhouse.cleaning.lines import Lines
from tillhouse.rules import CleaningRules
from tillhouse.sources.inputs import read_extract

RECONCILED_COLUMNS = (
    "quantity",
    "discount_percentage",
    "sales_amount",
    "profit",
    "is_unresolved_amount",
)

MONEY_CASES = {
    "sound": ({}, (2, 10, "90.00", "30.00", False)),
    "negative quantity": ({"quantity": "-2"}, (2, 10, "90.00", "30.00", False)),
    "unconfirmed quantity": (
        {"quantity": "0", "profit": "0"},
        (0, 10, "90.00", "0", True),
    ),
    "half a piece": (
        {"quantity": "0", "sales_amount": "112.50", "profit": "52.50"},
        (3, 10, "112.50", "52.50", True),
    ),
    "off-tier discount": (
        {"discount_percentage": "12"},
        (2, 10, "90.00", "30.00", False),
    ),
    "tie between tiers": (
        {"discount_percentage": "12", "sales_amount": "87.50", "profit": "27.50"},
        (2, 10, "87.50", "27.50", True),
    ),
    "a cent past the tie": (
        {"discount_percentage": "12", "sales_amount": "87.49", "profit": "27.49"},
        (2, 15, "87.49", "27.49", True),
    ),
    "no price to imply a tier": (
        {"discount_percentage": "12", "unit_price": "0"},
        (2, None, "90.00", "30.00", None),
    ),
    "shifted charge": ({"sales_amount": "127.50"}, (2, 10, "90.00", "30.00", False)),
    "charge on its tolerance": (
        {"sales_amount": "90.18"},
        (2, 10, "90.18", "30.18", False),
    ),
    "charge past its tolerance": (
        {"sales_amount": "90.19"},
        (2, 10, "90.00", "30.00", False),
    ),
    "profit on its tolerance": ({"profit": "30.05"}, (2, 10, "90.00", "30.05", False)),
    "profit past its tolerance": (
        {"profit": "30.06"},
        (2, 10, "90.00", "30.00", False),
    ),
    "all amounts tenfold": (
        {"sales_amount": "900", "cost_amount": "600", "profit": "300"},
        (2, 10, "900", "300", True),
    ),
    "missing charge": ({"sales_amount": None}, (2, 10, None, "30.00", False)),
    "beyond 64 bits": (
        {"quantity": "2147483647", "unit_price": "-9999999999.99"},
        (2147483647, 10, "90.00", "30.00", True),
    ),
}

# Each case holds a customer's recorded (age, order date) pairs and the expected resolved age.
AGE_CASES = {
    "plausible first": (
        [("4", "2024-01-02"), ("4", "2024-01-03"), ("42", "2024-01-01")],
        42,
    ),
    "then most often": (
        [("30", "2024-01-01"), ("30", "2024-01-01"), ("31", "2024-01-09")],
        30,
    ),
    "spellings apart": (
        [("30", "2024-01-01"), ("30.0", "2024-01-01"), ("31", "2024-01-09")],
        31,
    ),
    "undated is latest": ([("50", None), ("31", "2025-12-31")], 50),
    "then the smaller": ([("31", "2024-01-01"), ("30", "2024-01-01")], 30),
    "nothing plausible": ([("112", "2024-01-01")], 112),
    "nothing readable": ([("old", "2024-01-01")], None),
}


@pytest.fixture(scope="module")
def money_dir(tmp_path_factory):
    lines = [
        make_line(case, **overrides) for case, (overrides, _) in MONEY_CASES.items()
    ]
    return create_data_dir(tmp_path_factory.mktemp("money"), lines)


@pytest.fixture(scope="module")
def settled(spark, money_dir):
    return {
        case: values
        for case, *values in Lines.of_extract(spark, money_dir)
        .select(*RECONCILED_COLUMNS)
        .collect()
    }


@pytest.mark.parametrize("case", MONEY_CASES)
def test_reconciles_amounts(settled, case):
    _, expected = MONEY_CASES[case]
    assert settled[case] == [
        Decimal(value) if isinstance(value, str) else value for value in expected
    ]


def test_discount_tiers_and_tolerances_are_configurable(spark, money_dir):
    rules = CleaningRules(discount_tiers=(0, 12), profit_tolerance=Decimal("0.06"))
    lines = Lines(read_extract(spark, money_dir), rules).select(
        "discount_percentage", "is_bad_disc"
    )
    actual = {case: values for case, *values in lines.collect()}
    assert actual["off-tier discount"] == [12, False]
    assert actual["profit past its tolerance"] == [12, True]


def test_resolves_one_age_per_customer(spark, tmp_path):
    lines = [
        make_line(
            f"{case} {i}", customer_id=case, customer_age=age, order_date=order_date
        )
        for case, (recorded_ages, _) in AGE_CASES.items()
        for i, (age, order_date) in enumerate(recorded_ages)
    ]
    duplicates = [row for row in lines if row["customer_age"] == "31"] * 5
    resolved_df = queries.resolve_customers(
        spark, create_data_dir(tmp_path, lines + duplicates)
    )
    ages = dict(resolved_df.select("customer_id", "customer_age").collect())
    assert ages == {case: age for case, (_, age) in AGE_CASES.items()}


def test_imputes_missing_delivery_days(spark, tmp_path):
    lines = [
        make_line("quick", delivery_days="1"),
        *[make_line("slow", delivery_days="4")] * 3,
        make_line("missing", delivery_days=None, shipping_method=" STANDARD"),
        make_line("picked up", delivery_days="N/A", shipping_method="pickup"),
        make_line("never reported", delivery_days=None, shipping_method="Freight"),
    ]
    imputed_df = queries.impute_delivery_days(spark, create_data_dir(tmp_path, lines))
    assert dict(imputed_df.select("transaction_id", "delivery_days").collect()) == {
        "quick": 1,
        "slow": 4,
        "missing": 2.5,
        "picked up": 0,
        "never reported": None,
    }
