"""Tests for column expressions using synthetic edge-case values."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import arithmetic, parsing, text


def assert_maps(spark, function, expected: dict, input_type: str = "string"):
    input_col = F.explode(
        F.array(*[F.lit(value).cast(input_type) for value in expected])
    ).alias("given")
    results = spark.range(1).select(input_col).select("given", function(F.col("given")))
    assert dict(results.collect()) == expected


@pytest.mark.parametrize(
    "field_type, expected",
    [
        (
            "int",
            {"28.0": 28, "28.5": 29, "-28.5": -29, " +7 ": 7, "2147483647.5": None},
        ),
        (
            "int",
            dict.fromkeys(
                ["", "1e3", "1,299", "NaN", "3\t", "3\n", "5.", ".5", "٣", None]
            ),
        ),
        (
            "decimal(6,2)",
            {"46.405": Decimal("46.41"), "-0.005": Decimal("-0.01"), "9999.995": None},
        ),
        (
            "date",
            {" 2024-02-29 ": date(2024, 2, 29), "2023-02-29": None, "2024-1-5": None},
        ),
        ("date", {"0000-01-01": None, "2024-01-05 10:00": None, "17/06/2023": None}),
        (
            "time",
            {
                " 23:59:59": "23:59:59",
                "24:00:00": None,
                "9:15:00": None,
                "10:60:00": None,
            },
        ),
    ],
)
def test_parse_accepts_only_supported_formats(spark, field_type, expected):
    assert_maps(spark, lambda col: parsing.parse(col, field_type), expected)


def test_title_case_capitalizes_after_any_separator(spark):
    expected = {
        " IN-STORE ": "In-Store",
        "o'neil": "O'Neil",
        "île-de-FRANCE": "Île-De-France",
        "2ND  try": "2nd  Try",
        "\tкафе": "\tКафе",
        "🙁late": "🙁Late",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case, expected)


def test_payment_methods_are_normalized(spark):
    expected = {
        "DebitCard": "Debit Card",
        " debit  CARD": "Debit Card",
        "paypal ": "PayPal",
        "pay pal": "Pay Pal",
        "gift card": "Gift Card",
        "": "",
        None: "Unknown",
    }
    assert_maps(spark, text.payment_method, expected)


def test_cents_conversion_is_exact_up_to_max_amount(spark):
    rng = random.Random(0)
    cents = [10**12 - 1, 1 - 10**12, 0, 29, 57] + [
        rng.randrange(10**12) for _ in range(100)
    ]
    expected = {Decimal(amount).scaleb(-2): amount for amount in cents}
    assert_maps(spark, arithmetic.hundredths, expected, "decimal(12,2)")


@pytest.mark.parametrize("divisor", [8, -200, 3, 200_000_001])
def test_rounded_ratio_rounds_half_up_without_double_rounding(spark, divisor):
    expected = {
        dividend: (Decimal(dividend) / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for dividend in [0, 1, -1, 201, 1_000_000, 10**17 + 1]
    }
    assert_maps(
        spark,
        lambda col: arithmetic.rounded_ratio(col, F.lit(divisor)),
        expected,
        "long",
    )


def test_rounded_ratio_returns_null_for_zero_divisor(spark):
    assert_maps(
        spark, lambda col: arithmetic.rounded_ratio(F.lit(1), col), {0: None}, "long"
    )
