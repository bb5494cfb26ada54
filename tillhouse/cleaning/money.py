"""Reconcile the quantity, discount, charge and profit of each sales line.

A valid line satisfies ``charge = quantity x price x (1 - discount)`` and
``profit = charge - cost``. When one equation fails, the other identifies the incorrect field.
Each step adds columns derived from the ``reported_*`` columns and earlier steps, so the source
values are preserved. Null inputs produce null flags and leave reported values unchanged.

Every job runs these steps on every line, so they use integer cents and basis points, which are
as exact as decimals and considerably faster.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import (
    from_hundredths,
    hundredths,
    money,
    percent_of,
    integer_divide,
)
from tillhouse.rules import DEFAULT_RULES, CleaningRules
from tillhouse.schemas import CLEAN_TYPES

Step = dict[str, Column]

FULL_PRICE_BPS = 10_000

# Sentinel for amounts that overflow 64 bits. It is far larger than any reported amount.
_OUT_OF_RANGE = 9 * 10**18


def line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Calculate the discounted line amount, even for extreme or implausible inputs."""
    return money(percent_of(quantity * unit_price, 100 - discount))


def is_off_tier(discount: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    return ~discount.isin(*rules.discount_tiers)


def was_recomputed(field: str) -> Column:
    """Check whether reconciliation replaced the reported ``sales_amount`` or ``profit``."""
    return F.col(field) != F.col(f"reported_{field}")


def _matches_cost_plus_profit(charge_col: str, rules: CleaningRules) -> Column:
    """Check whether a charge equals the reported cost plus profit, within tolerance."""
    return F.abs(F.col(charge_col) - F.col("booked_cents")) <= int(
        100 * rules.profit_tolerance
    )


def to_integer_units() -> list[Step]:
    """Convert reported values to cents and basis points, and compute cost plus profit."""
    source_columns = {
        "price_cents": "unit_price",
        "cost_cents": "cost_amount",
        "reported_points": "reported_discount_percentage",
        "reported_charge_cents": "reported_sales_amount",
        "reported_profit_cents": "reported_profit",
    }
    return [
        {name: hundredths(F.col(source)) for name, source in source_columns.items()},
        {"booked_cents": F.col("cost_cents") + F.col("reported_profit_cents")},
    ]


def flag_invalid_values(rules: CleaningRules) -> Step:
    """Flag non-positive quantities, off-tier discounts and charges matching cost plus profit."""
    tiers_bps = F.lit([100 * tier for tier in rules.discount_tiers])
    return {
        "is_bad_qty": F.col("reported_quantity") <= 0,
        "is_bad_disc": ~F.array_contains(tiers_bps, F.col("reported_points")),
        "profit_confirms_sales": _matches_cost_plus_profit(
            "reported_charge_cents", rules
        ),
    }


def repair_quantity() -> Step:
    """Recompute an invalid quantity from a validated charge, rounded to the nearest unit."""
    price = F.col("price_cents")
    paid_bps = FULL_PRICE_BPS - F.col("reported_points")
    has_net_price = (price > 0) & (paid_bps > 0)
    repairable = F.col("is_bad_qty") & F.col("profit_confirms_sales") & has_net_price
    charge = F.col("reported_charge_cents")
    implied_qty = _round_half_units(
        integer_divide(2 * FULL_PRICE_BPS * charge, price * paid_bps)
    )
    return {
        "quantity": F.when(repairable, implied_qty).otherwise(
            F.col("reported_quantity")
        )
    }


def _round_half_units(half_units: Column) -> Column:
    """Convert a truncated count of half units to whole units, rounding half away from zero."""
    return half_units - integer_divide(half_units, F.lit(2))


def repair_discount(rules: CleaningRules) -> list[Step]:
    """Move an off-tier discount to the tier nearest to what a confirmed charge implies.

    The midpoints between tiers fall on half percents, so the completed half percents of the list
    value that were paid settle it exactly, and a tie goes to the lower tier. Without a positive
    quantity and a price nothing is implied, and the discount becomes null.
    """
    repairable = F.col("is_bad_disc") & F.col("profit_confirms_sales")
    price = F.col("price_cents")
    quantity = F.col("quantity")
    paid = integer_divide(
        integer_divide(200 * F.col("reported_charge_cents"), price), quantity
    )

    tiers = sorted(rules.discount_tiers)
    half_percents = F.col("paid_half_percents")
    nearest_tier = F.when(half_percents.isNull(), None)
    for tier, next_tier in pairwise(tiers):
        nearest_tier = nearest_tier.when(
            half_percents >= 200 - tier - next_tier, 100 * tier
        )
    nearest_tier = nearest_tier.otherwise(100 * tiers[-1])
    return [
        {
            "paid_half_percents": F.when(
                repairable & (quantity > 0) & (price != 0), paid
            )
        },
        {
            "discount_points": F.when(repairable, nearest_tier).otherwise(
                F.col("reported_points")
            )
        },
    ]


def calculate_charge() -> list[Step]:
    """Calculate the charge from the repaired quantity and discount, to the nearest cent."""
    quantity = F.col("quantity")
    scaled_price = F.col("piece_in_cent_points")
    overflow_sentinel = F.when(
        quantity.isNotNull() & scaled_price.isNotNull(), _OUT_OF_RANGE
    )
    scaled_charge = F.coalesce(
        F.try_multiply(quantity, scaled_price), overflow_sentinel
    )
    paid_bps = FULL_PRICE_BPS - F.col("discount_points")
    return [
        {"piece_in_cent_points": F.col("price_cents") * paid_bps},
        {"calc_half_cents": integer_divide(scaled_charge, F.lit(FULL_PRICE_BPS // 2))},
        {"calc_cents": _round_half_units(F.col("calc_half_cents"))},
    ]


def reconcile_charge(rules: CleaningRules) -> list[Step]:
    """Replace an out-of-tolerance charge if the calculated charge matches cost plus profit.

    If it does not match, keep the reported charge and flag the line for manual review.
    """
    reported = F.col("reported_charge_cents")
    calculated = F.col("calc_cents")
    numer, denom = rules.relative_tolerance.as_integer_ratio()
    tolerance_cents = F.greatest(
        integer_divide(F.abs(calculated) * numer, F.lit(denom)),
        F.lit(int(100 * rules.amount_tolerance)),
    )
    is_mismatch = F.col("charge_strays")
    calc_confirmed = F.col("profit_confirms_calc")
    return [
        {
            "charge_strays": F.abs(reported - calculated) > tolerance_cents,
            "profit_confirms_calc": _matches_cost_plus_profit("calc_cents", rules),
        },
        {
            "charge_cents": F.when(is_mismatch & calc_confirmed, calculated).otherwise(
                reported
            ),
            "is_unresolved_amount": is_mismatch & ~calc_confirmed,
        },
    ]


def finalise_amounts(rules: CleaningRules) -> list[Step]:
    """Convert back to decimals, recomputing any profit inconsistent with a resolved charge."""
    charge = F.col("charge_cents")
    profit = F.col("reported_profit_cents")
    bad_profit = ~F.col("is_unresolved_amount") & ~_matches_cost_plus_profit(
        "charge_cents", rules
    )
    values = {
        "discount_percentage": F.col("discount_points"),
        "sales_amount": charge,
        "profit": F.when(bad_profit, charge - F.col("cost_cents")).otherwise(profit),
    }
    calculated = line_amount(
        F.col("quantity"), F.col("unit_price"), F.col("discount_percentage")
    )
    return [
        {
            name: from_hundredths(value, CLEAN_TYPES[name])
            for name, value in values.items()
        },
        {"calc_amount": calculated},
    ]


def reconciliation_steps(rules: CleaningRules = DEFAULT_RULES) -> list[Step]:
    """Return all reconciliation steps in dependency order."""
    return [
        *to_integer_units(),
        flag_invalid_values(rules),
        repair_quantity(),
        *repair_discount(rules),
        *calculate_charge(),
        *reconcile_charge(rules),
        *finalise_amounts(rules),
    ]
