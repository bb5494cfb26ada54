"""Recommend markdowns that clear slow-moving stock without breaching the margin floor."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import ratio
from tillhouse.models import price_response as response
from tillhouse.models.elasticity import price_ratio
from tillhouse.models.stock_position import PEERS, stock_position
from tillhouse.operators.joins import join_lookup
from tillhouse.rules import DEFAULT_RULES, MARGIN_FLOOR
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star


def markdown_plan(
    star: Star,
    margin_floor: Decimal = MARGIN_FLOOR,
    clear_within_months: float = 6,
    slow_factor: float = 1.25,
    demand_months: int = 12,
    tiers: Sequence[int] = DEFAULT_RULES.discount_tiers,
) -> DataFrame:
    """Recommend a discount tier per product and month, based on stock cover and margin.

    Each month is planned from earlier months, up to the month after the data ends. Stock is
    slow-moving if its cover at list price exceeds both ``clear_within_months`` and
    ``slow_factor`` times its category's cover. It gets the smallest discount that meets the
    target cover, or else the largest that respects ``margin_floor``. A markdown's ``reason`` is:

    - ``clears_stock``: the discounted stock sells within ``clear_within_months``.
    - ``reaches_category_pace``: it takes longer, but meets the category's target cover.
    - ``deepest_affordable``: it stays slow-moving at the largest tier the margin floor allows.
    - ``not_selling``: nothing was sold in ``demand_months``, so demand cannot be estimated.
    """
    no_discount = F.lit(0)
    recommended = F.col("recommended_discount")

    def meets_floor(tier: Column) -> Column:
        return _margin_pct(tier) >= float(100 * margin_floor)

    def meets_target(tier: Column) -> Column:
        return _sells_within(tier, F.col("target_cover"))

    is_slow = F.coalesce(~meets_target(no_discount), F.lit(False))
    is_dead = F.col("base_units") == 0
    is_eligible = is_dead | (F.col("elasticity") < 0)
    valid_tiers = F.filter(F.lit(sorted(tiers)), meets_floor)
    best = F.coalesce(
        F.array_min(F.filter(valid_tiers, meets_target)), F.array_max(valid_tiers)
    )
    reason = (
        F.when(F.isnull("stock"), "stock_unknown")
        .when(F.isnull("cost_share"), "margin_unknown")
        .when(~meets_floor(no_discount), "below_floor_at_list_price")
        .when(~is_slow, "not_slow")
        .when(~is_eligible, "no_price_response")
        .when(recommended == 0, "no_room_above_floor")
        .when(is_dead, "not_selling")
        .when(_sells_within(recommended, F.lit(clear_within_months)), "clears_stock")
        .when(meets_target(recommended), "reaches_category_pace")
        .otherwise("deepest_affordable")
    )
    return (
        _with_target_cover(
            stock_position(star, demand_months), clear_within_months, slow_factor
        )
        .withColumn(
            "recommended_discount",
            F.coalesce(F.when(is_slow & is_eligible, best), no_discount),
        )
        .select(
            "product_id",
            dates.year_month(),
            "product_category",
            "stock",
            ratio("stock", "base_units").alias("months_of_cover"),
            "target_cover",
            is_slow.alias("is_slow"),
            "recent_discount_pct",
            "recommended_discount",
            _expected_units(recommended).alias("expected_units"),
            ratio("stock", _expected_units(recommended)).alias("expected_cover"),
            _margin_pct(recommended).alias("expected_margin_pct"),
            reason.alias("reason"),
        )
    )


def _expected_units(discount: Column) -> Column:
    return F.col("base_units") * response.lift(discount)


def _margin_pct(discount: Column) -> Column:
    """Return the margin percentage, rounded so floating-point error cannot breach the floor."""
    return F.round(100 * (1 - ratio("cost_share", price_ratio(discount))), 9)


def _sells_within(discount: Column, months: Column) -> Column:
    return F.col("stock") <= months * _expected_units(discount)


def _with_target_cover(
    inventory: DataFrame, min_months: float, slow_factor: float
) -> DataFrame:
    peer_cover = ratio(F.sum("stock"), F.sum("base_units"))
    target = F.greatest(slow_factor * peer_cover, F.lit(float(min_months))).alias(
        "target_cover"
    )
    targets = inventory.filter("stock IS NOT NULL").groupBy(*PEERS).agg(target)
    return join_lookup(inventory, checkpoint(targets), PEERS)
