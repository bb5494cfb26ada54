"""Incremental profit of holiday promotions against a no-promotion counterfactual.

In the counterfactual, every line has October's average discount and a quantity reduced according
to its category's elasticity. Some lines would not have sold at all; their share is estimated from
how chain-wide traffic responds to discounts in off-peak months.

Responses are fitted on valid lines only, but profit includes every net line. Lines whose amounts
do not reconcile cannot be repriced and are assumed to earn the same profit in both scenarios.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import money, ratio
from tillhouse.models import price_response as response
from tillhouse.models.elasticity import price_ratio
from tillhouse.reports import measures as m
from tillhouse.rules import BASELINE_MONTH, PEAK_MONTHS
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star


def promotion_incremental_profit(star: Star) -> DataFrame:
    """Estimate incremental profit for each year and category with sales during the promotions.

    ``baseline`` records which October data was used: the ``category``, falling back to the whole
    ``chain``. With ``none``, the baseline is no discount and unchanged traffic.

    Incremental traffic is the least certain estimate, so both bounds are also reported: all
    traffic above October's is attributed either to seasonality (``if_traffic_seasonal``) or to
    the promotions (``if_traffic_promoted``).
    """
    monthly = checkpoint(_category_months(star))
    baseline_discount = F.col("usual_discount_pct")
    repriced_profit = F.col("unsound_profit") + response.lift(baseline_discount) * (
        F.col("base_list_value") * price_ratio(baseline_discount) - F.col("base_cost")
    )
    extra_discount = F.greatest(
        F.col("peak_discount_pct") - baseline_discount, F.lit(0)
    )
    organic_share = F.greatest(
        F.exp(-_fit_traffic_response(monthly) * extra_discount), "usual_traffic"
    )

    def incremental_profit(traffic_share: Column) -> Column:
        return money(money("profit") - money(repriced_profit * traffic_share))

    return _peak_season_totals(monthly).select(
        "year",
        "product_category",
        "transactions",
        "peak_discount_pct",
        "usual_discount_pct",
        "baseline",
        "elasticity",
        (100 * (1 - organic_share)).alias("traffic_drawn_in_pct"),
        money("profit").alias("actual_profit"),
        money(repriced_profit * organic_share).alias("profit_without_promotions"),
        incremental_profit(organic_share).alias("incremental_profit"),
        incremental_profit(F.lit(1)).alias("if_traffic_seasonal"),
        incremental_profit(F.col("usual_traffic")).alias("if_traffic_promoted"),
    )


def _category_months(star: Star) -> DataFrame:
    discount_points = F.col("discount_percentage") * F.col("transactions")
    return (
        response.monthly_price_points(star)
        .groupBy("product_category", "elasticity", "month_start")
        .agg(
            *m.sum_counts("transactions", "profit"),
            F.sum(F.when(~F.col("is_sound"), F.col("profit"))).alias("unsound_profit"),
            F.sum(response.sound("transactions")).alias("sound_lines"),
            F.sum(response.sound(discount_points)).alias("discount_points"),
            *response.baseline_aggregates("list_value", "cost"),
        )
        .select("*", dates.year("month_start"), F.month("month_start").alias("month"))
        .withColumn(
            "daily_lines", F.col("transactions") / F.day(F.last_day("month_start"))
        )
    )


def _peak_season_totals(monthly: DataFrame) -> DataFrame:
    """Aggregate each peak season, adding October's discount and October-to-peak traffic ratio."""

    def sum_months(name: str, *months: int) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("month").isin(*months), F.col(name))))

    baseline_cols = ("sound_lines", "discount_points", "daily_lines")
    peak_cols = (
        "transactions",
        "profit",
        "unsound_profit",
        "base_list_value",
        "base_cost",
        *baseline_cols,
    )
    seasons = monthly.groupBy("year", "product_category", "elasticity").agg(
        *[sum_months(name, *PEAK_MONTHS).alias(name) for name in peak_cols],
        *[
            sum_months(name, BASELINE_MONTH).alias(f"usual_{name}")
            for name in baseline_cols
        ],
    )
    use_category = F.col("usual_sound_lines") > 0

    def with_fallback(name: str) -> Column:
        return F.when(use_category, F.col(name)).otherwise(
            F.sum(name).over(Window.partitionBy("year"))
        )

    has_baseline = with_fallback("usual_sound_lines") > 0
    discount = ratio(
        with_fallback("usual_discount_points"), with_fallback("usual_sound_lines")
    )
    traffic = ratio(
        with_fallback("usual_daily_lines") * len(PEAK_MONTHS),
        with_fallback("daily_lines"),
    )
    return seasons.withColumns(
        {
            "baseline": F.when(use_category, "category")
            .when(has_baseline, "chain")
            .otherwise("none"),
            "peak_discount_pct": ratio("discount_points", "sound_lines"),
            "usual_discount_pct": F.zeroifnull(discount),
            "usual_traffic": F.least(F.when(has_baseline, traffic), F.lit(1.0)),
        }
    ).filter("transactions > 0")


def _fit_traffic_response(monthly: DataFrame) -> float:
    """Fit the off-peak slope of log daily lines on discount percentage, with year fixed effects."""
    off_peak = (
        monthly.filter(~F.col("month").isin(*PEAK_MONTHS))
        .groupBy("year", "month")
        .agg(
            F.log(F.sum("daily_lines")).alias("traffic"),
            ratio(F.sum("discount_points"), F.sum("sound_lines")).alias(
                "avg_discount_pct"
            ),
        )
    )
    yearly_stats = off_peak.groupBy("year").agg(
        F.regr_sxy("traffic", "avg_discount_pct").alias("covariation"),
        F.regr_sxx("traffic", "avg_discount_pct").alias("variation"),
    )
    slope = yearly_stats.agg(ratio(F.sum("covariation"), F.sum("variation"))).first()[0]
    return max(slope or 0.0, 0.0)
