"""Entry points that run each analysis with default parameters on raw tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import (
    baskets,
    customers,
    inventory,
    promotions,
    segments,
    service,
    stores,
    trading,
)
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import open_star


def q4_margin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare October with the November and December promotions, by year."""
    return promotions.q4_margin_comparison(open_star(spark, data_dir))


def deep_markdown_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of lines and orders sold at a deep markdown."""
    return promotions.deep_markdown_share(open_star(spark, data_dir))


def margin_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin floor breaches by promotion code and discount."""
    return promotions.margin_guardrail(open_star(spark, data_dir))


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, profit and markdown by promotion code and year."""
    return promotions.promotion_performance(open_star(spark, data_dir))


def discount_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit gain from capping holiday discounts at 10 or 15 percent."""
    return promotions.discount_cap_impact(open_star(spark, data_dir))


def basket_incentive_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare markdown cost with an offer of 25 off orders over 200."""
    return promotions.basket_incentive_cost(open_star(spark, data_dir))


def inventory_vs_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by stock band and discount."""
    return inventory.inventory_vs_markdown(open_star(spark, data_dir))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly stock turnover by product, flagging deep markdowns on fast movers."""
    return inventory.inventory_turnover(open_star(spark, data_dir))


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as new or returning based on the customer's order history."""
    return customers.customer_lifecycle(open_star(spark, data_dir))


def repeat_buyers_vs_deal_seekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer shares by repeat-buyer, deal-seeker and high-margin flags."""
    return customers.repeat_buyers_vs_deal_seekers(open_star(spark, data_dir))


def customer_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, with the cumulative share of the total."""
    return customers.customer_profit_ranking(open_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(open_star(spark, data_dir))


def demographic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by age band, gender and product category."""
    return customers.demographic_mix(open_star(spark, data_dir))


def rfm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RFM segment transitions between consecutive year ends."""
    return segments.rfm_migration(open_star(spark, data_dir))


def rfm_promotion_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each customer's segment and offer to a table, and return a summary by segment."""
    targets = segments.promotion_targets(open_star(spark, data_dir))
    stored_targets = TableFolder(spark, out_dir).write("promotion_targets", targets)
    return segments.targets_by_segment(stored_targets)


def region_channel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and margin by region and channel."""
    return stores.region_channel_profit(open_star(spark, data_dir))


def profit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals at every level of the geography and time hierarchies."""
    return stores.profit_drilldown(open_star(spark, data_dir))


def top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and five least profitable products for each store and year."""
    return stores.top_bottom_products(open_star(spark, data_dir))


def representative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales representatives by profit within their store."""
    return stores.representative_performance(open_star(spark, data_dir))


def hourly_trading_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by channel, weekday and hour."""
    return trading.hourly_trading_pattern(open_star(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date with its attributes and net sales."""
    return trading.daily_sales_calendar(open_star(spark, data_dir))


def delivery_days_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, cancellations and returns by shipping method and lead time."""
    return service.delivery_days_outcomes(open_star(spark, data_dir))


def delivery_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between delivery time and rating."""
    return service.delivery_rating_correlation(open_star(spark, data_dir))


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most common return reasons in each category."""
    return service.return_reasons(open_star(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three co-purchased products for each product."""
    return baskets.product_bundles(open_star(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return baskets.frequent_baskets(open_star(spark, data_dir))
