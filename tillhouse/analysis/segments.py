"""RFM-based promotion targeting and segment migration."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.arithmetic import hundredths, total
from tillhouse.functions.text import translate
from tillhouse.operators.ordering import with_tiles
from tillhouse.reports import measures as m
from tillhouse.reports import rfm
from tillhouse.session import checkpoint
from tillhouse.warehouse.star import Star

# High-value customers get rewards that cost no margin; markdowns are reserved for win-back offers.
OFFERS = {
    "Champions": "rewards",
    "Loyal": "rewards",
    "At Risk": "markdown",
    "Lost": "markdown",
}
NO_OFFER = "none"

NO_SEGMENT = "None"


def promotion_targets(star: Star) -> DataFrame:
    """Return each customer's RFM segment, assigned offer and markdowns received to date."""
    activity = rfm.customer_activity(
        star,
        profit=F.col("profit"),
        deep_lines=m.is_deep().cast("int"),
        markdown=m.markdown(),
    )
    offer = F.coalesce(translate(F.col("rfm_segment"), OFFERS), F.lit(NO_OFFER))
    return rfm.with_scores(activity).select(
        "customer_id",
        "rfm_segment",
        offer.alias("offer"),
        "monetary",
        "profit",
        "deep_lines",
        "markdown",
    )


def targets_by_segment(targets: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`promotion_targets` by segment."""
    segment_totals = targets.groupBy("rfm_segment", "offer").agg(
        m.customers(),
        total("monetary").alias("net_revenue"),
        total("profit").alias("net_profit"),
        *m.sum_counts("deep_lines"),
        total("markdown").alias("markdown_given"),
    )
    return segment_totals.select(
        "rfm_segment",
        "offer",
        "customers",
        m.share_pct("customers").alias("customer_pct"),
        "net_revenue",
        "net_profit",
        "deep_lines",
        "markdown_given",
    )


def rfm_migration(star: Star) -> DataFrame:
    """Count customers by RFM segment transition between consecutive year ends."""
    years = star.calendar.years
    if len(years) < 2:
        raise ValueError(
            "Moves between year ends need a calendar of two years or more."
        )
    transitions = [
        F.struct(
            F.lit(year).alias("year"),
            F.coalesce(f"segment_{previous_year}", F.lit(NO_SEGMENT)).alias(
                "from_segment"
            ),
            F.col(f"segment_{year}").alias("to_segment"),
        )
        for previous_year, year in pairwise(years)
    ]
    return (
        _year_end_segments(star)
        .select(F.inline(F.array(*transitions)))
        .filter("to_segment IS NOT NULL")
        .groupBy("year", "from_segment", "to_segment")
        .agg(m.customers())
        .withColumn("from_share_pct", m.share_pct("customers", "year", "from_segment"))
    )


def _year_end_segments(star: Star) -> DataFrame:
    """Return one row per customer with a ``segment_<year>`` column for each year.

    The segment is null for years before the customer's first purchase. All year ends are computed
    from one scan of the fact table and scored in one distributed sort.
    """
    years = star.calendar.years
    customer_months = (
        star.net_lines("customer_id", "order_date", "sales_amount")
        .groupBy("customer_id", dates.month_start())
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            m.distinct_days_in_month().alias("orders"),
            F.sum(hundredths(F.col("sales_amount"))).alias("cents"),
        )
        .withColumn("year", F.year("month_start"))
    )
    score_cols = {
        year: tuple(f"{score}_{year}" for score in rfm.SCORES) for year in years
    }

    def build_rfm_aggs(year: int) -> list[Column]:
        def as_of_year(name: str) -> Column:
            return F.when(F.col("year") <= year, F.col(name))

        measures = (
            F.max(as_of_year("last_day")),
            F.sum(as_of_year("orders")),
            F.sum(as_of_year("cents")),
        )
        return [
            measure.alias(name) for name, measure in zip(score_cols[year], measures)
        ]

    activity = checkpoint(
        customer_months.groupBy("customer_id").agg(
            F.min("year").alias("first_year"),
            *[measure for year in years for measure in build_rfm_aggs(year)],
        )
    )
    is_customer = {year: F.col("first_year") <= year for year in years}
    scored = with_tiles(
        activity,
        {name: F.col(name) for year in years for name in score_cols[year]},
        "customer_id",
        rfm.SCORE_LEVELS,
        only_where={
            name: is_customer[year] for year in years for name in score_cols[year]
        },
    )
    return scored.withColumns(
        {
            f"segment_{year}": F.when(is_customer[year], rfm.segment(score_cols[year]))
            for year in years
        }
    )
