"""Boundary tests for reports and analyses, using synthetic lines and hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

from tests.building import create_data_dir, make_line, make_money_fields
from tillhouse.catalogue import all_queries


def sale(
    price: int | str = 100,
    discount: int = 0,
    cost: int | str = 60,
    units: int = 1,
    **fields,
):
    """Build the fields of a sales line with consistent amounts.

    ``by``, ``on`` and ``of`` are aliases for ``customer_id``, ``order_date`` and ``product_id``.
    """
    aliases = {"by": "customer_id", "on": "order_date", "of": "product_id"}
    overrides = {aliases.get(name, name): value for name, value in fields.items()}
    return make_money_fields(units, str(price), discount, str(cost)) | overrides


def without_profit(**fields) -> dict:
    return sale(**fields) | {"cost_amount": None, "profit": None}


def cancelled(**fields) -> dict:
    return sale(order_status="Cancelled", **fields)


@dataclass(frozen=True)
class Case:
    lines: list[dict]
    columns: str
    rows: list[tuple]
    where: str = "true"


# Ten customers, each mapped to (last purchase day in March, number of purchase days, price).
# The trailing comments give the recency and frequency quintiles, with two customers in each.
_CUSTOMER_PROFILES = {
    "champion": (30, 10, 100),  # 5, 5
    "promising": (29, 1, 100),  # 5, 1
    "loyal but thrifty": (28, 9, 1),  # 4, 5
    "just promising": (27, 4, 100),  # 4, 2
    "just loyal": (26, 5, 100),  # 3, 3
    "middling": (25, 2, 100),  # 3, 1
    "just at risk": (24, 7, 100),  # 2, 4
    "just lost": (23, 3, 100),  # 2, 2
    "at risk": (22, 8, 100),  # 1, 4
    "fading": (21, 6, 100),  # 1, 3
}
TEN_CUSTOMERS = [
    sale(price, by=name, on=f"2024-03-{last_day - day_offset}")
    for name, (last_day, days, price) in _CUSTOMER_PROFILES.items()
    for day_offset in range(days)
]

CASES = {
    "q4_margin_comparison": Case(
        [
            sale(on="2023-09-30"),
            sale(on="2023-10-31"),
            sale(discount=20, on="2023-11-01"),
            cancelled(on="2023-12-01"),
            sale(on="2024-12-31"),
        ],
        "year oct_profit peak_monthly_profit peak_margin_pct profit_change_pct",
        [(2023, 40, 10, 25, -75), (2024, None, 20, 40, None)],
    ),
    "deep_markdown_share": Case(
        [
            sale(discount=20),
            sale(discount=15),
            sale(by="C2"),
            sale(by="C2"),
            cancelled(discount=30, by="C2"),
            sale(on="2024-04-01"),
        ],
        "year_month orders deep_transaction_pct deep_order_pct",
        [("2024-03", 2, 25, 50), ("2024-04", 1, 0, 0)],
    ),
    "margin_guardrail": Case(
        [
            sale(cost=84, promotion_code="ON"),
            sale(cost="84.01", promotion_code="on"),
            sale(cost=90),
            sale(cost=70),
            without_profit(),
        ],
        "promotion_code transactions breaches shortfall below_floor",
        [("ON", 1, 0, 0, False), ("on", 1, 1, 0.01, True), (None, 2, 1, 6, False)],
    ),
    "promotion_performance": Case(
        [
            sale("10.05", 5, promotion_code="A"),
            sale("10.05", 5, by="C2", promotion_code="A"),
            sale(by="C2", on="2024-03-04"),
            cancelled(on="2024-01-01"),
            sale(promotion_code="B"),
        ],
        "promotion_code customers new_customers markdown_given",
        [("A", 2, 1, 1.01), ("B", 1, 1, 0)],
    ),
    "discount_cap_impact": Case(
        [sale(discount=tier, on="2023-11-01") for tier in (10, 15, 30)]
        + [sale(discount=30)],
        "year cap transactions capped_lines profit_gain",
        [(2023, 10, 3, 2, 25), (2023, 15, 3, 1, 15)],
    ),
    "basket_incentive_cost": Case(
        [
            sale(175, by="A"),
            sale("175.01", by="B"),
            sale(200, by="C"),
            sale(100, 30, by="D"),
            sale("100.01", by="D"),
        ],
        "orders qualifying_orders near_orders incentive_cost saving",
        [(4, 1, 2, 25, 5)],
    ),
    "inventory_vs_markdown": Case(
        [
            sale(inventory_level=level)
            for level in ("9", "10", "19", "21", "30", "31", None)
        ],
        "stock_band transactions",
        [("low", 1), ("normal", 4), ("surplus", 1), ("unknown", 1)],
    ),
    "inventory_turnover": Case(
        [
            sale(discount=20, units=6, of="A"),
            sale(discount=20, units=3, of="B"),
            sale(of="C", inventory_level="0"),
            sale(of="D", inventory_level=None),
            sale(of="E", inventory_level="4"),
        ],
        "product_id turnover is_fast_mover needless_markdown",
        [
            ("A", 0.2, True, True),
            ("B", 0.1, False, False),
            ("C", None, False, False),
            ("D", None, False, False),
            ("E", 0.25, False, False),
        ],
    ),
    "customer_lifecycle": Case(
        [
            cancelled(on="2024-01-01"),
            sale(on="2024-02-28", customer_segment="new customer"),
            sale(on="2024-03-01", customer_segment="New Customer"),
            sale(on="2024-03-01"),
        ],
        "order_number lifecycle days_since_previous value_to_date label_disagrees",
        [
            (1, "New Customer", None, 100, False),
            (2, "Returning Customer", 2, 300, True),
        ],
    ),
    "repeat_buyers_vs_deal_seekers": Case(
        [
            sale(125, 20, 84),
            sale(cost=84),
            sale(125, 20, "84.01", by="C2"),
            sale(125, 20, 84, by="C2", on="2024-03-06"),
        ],
        "is_repeat is_deal_seeker is_high_margin customer_pct orders",
        [(False, False, True, 50, 1), (True, True, False, 50, 2)],
    ),
    "customer_profit_ranking": Case(
        [sale(by="B"), sale(by="A"), without_profit(by="C"), sale(cost=130, by="D")],
        "customer_id net_profit profit_rank position running_share_pct decile",
        [
            ("A", 40, 1, 1, 80, 1),
            ("B", 40, 1, 2, 160, 2),
            ("C", 0, 3, 3, 160, 3),
            ("D", -30, 4, 4, 100, 4),
        ],
    ),
    "cohort_retention": Case(
        [
            sale(on="2023-12-31"),
            sale(discount=30, on="2024-01-01"),
            sale(by="B", on="2023-12-01"),
            sale(discount=20, by="C", on="2023-12-01"),
            sale(by="C", on="2024-02-29"),
        ],
        "cohort won_by_markdown months_since cohort_size retention_pct",
        [
            ("2023-12", False, 0, 2, 100),
            ("2023-12", False, 1, 2, 50),
            ("2023-12", True, 0, 1, 100),
            ("2023-12", True, 2, 1, 100),
        ],
    ),
    "demographic_mix": Case(
        [
            sale(customer_age="24"),
            sale(300, of="P2", product_name=None, customer_age="24"),
            sale(by="B", customer_age="25", customer_gender="x"),
        ],
        "age_band customer_gender product_category revenue_share_pct",
        [
            ("18-24", "Female", "Kitchen", 25),
            ("18-24", "Female", None, 75),
            ("25-34", "Unknown", "Kitchen", 100),
        ],
    ),
    "v_customer_rfm": Case(
        [*TEN_CUSTOMERS, cancelled(on="2024-03-31")],
        "customer_id recency_days r_score f_score m_score rfm_segment",
        [
            ("champion", 1, 5, 5, 5, "Champions"),
            ("promising", 2, 5, 1, 1, "New / Promising"),
            ("loyal but thrifty", 3, 4, 5, 1, "Loyal"),
            ("just promising", 4, 4, 2, 3, "New / Promising"),
            ("just loyal", 5, 3, 3, 3, "Loyal"),
            ("middling", 6, 3, 1, 2, "Needs Attention"),
            ("just at risk", 7, 2, 4, 4, "At Risk"),
            ("just lost", 8, 2, 2, 2, "Lost"),
            ("at risk", 9, 1, 4, 5, "At Risk"),
            ("fading", 10, 1, 3, 4, "Needs Attention"),
        ],
    ),
    "rfm_promotion_targets": Case(
        TEN_CUSTOMERS,
        "rfm_segment offer customer_pct net_revenue",
        [
            ("Champions", "rewards", 10, 1000),
            ("Loyal", "rewards", 20, 509),
            ("New / Promising", "none", 20, 500),
            ("Needs Attention", "none", 20, 800),
            ("At Risk", "markdown", 20, 1500),
            ("Lost", "markdown", 10, 300),
        ],
    ),
    "rfm_migration": Case(
        [
            sale(by="A", on="2023-12-31"),
            sale(by="B", on="2024-01-01"),
            sale(by="C", on="2024-01-02"),
            sale(by="A", on="2025-06-01"),
        ],
        "year from_segment to_segment customers from_share_pct",
        [
            (2023, "None", "Lost", 1, 100),
            (2024, "Lost", "Lost", 1, 100),
            (2024, "None", "Lost", 1, 50),
            (2024, "None", "Loyal", 1, 50),
            (2025, "Lost", "Lost", 1, 50),
            (2025, "Lost", "Loyal", 1, 50),
            (2025, "Loyal", "Lost", 1, 100),
        ],
    ),
    "region_channel_profit": Case(
        [
            sale(),
            sale(store_id="S3"),
            sale(cost=90, store_id="S7"),
            without_profit(sales_channel=None),
        ],
        "region sales_channel margin_pct profit_rank",
        [
            ("North", "Online", 40, 1),
            ("Île-du-Sud", "Online", 40, 1),
            (None, "Online", 10, 3),
            ("North", None, None, None),
        ],
    ),
    "profit_drilldown": Case(
        [sale(), sale(store_id="S2"), sale(store_id="S7", on="2024-04-01")],
        "geo_level region store_id transactions orders customers",
        [
            ("all", None, None, 3, 2, 1),
            ("country", None, None, 3, 2, 1),
            ("region", "North", None, 2, 1, 1),
            ("region", None, None, 1, 1, 1),
            ("store", "North", "S1", 1, 1, 1),
            ("store", "North", "S2", 1, 1, 1),
            ("store", None, "S7", 1, 1, 1),
        ],
        where="time_level = 'year'",
    ),
    "top_bottom_products": Case(
        [
            sale(cost=cost, of=name)
            for name, cost in zip("ABCDEFG", (1, 2, 3, 4, 5, 5, 7))
        ],
        "side product_id profit_rank",
        [
            *zip(["top"] * 6, "ABCDEF", (1, 2, 3, 4, 5, 5)),
            *zip(["bottom"] * 5, "GFEDC", (1, 2, 2, 4, 5)),
        ],
    ),
    "representative_performance": Case(
        [
            sale(sales_representative="Bo", return_flag="Yes"),
            sale(discount=20),
            sale(sales_representative="bo"),
            without_profit(sales_representative="Cy"),
        ],
        "sales_representative discount_vs_store return_rate_pct profit_rank",
        [("Bo", -5, 100, 1), ("bo", -5, 0, 1), ("Cy", -5, 0, None)],
    ),
    "hourly_trading_pattern": Case(
        [
            sale(on="2024-03-03", order_time="23:59:59"),
            sale(order_time="24:00:00"),
            sale(on="2024-03-04", order_time="00:00:00"),
            sale(on="2024-03-04", order_time="00:59:59"),
        ],
        "weekday_num hour channel_share_pct",
        [(7, 23, 25), (1, 0, 50), (2, None, 25)],
    ),
    "daily_sales_calendar": Case(
        [sale(), sale(), cancelled(on="2024-03-06")],
        "full_date transactions orders net_revenue",
        [(date(2024, 3, 5), 2, 1, 200), (date(2024, 3, 6), 0, 0, 0)],
        where="date_key IN (20240305, 20240306)",
    ),
    "delivery_days_outcomes": Case(
        [
            *[
                sale(delivery_days=days)
                for days in ("-1", "0", "0.5", "2", "2.01", "10", "10.01")
            ],
            cancelled(delivery_days="0", return_flag="Yes"),
            sale(delivery_days="5", return_flag="Yes"),
        ],
        "lead_band transactions cancel_rate_pct return_rate_pct",
        [
            ("unknown", 1, 0, 0),
            ("0", 2, 50, 0),
            ("1-2", 2, 0, 0),
            ("3-5", 2, 0, 50),
            ("6-10", 1, 0, 0),
            ("11+", 1, 0, 0),
        ],
    ),
    "delivery_rating_correlation": Case(
        [
            sale(delivery_days=days, customer_rating=rating, shipping_method=method)
            for method, days, rating in [
                ("Standard", "0", "5"),
                ("Standard", "60", "2"),
                ("Standard", "61", "5"),
                ("Standard", None, "5"),
                ("Standard", "9", "6"),
                ("Express", "1", "1"),
                ("Express", "2", "1"),
                ("Pickup", "0", "1"),
                ("Pickup", "0", "5"),
            ]
        ],
        "shipping_method rated_lines correlation stars_per_day",
        [
            ("Standard", 2, -1, -0.05),
            ("Express", 2, None, 0),
            ("Pickup", 2, None, None),
        ],
    ),
    "return_reasons": Case(
        [
            *[
                sale(return_flag="Yes", return_reason=reason)
                for reason in (None, "", " too BIG", "Too Big", "d", "c", "b", "a")
            ],
            sale(return_reason="d"),
        ],
        "position reason share_pct",
        [
            (1, "Too Big", 25),
            (2, "Unknown", 25),
            (3, "A", 12.5),
            (4, "B", 12.5),
            (5, "C", 12.5),
        ],
    ),
    "product_bundles": Case(
        [
            sale(by=f"C{number}", of=product)
            for number, basket in enumerate(["ABC", "ABCC", "AB", "A", "D", "D"])
            for product in basket
        ],
        "product_id companion_id together confidence lift",
        [("A", "B", 3, 0.75, 1.5), ("B", "A", 3, 1, 1.5)],
    ),
    "frequent_baskets": Case(
        [
            sale(by=f"C{number}", of=product)
            for number, basket in enumerate(["ABCD", "ABCD", "CBA", "AB"])
            for product in basket
        ],
        "products orders support lift",
        [
            ("A,B", 4, 1, 1),
            ("A,C", 3, 0.75, 1),
            ("B,C", 3, 0.75, 1),
            ("A,B,C", 3, 0.75, 1),
        ],
    ),
    "v_category_performance": Case(
        [
            sale(),
            sale(of="P2", product_category="Toys"),
            sale(800, cost=799, of="P3", product_name=None),
            without_profit(of="P4", product_category="Attic"),
        ],
        "product_category profit_margin_pct share_of_total_profit_pct profit_rank",
        [
            ("Attic", None, None, 1),
            ("Kitchen", 40, 49.38, 2),
            ("Toys", 40, 49.38, 2),
            (None, 0.13, 1.23, 4),
        ],
    ),
    "v_product_performance": Case(
        [
            sale(of="A"),
            sale(of="B"),
            without_profit(of="C"),
            sale(cost=99, of="D", product_name=None),
        ],
        "product_id profit_rank_desc profit_rank_asc rank_in_category",
        [("C", 1, 4, 1), ("A", 2, 2, 2), ("B", 2, 2, 2), ("D", 4, 1, 1)],
    ),
    "v_discount_impact": Case(
        [
            sale(cost=100),
            sale(cost="100.01"),
            without_profit(units=2),
            sale(discount=5),
        ],
        "discount_percentage avg_units_per_txn avg_profit_per_txn loss_making_pct",
        [(0, 1.33, -0.01, 33.33), (5, 1, 35, 0)],
    ),
    "v_payment_mix": Case(
        [
            sale(payment_method="DebitCard"),
            sale("100.01", payment_method=" debit card"),
            sale(payment_method=None, sales_channel=None),
            cancelled(),
        ],
        "payment_method sales_channel pct_of_transactions avg_transaction_value",
        [("Debit Card", "Online", 66.67, 100.01), ("Unknown", None, 33.33, 100)],
    ),
}


def normalise_rows(rows) -> list[tuple]:
    def normalise_value(value):
        return (
            round(float(value), 9) + 0.0
            if isinstance(value, int | float | Decimal)
            else value
        )

    return sorted((tuple(map(normalise_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name: str) -> list:
        case = CASES[name]
        lines = [
            make_line(f"T{number}", **fields)
            for number, fields in enumerate(case.lines)
        ]
        result = all_queries()[name](
            spark.newSession(), create_data_dir(cases_dir / name, lines)
        )
        return result.filter(case.where).select(*case.columns.split()).collect()

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, request, name):
    assert normalise_rows(results[request.node.name].result()) == normalise_rows(
        CASES[name].rows
    )
