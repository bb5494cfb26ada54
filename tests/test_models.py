"""Tests for the models using holdout data, NumPy references and synthetic ground truth."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.building import (
    make_messy_lines,
    create_data_dir,
    make_line,
    make_money_fields,
)
from tests.comparing import run_reference_sql
from tillhouse.analysis.queries import delivery_rating_correlation
from tillhouse.models import queries, repeat_purchase, return_risk
from tillhouse.models.recommendations import PRIOR_PURCHASES
from tillhouse.warehouse.star import ExtractStar


def area_under_curve(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def collect_column_by_key(df, column: str, *key_cols: str) -> dict:
    return {tuple(row[:-1]): row[-1] for row in df.select(*key_cols, column).collect()}


@pytest.fixture(scope="module")
def two_futures(tmp_path_factory) -> list[str]:
    """Create two data directories with the same messy history but different Q4 2025 sales."""
    history = [
        row
        for row in make_messy_lines(500)
        if not (row["order_date"] or "").startswith("2025-1")
    ]
    holdouts = [
        [
            make_line(
                "late",
                customer_id="C1",
                order_date="2025-11-01",
                **make_money_fields(1, "10.00"),
            )
        ],
        [
            make_line(
                "late",
                customer_id="C2",
                order_date="2025-11-01",
                return_flag="Yes",
                **make_money_fields(9, "10.00"),
            )
        ],
    ]
    return [
        create_data_dir(tmp_path_factory.mktemp("future"), history + holdout)
        for holdout in holdouts
    ]


@pytest.mark.parametrize(
    "query, column, key",
    [
        (queries.return_risk_model, "return_probability", ["transaction_id"]),
        (queries.repeat_purchase_model, "repeat_probability", ["customer_id"]),
        (queries.demand_forecast, "forecast_units", ["product_category", "month"]),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, two_futures, query, column, key
):
    first, second = (
        collect_column_by_key(query(spark, data_dir), column, *key)
        for data_dir in two_futures
    )
    assert first and all(0 <= value < np.inf for value in first.values())
    assert first == pytest.approx(second, abs=1e-9)


def test_return_risk_holdout_metrics_and_saved_model_scores(
    spark, sample_dir, tmp_path
):
    scored = queries.return_risk_model(spark, sample_dir, str(tmp_path)).toPandas()
    assert area_under_curve(scored.is_returned, scored.return_probability) >= 0.65
    assert scored.return_probability.mean() == pytest.approx(
        scored.is_returned.mean(), rel=0.25
    )

    model = PipelineModel.load(str(tmp_path / "return_risk_model"))
    features = return_risk.checkout_features(ExtractStar(spark, sample_dir)).where(
        "year = 2025"
    )
    rescored = scored.merge(
        return_risk.score(model, features).toPandas(), on="transaction_id"
    )
    assert len(rescored) == len(scored)
    assert np.allclose(rescored.return_probability_x, rescored.return_probability_y)


def test_repeat_purchase_holdout_metrics_and_saved_model_scores(
    spark, sample_dir, sample_net_lines, tmp_path
):
    scored = queries.repeat_purchase_model(spark, sample_dir, str(tmp_path)).toPandas()
    scored = scored.set_index("customer_id").sort_index()
    before_cutoff = sample_net_lines.date_key < 20250701
    past_orders = (
        sample_net_lines[before_cutoff].groupby("customer_id").date_key.nunique()
    )
    assert scored.past_orders.to_dict() == past_orders.to_dict()
    assert list(scored.bought_again) == list(
        scored.index.isin(sample_net_lines[~before_cutoff].customer_id)
    )
    assert area_under_curve(scored.bought_again, scored.repeat_probability) >= 0.80
    assert scored.repeat_probability.mean() == pytest.approx(
        scored.bought_again.mean(), rel=0.25
    )

    model = PipelineModel.load(str(tmp_path / "repeat_purchase_model"))
    orders = repeat_purchase.order_days(ExtractStar(spark, sample_dir))
    rescored = (
        repeat_purchase.score(model, orders, date(2025, 7, 1))
        .orderBy("customer_id")
        .toPandas()
    )
    assert np.allclose(rescored.repeat_probability, scored.repeat_probability)


def test_forecast_outperforms_prior_year_mean_baseline(
    spark, sample_dir, sample_net_lines
):
    sales = sample_net_lines[sample_net_lines.quantity > 0]
    forecast = queries.demand_forecast(spark, sample_dir).toPandas()
    assert len(forecast) == 12 * sales.product_category.nunique()
    units = sales.groupby(["year", "product_category"]).quantity.sum()
    assert forecast.actual_units.sum() == units[2025].sum()
    baseline = forecast.product_category.map(units[2024] / 12)
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert error <= 0.9 * (baseline - forecast.actual_units).abs().sum()


def test_forecast_handles_single_historical_sale(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, [make_line("T1", order_date="2022-12-01")])
    forecast = queries.demand_forecast(spark, data_dir).collect()
    assert sorted(row.month for row in forecast) == list(range(1, 13))
    assert all(
        row.actual_units == 0 and 0 <= row.forecast_units < 2 for row in forecast
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_rating_coefficients_match_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    columns = ["delivery_days", "discount_percentage", "is_returned", "customer_rating"]
    lines = (
        run_reference_sql("net_lines", data_dir)
        .select(["product_category", *columns])
        .to_pandas()
    )
    lines = lines.astype(dict.fromkeys(columns, float)).query(
        "1 <= customer_rating <= 5 and 0 <= delivery_days <= 60 and 0 <= discount_percentage <= 30"
    )
    expected = {}
    for category, group in lines.groupby("product_category", dropna=False):
        if len(group) >= 30:
            design = np.c_[np.ones(len(group)), group[columns[:3]]]
            ratings = group.customer_rating
            coefficients, (residual_ss,), *_ = np.linalg.lstsq(design, ratings)
            r_squared = 1 - residual_ss / ((ratings - ratings.mean()) ** 2).sum()
            name = None if pd.isna(category) else category
            expected[name] = pytest.approx(
                [len(group), *coefficients, r_squared], abs=1e-9
            )
    fits = queries.rating_drivers(spark, data_dir).collect()
    assert {category: stats for category, *stats in fits} == expected


def test_rating_coefficients_are_null_for_collinear_features(spark, tmp_path):
    def make_rated_line(
        category: str, index: int, days: int, returned: bool, rating: int
    ) -> dict:
        return make_line(
            f"{category}{index}",
            product_id=category,
            product_category=category,
            delivery_days=str(days),
            return_flag="Yes" if returned else "No",
            customer_rating=str(rating),
            **make_money_fields(1, "10.00", 5 * (index % 7)),
        )

    lines = [
        *[make_rated_line("Kept", n, n % 4, False, 1 + n % 5) for n in range(40)],
        *[
            make_rated_line("Tied", n, 3 * (n % 7) + 1, n % 3 == 0, 1 + n % 5)
            for n in range(40)
        ],
        *[make_rated_line("Flat", n, n % 4, n % 3 == 0, 4) for n in range(40)],
    ]
    rows = queries.rating_drivers(spark, create_data_dir(tmp_path, lines)).collect()
    fits = {category: stats for category, _, *stats in rows}
    assert fits == {"Kept": [None] * 5, "Tied": [None] * 5, "Flat": [4, 0, 0, 0, None]}


def test_clusters_converge_with_low_inertia(spark, sample_dir):
    customers = queries.customer_clusters(spark, sample_dir).toPandas()
    spend = customers.monetary.astype(float).fillna(0).clip(lower=0)
    points = np.c_[
        customers.recency_days,
        np.log(customers.frequency),
        np.log1p(spend),
        customers.avg_discount_pct,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), customers.cluster].sum()
        <= 0.38 * (points**2).sum()
    )


def test_identical_customers_share_a_cluster(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, [make_line(name, customer_id=name) for name in "abc"]
    )
    assert [
        row.cluster for row in queries.customer_clusters(spark, data_dir).collect()
    ] == [0, 0, 0]


def test_recommendations_outperform_popularity_baseline(
    spark, sample_dir, sample_net_lines
):
    pairs = sample_net_lines.groupby(sample_net_lines.year < 2025)[
        ["customer_id", "product_id"]
    ]
    train, holdout = (
        set(pairs.get_group(is_train).itertuples(index=False, name=None))
        for is_train in (True, False)
    )
    buyer_counts = pd.Series([product for _, product in train]).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train}
        for product in [item for item in best_sellers if (customer, item) not in train][
            :5
        ]
    }
    recommended = queries.product_recommendations(spark, sample_dir).select(
        "customer_id", "product_id"
    )
    recommended = set(map(tuple, recommended.collect()))
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) >= 1.1 * len(baseline & holdout)


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    columns = ["customer_id", "product_id", "product_category"]
    history = (
        run_reference_sql("net_lines", awkward_dir)
        .select([*columns, "year"])
        .to_pandas()
    )
    purchases = (
        history[history.year < 2025][columns].fillna("no category").drop_duplicates()
    )
    products = (
        purchases.groupby(["product_id", "product_category"])
        .size()
        .reset_index(name="buyers")
    )
    category_share = products.buyers / products.groupby(
        "product_category"
    ).buyers.transform("sum")

    recommended = (
        queries.product_recommendations(spark, awkward_dir)
        .orderBy("position")
        .toPandas()
    )
    for customer, group in purchases.groupby("customer_id"):
        category_counts = products.product_category.map(
            group.product_category.value_counts()
        ).fillna(0)
        scores = (
            category_counts * category_share
            + PRIOR_PURCHASES * products.buyers / len(purchases)
        )
        top_scores = scores[~products.product_id.isin(group.product_id)].nlargest(5)
        assert list(
            recommended[recommended.customer_id == customer].score
        ) == pytest.approx(list(top_scores))


def test_promotion_without_uplift_has_negative_incremental_profit(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(365)]
    lines = [
        make_line(
            f"{day} {i}",
            order_date=str(day),
            **make_money_fields(1, "100.00", 20 if day.month > 10 else 0, "60"),
        )
        for day in days
        for i in range(2 if day.month > 10 else 1)
    ]
    (row,) = queries.promotion_incremental_profit(
        spark, create_data_dir(tmp_path, lines)
    ).collect()
    assert (row.actual_profit, row.profit_without_promotions) == (122 * 20, 122 * 40)
    assert row.incremental_profit == row.if_traffic_seasonal == -122 * 20
    assert row.if_traffic_promoted == 122 * 20 - 61 * 40


def test_traffic_and_unit_uplift_are_attributed_to_promotion(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(365)]
    discounted = make_money_fields(4, "100.00", 20, "60")
    full_price = make_money_fields(1, "100.00", 0, "60")
    daily_sales_by_month = {
        7: [discounted] * 2,
        11: [discounted] * 4,
        12: [discounted] * 4,
    }
    lines = [
        make_line(f"{day} {i}", order_date=str(day), **money_fields)
        for day in days
        for i, money_fields in enumerate(
            daily_sales_by_month.get(day.month, [full_price])
        )
    ]
    (row,) = queries.promotion_incremental_profit(
        spark, create_data_dir(tmp_path, lines)
    ).collect()
    assert row.traffic_drawn_in_pct == pytest.approx(50)
    assert row.incremental_profit == 244 * 4 * 20 - 122 * 40


def test_promotion_estimate_is_within_scenario_bounds(spark, awkward_dir):
    for row in queries.promotion_incremental_profit(spark, awkward_dir).collect():
        low, high = sorted([row.if_traffic_seasonal, row.if_traffic_promoted])
        assert low - Decimal("0.01") <= row.incremental_profit <= high + Decimal("0.01")


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_promotion_estimate_reconciles_with_holiday_profit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimate = queries.promotion_incremental_profit(spark, data_dir)
    profits = dict(estimate.groupBy("year").sum("actual_profit").collect())
    for row in run_reference_sql("q4_margin_comparison", data_dir).to_pylist():
        assert float(profits[row["year"]]) == pytest.approx(
            2 * row["peak_monthly_profit"], 1e-12
        )


def test_category_without_october_sales_falls_back_to_chain_baseline(spark, tmp_path):
    toy = {"product_id": "P2", "product_category": "Toys", "order_date": "2023-12-01"}
    lines = [
        make_line(
            "T1", order_date="2023-10-01", **make_money_fields(1, "100.00", 5, "60")
        ),
        make_line("T2", **toy, **make_money_fields(1, "100.00", 20, "60")),
        make_line(
            "T3",
            **toy,
            **make_money_fields(1, "100.00", 20, "60")
            | {"sales_amount": "7", "profit": "3"},
        ),
    ]
    (row,) = queries.promotion_incremental_profit(
        spark, create_data_dir(tmp_path, lines)
    ).collect()
    assert (row.product_category, row.baseline, row.usual_discount_pct) == (
        "Toys",
        "chain",
        5,
    )
    assert (row.actual_profit, row.profit_without_promotions) == (20 + 3, 35 + 3)


def make_elastic_sales(
    product_id: str, stock: int | None, cost: str, **fields: str
) -> list[dict]:
    """Build sales lines with a price elasticity of -2 and about 32 units a month at list price."""
    return [
        make_line(
            f"{product_id} {discount} {fields}",
            product_id=product_id,
            inventory_level=stock and str(stock),
            **make_money_fields(units, "100.00", discount, cost),
            **fields,
        )
        for discount, units in ((0, 16), (20, 25))
    ]


def collect_recommendations(spark, data_dir: str, month: str) -> dict:
    plan = queries.markdown_plan(spark, data_dir).where(f"year_month = '{month}'")
    return {
        row.product_id: (row.recommended_discount, row.reason) for row in plan.collect()
    }


def test_markdowns_target_slow_moving_stock_and_respect_margin_floor(spark, tmp_path):
    lines = [
        *make_elastic_sales("a little slow", 700, "50"),
        *make_elastic_sales("very slow", 2000, "71.40"),
        *make_elastic_sales("no margin", 1500, "90"),
        *make_elastic_sales("on the floor", 1500, "84"),
        *make_elastic_sales("unknown", None, "50"),
        *[
            sale
            for i in range(8)
            for sale in make_elastic_sales(f"quick {i}", 10, "50")
        ],
        *make_elastic_sales("slow toy", 210, "50", product_category="Toys"),
        *make_elastic_sales("quick toy", 1, "50", product_category="Toys"),
        *make_elastic_sales(
            "forgotten", 40, "50", product_category="Attic", order_date="2022-06-01"
        ),
    ]
    april_plan = collect_recommendations(
        spark, create_data_dir(tmp_path / "to march", lines), "2024-04"
    )
    assert april_plan["quick 0"] == (0, "not_slow")
    assert april_plan["slow toy"] == (5, "clears_stock")
    assert april_plan["a little slow"] == (10, "reaches_category_pace")
    assert april_plan["very slow"] == (15, "deepest_affordable")
    assert april_plan["forgotten"] == (30, "not_selling")
    assert april_plan["on the floor"] == (0, "no_room_above_floor")
    assert april_plan["no margin"] == (0, "below_floor_at_list_price")
    assert april_plan["unknown"] == (0, "stock_unknown")

    sold_out = {
        "order_date": "2024-04-02",
        "inventory_level": "0",
        **make_money_fields(900, "5.00", 30, "4"),
    }
    lines += [
        make_line(f"{name} april", product_id=name, **sold_out) for name in april_plan
    ]
    assert (
        collect_recommendations(
            spark, create_data_dir(tmp_path / "to april", lines), "2024-04"
        )
        == april_plan
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_markdown_plan_covers_all_products_with_valid_margins_and_reasons(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    plan = queries.markdown_plan(spark, data_dir).toPandas()
    marked_down = plan[plan.recommended_discount > 0]
    assert not plan.duplicated(["product_id", "year_month"]).any()
    assert len(marked_down) > 0 and marked_down.is_slow.all()
    assert (marked_down.expected_margin_pct >= 16).all()

    sold_product_ids = set(
        run_reference_sql("fact_sales", data_dir)["product_id"].to_pylist()
    )
    assert (
        set(plan[plan.year_month == plan.year_month.max()].product_id)
        == sold_product_ids
    )
    assert plan[(plan.stock > 0) & (plan.expected_units == 0)].is_slow.all()
    assert (plan[plan.reason == "clears_stock"].expected_cover <= 6).all()
    still_slow = plan[plan.reason == "deepest_affordable"]
    assert (still_slow.expected_cover > still_slow.target_cover).all()


def test_constant_column_is_treated_as_zero_variance(as_at_scale, tmp_path):
    """Floating-point rounding makes a constant column's mean differ slightly across partitions."""
    lines = [
        make_line(
            f"{days} {i}",
            product_id=days,
            product_category=days,
            shipping_method=days,
            delivery_days=days,
            customer_rating=str(1 + i % 5),
            return_flag="No" if i % 3 else "Yes",
            **make_money_fields(1, "10.00", 5 * (i % 7)),
        )
        for days in [f"{tenths / 10}" for tenths in range(1, 40)]
        for i in range(98)
    ]
    data_dir = create_data_dir(tmp_path, lines)
    correlations = delivery_rating_correlation(as_at_scale, data_dir)
    assert set(correlations.select("correlation", "stars_per_day").collect()) == {
        (None, None)
    }
    fits = queries.rating_drivers(as_at_scale, data_dir)
    assert {row.per_delivery_day for row in fits.collect()} == {None}
