"""Test approximate queries against exact counts and ranks."""

import math
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from tests.comparing import run_reference_sql
from tillhouse.estimates import queries
from tillhouse.estimates.heavy_hitters import WATCHED_COLUMNS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def net_lines(data_dir) -> pd.DataFrame:
    return (
        run_reference_sql("net_lines", data_dir).drop_columns("order_key").to_pandas()
    )


def test_active_customers_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir, net_lines
):
    exact = {}
    for rolled_up in (
        {},
        {"store_id": ""},
        {"year_month": ""},
        {"store_id": "", "year_month": ""},
    ):
        lines = net_lines[["store_id", "year_month", "customer_id", "date_key"]].assign(
            **rolled_up
        )
        for key, group in lines.groupby(["store_id", "year_month"]):
            cube_key = tuple(
                None if name in rolled_up else value for name, value in zip(lines, key)
            )
            exact[cube_key] = (
                len(group),
                group.customer_id.nunique(),
                len(group.drop_duplicates()),
            )

    rows = queries.approx_active_customers(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        transactions, customers, orders = exact[row.store_id, row.year_month]
        assert row.transactions == transactions
        assert (row.customers, row.orders) == pytest.approx(
            (customers, orders), rel=0.05, abs=2
        )


def test_order_value_percentile_rank_error_is_within_half_percent(
    spark, data_dir, net_lines
):
    orders = net_lines.groupby(
        ["year_month", "customer_id", "date_key"]
    ).sales_amount.sum()
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * net_lines.year_month.nunique()
    for row in rows:
        values = sorted(map(float, orders[row.year_month]))
        quantile = row.percentile / 100
        min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
        max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
        assert row.orders == len(values)
        assert values[min_rank - 1] <= row.order_value <= values[max_rank - 1]


def test_approx_rfm_quintiles_are_consistent_and_balanced(spark, data_dir):
    scored_df = queries.approx_rfm_scores(spark, data_dir)
    rows = scored_df.collect()
    exact = run_reference_sql("v_customer_rfm", data_dir).select(scored_df.columns[:4])
    assert {row[:4] for row in rows} == {
        tuple(row.values()) for row in exact.to_pylist()
    }

    measures = {
        "r_score": [-row.recency_days for row in rows],
        "f_score": [row.frequency for row in rows],
        "m_score": [math.inf if row.monetary is None else row.monetary for row in rows],
    }
    for name, values in measures.items():
        sorted_values, scores = sorted(values), sorted(
            {(v, row[name]) for v, row in zip(values, rows)}
        )
        assert len(scores) == len(set(values))
        assert [score for _, score in scores] == sorted(score for _, score in scores)
        for value, score in scores:
            assert bisect_left(sorted_values, value) / len(rows) <= score / 5 + 0.01
            assert (
                bisect_right(sorted_values, value) / len(rows) >= (score - 1) / 5 - 0.01
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    raw = pd.read_parquet(f"{data_dir}/pos_lines.parquet")
    assert sorted(queries.approx_heavy_hitters(spark, data_dir).collect()) == sorted(
        (name, value, count, len(raw))
        for name in WATCHED_COLUMNS
        for value, count in raw[name].value_counts().items()
        if 100 * count >= len(raw)
    )
