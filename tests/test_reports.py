"""Tests for report and audit business rules using small synthetic datasets."""

from datetime import date, timedelta

from tests.building import create_data_dir, make_line, make_money_fields
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports


def test_orders_count_distinct_customer_days_overall_and_per_store(spark, tmp_path):
    lines = [
        make_line("T1", order_id="A"),
        make_line("T2", order_id="B", store_id="S2"),
    ]
    data_dir = create_data_dir(tmp_path, lines)
    assert [
        row.orders for row in reports.v_monthly_kpis(spark, data_dir).collect()
    ] == [1]
    stores = reports.v_store_region_performance(spark, data_dir)
    assert stores.select("orders", "profit_rank").collect() == [(1, 1), (1, 1)]


def test_revenue_growth_skips_months_without_sales(spark, tmp_path):
    lines = [
        make_line("T1", order_date="2024-01-10", **make_money_fields(1, "80.00")),
        make_line("T2", order_date="2024-02-10", order_status="Cancelled"),
        make_line(
            "T3",
            order_date="2024-03-10",
            order_status="Returned",
            **make_money_fields(1, "80.10"),
        ),
    ]
    monthly_kpis = reports.v_monthly_kpis(
        spark, create_data_dir(tmp_path, lines)
    ).orderBy("month")
    actual = monthly_kpis.selectExpr(
        "month", "string(revenue_mom_pct)", "string(revenue_ytd)"
    )
    assert actual.collect() == [(1, None, "80.00"), (3, "0.13", "160.10")]


def test_cancelled_return_counts_by_region_but_not_by_shipping_method(spark, tmp_path):
    lines = [
        make_line("T1"),
        make_line("T2", order_status="Cancelled", return_flag="Yes"),
    ]
    data_dir = create_data_dir(tmp_path, lines)
    assert reports.v_return_cancel_rates(spark, data_dir).first().return_rate_pct == 100
    assert reports.v_delivery_performance(spark, data_dir).first().return_rate_pct == 0


def test_recency_is_relative_to_latest_order_date_including_cancelled(spark, tmp_path):
    lines = [
        make_line("T1", order_date="2024-03-05"),
        make_line(
            "T2", order_date="2024-03-15", customer_id="C2", order_status="Cancelled"
        ),
    ]
    customers = reports.v_customer_rfm(spark, create_data_dir(tmp_path, lines))
    assert customers.select("customer_id", "recency_days").collect() == [("C1", 10)]


def test_day_without_sales_is_flagged_as_anomaly(spark, tmp_path):
    days = [
        date(2024, 1, 1) + timedelta(days=offset)
        for offset in range(32)
        if offset != 30
    ]
    lines = [
        make_line(
            str(day),
            order_date=str(day),
            **make_money_fields(1, f"{100 + day.day % 2}.00"),
        )
        for day in days
    ]
    anomalies = quality.daily_revenue_anomalies(spark, create_data_dir(tmp_path, lines))
    assert anomalies.select("full_date", "net_revenue").collect() == [
        (date(2024, 1, 31), 0)
    ]


def test_audits_report_zeros_for_empty_extract(spark, tmp_path):
    data_dir = create_data_dir(tmp_path)
    log = quality.data_quality_log(spark, data_dir).collect()
    assert [row.rows_affected for row in log] == [0] * 15
    assert quality.post_clean_checks(spark, data_dir).collect() == [(0, 0, 0, 0, None)]
    profile = quality.column_profile(spark, data_dir).drop("column_name").collect()
    assert profile == [(0, 0, 0, 0, None, None, 0)] * 36
