"""Publish the nine reports as SQL views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import money
from tillhouse.operators.rows import union_all
from tillhouse.reports import fulfilment, products, rfm, sales
from tillhouse.session import run_in_parallel
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import StoredStar

VIEWS = {
    "v_monthly_kpis": sales.monthly_kpis,
    "v_category_performance": products.category_performance,
    "v_product_performance": products.product_performance,
    "v_store_region_performance": sales.store_region_performance,
    "v_discount_impact": sales.discount_impact,
    "v_customer_rfm": rfm.customer_rfm,
    "v_return_cancel_rates": fulfilment.return_cancel_rates,
    "v_payment_mix": sales.payment_mix,
    "v_delivery_performance": fulfilment.delivery_performance,
}

# Each view's key columns, followed by its primary measure.
_HEADLINE_COLUMNS = {
    "v_monthly_kpis": ("month_start", "net_revenue"),
    "v_category_performance": (
        "product_category",
        "product_subcategory",
        "net_revenue",
    ),
    "v_product_performance": ("product_id", "net_revenue"),
    "v_store_region_performance": ("store_id", "net_revenue"),
    "v_discount_impact": ("discount_percentage", "net_revenue"),
    "v_customer_rfm": ("customer_id", "monetary"),
    "v_return_cancel_rates": (
        "product_category",
        "country",
        "region",
        "returned_revenue",
    ),
    "v_payment_mix": ("payment_method", "sales_channel", "net_revenue"),
    "v_delivery_performance": ("shipping_method", "avg_delivery_days"),
}


def publish_views(star: StoredStar) -> None:
    """Create or replace the nine temporary views. Call again to pick up new data."""

    def publish(name: str) -> None:
        VIEWS[name](star).createOrReplaceTempView(name)

    run_in_parallel(star.folder.spark, *[partial(publish, name) for name in VIEWS])


def materialize_views(folder: TableFolder, database: str | None = None) -> None:
    """Materialize the published views for dashboards outside this session.

    Each view is written to a table of the same name in ``folder``, so dashboards never scan the
    fact table. If ``database`` is given, a permanent catalog view is also created over each table.
    """
    spark = folder.spark
    run_in_parallel(
        spark, *[partial(folder.write, name, spark.table(name)) for name in VIEWS]
    )
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        for name in VIEWS:
            view = f"{_quoted(database)}.{name}"
            table = f"parquet.{_quoted(folder.path(name))}"
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Query each published view by name and return its ``view_name`` and ``row_count``."""
    return union_all(
        spark.table(name).agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in VIEWS
    )


def view_headlines(spark: SparkSession) -> DataFrame:
    """Union all published views, projecting rows to up to three string keys and one ``measure``."""

    def project_view(name: str) -> DataFrame:
        *keys, measure = _HEADLINE_COLUMNS[name]
        padded = [*map(F.col, keys), F.lit(None), F.lit(None)][:3]
        key_cols = [
            key.cast("string").alias(f"key_{n}")
            for n, key in enumerate(padded, start=1)
        ]
        view_name = F.lit(name).alias("view_name")
        return spark.table(name).select(
            view_name, *key_cols, money(measure).alias("measure")
        )

    return union_all(map(project_view, VIEWS))
