"""Denormalized extract of facts and dimension attributes, for BI tools that cannot join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillhouse.sources.folder import TableFolder
from tillhouse.warehouse.star import Star

DATE_COLUMNS = ("full_date", "year", "year_month", "is_weekend")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "age_band", "latest_segment")
PRODUCT_COLUMNS = ("product_id", *PRODUCT_ATTRIBUTES)
STORE_COLUMNS = ("store_id", *STORE_ATTRIBUTES)
LINE_COLUMNS = (
    "sales_channel",
    "quantity",
    "discount_percentage",
    "sales_amount",
    "profit",
    "is_returned",
    "is_net_revenue",
)
EXTRACT_COLUMNS = (
    "transaction_id",
    *DATE_COLUMNS,
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
    *STORE_COLUMNS,
    *LINE_COLUMNS,
)


def flat_extract(star: Star) -> DataFrame:
    """Join all fact rows, including cancelled ones, to the attributes of the four dimensions."""
    facts = star.facts(
        F.col("order_date").alias("full_date"),
        "customer_id",
        "product_id",
        "store_id",
        *LINE_COLUMNS,
    )
    facts = star.with_attributes(facts, *EXTRACT_COLUMNS)
    dim_date = F.broadcast(star.dim_date.select(*DATE_COLUMNS))
    return facts.join(dim_date, "full_date").select(*EXTRACT_COLUMNS)


def write_flat_extract(star: Star, folder: TableFolder) -> DataFrame:
    """Write the extract partitioned by year, so that each year can be imported separately."""
    extract = folder.write("flat_extract", flat_extract(star), partition_by=["year"])
    return extract.select(*EXTRACT_COLUMNS)
