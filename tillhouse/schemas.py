"""Schemas for the input and published tables."""

# Columns of a point-of-sale (POS) line, in export order.
RAW_COLUMNS = (
    "transaction_id",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_age",
    "customer_gender",
    "customer_segment",
    "order_date",
    "order_time",
    "sales_channel",
    "store_id",
    "store_name",
    "country",
    "region",
    "city",
    "product_id",
    "product_name",
    "product_category",
    "product_subcategory",
    "quantity",
    "unit_price",
    "discount_percentage",
    "sales_amount",
    "cost_amount",
    "profit",
    "payment_method",
    "order_status",
    "shipping_method",
    "delivery_days",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    "customer_rating",
    "inventory_level",
    "order_year",
)

# Target types for parsing the date, time and numeric fields.
FIELD_TYPES = {
    "customer_age": "int",
    "order_date": "date",
    "order_time": "time",
    "order_year": "int",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "discount_percentage": "decimal(6,2)",
    "sales_amount": "decimal(12,2)",
    "cost_amount": "decimal(12,2)",
    "profit": "decimal(12,2)",
    "delivery_days": "decimal(6,2)",
    "customer_rating": "decimal(4,2)",
    "inventory_level": "int",
}

# Categorical columns whose spelling variants differ only in case and leading or trailing spaces.
LABEL_COLUMNS = (
    "customer_segment",
    "sales_channel",
    "city",
    "order_status",
    "shipping_method",
    "return_flag",
    "return_reason",
)

FLAG_COLUMNS = (
    "is_unresolved_amount",
    "is_cancelled",
    "is_returned",
    "status_return_mismatch",
    "is_net_revenue",
)

CLEAN_COLUMNS = (
    "transaction_id",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_gender",
    "customer_segment",
    "customer_age",
    "order_date",
    "order_time",
    "order_year",
    "sales_channel",
    "store_id",
    "store_name",
    "country",
    "region",
    "city",
    "product_id",
    "product_name",
    "product_category",
    "product_subcategory",
    "quantity",
    "unit_price",
    "discount_percentage",
    "sales_amount",
    "cost_amount",
    "profit",
    "payment_method",
    "order_status",
    "shipping_method",
    "delivery_days",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    "customer_rating",
    "inventory_level",
    *FLAG_COLUMNS,
)

FACT_COLUMNS = (
    "transaction_id",
    "order_id",
    "date_key",
    "customer_id",
    "product_id",
    "store_id",
    "order_time",
    "quantity",
    "unit_price",
    "discount_percentage",
    "sales_amount",
    "cost_amount",
    "profit",
    "delivery_days",
    "customer_rating",
    "inventory_level",
    "sales_channel",
    "payment_method",
    "order_status",
    "shipping_method",
    "return_flag",
    "return_reason",
    "sales_representative",
    "promotion_code",
    *FLAG_COLUMNS,
)

PRODUCT_ATTRIBUTES = ("product_name", "product_category", "product_subcategory")
STORE_ATTRIBUTES = ("store_name", "country", "region", "city")
CUSTOMER_IDENTITY = ("customer_name", "customer_gender", "customer_age")
CUSTOMER_ATTRIBUTES = (*CUSTOMER_IDENTITY, "age_band", "latest_segment")

MESSAGE_TYPES = {"message_id": "bigint", "sent_at": "timestamp"}

# Column types after cleaning. Repaired numeric columns are widened; unlisted columns are strings.
CLEAN_TYPES = {
    **MESSAGE_TYPES,
    **FIELD_TYPES,
    "reported_delivery_days": FIELD_TYPES["delivery_days"],
    "order_time": "string",
    "quantity": "bigint",
    "sales_amount": "decimal(14,2)",
    "profit": "decimal(14,2)",
    "delivery_days": "double",
    "date_key": "int",
    "year": "int",
    **dict.fromkeys(FLAG_COLUMNS, "boolean"),
}


def text_schema(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


def feed_schema(*columns: str) -> str:
    """Build a DDL schema for POS feed columns. All but the message ID and timestamp are strings."""
    return ", ".join(f"{name} {MESSAGE_TYPES.get(name, 'string')}" for name in columns)


def clean_schema(*columns: str) -> str:
    """Build a DDL schema for the given columns using their cleaned types."""
    return ", ".join(f"{name} {CLEAN_TYPES.get(name, 'string')}" for name in columns)


RAW_SCHEMA = text_schema(*RAW_COLUMNS)

FEED_SCHEMA = feed_schema(*MESSAGE_TYPES, *RAW_COLUMNS)

EXPORT_ARCHIVE_SCHEMA = "file_name string, delivered_at timestamp, content string"

STORE_REGIONS_SCHEMA = text_schema("store_id", "region_clean")

DICTIONARY_SCHEMA = text_schema(
    "column_name", "description", "data_type", "example_value", "business_meaning"
)

CLEAN_SCHEMA = clean_schema(*CLEAN_COLUMNS)

# The stored fact table is partitioned by year.
STORED_FACT_SCHEMA = clean_schema(*FACT_COLUMNS, "year")
