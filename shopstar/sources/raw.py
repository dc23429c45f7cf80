"""The nine raw shop exports: their names, columns and how to open them.

Raw tables hold only nullable text. A folder of raw exports holds one Parquet
dataset per table, `<root>/<table>.parquet`; CSV exports are staged into that
form by `shopstar.sources.csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw column lists, in export order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "category_translation": ("product_category_name", "product_category_name_english"),
    "order_lines": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "shop_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "shop_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "shop_products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "shop_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "zip_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(sorted(RAW_COLUMNS))


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Open one raw table of an export folder, binding columns by name.

    The explicit all-text schema keeps the scan's column pruning intact and
    guards against a writer that inferred numbers for some columns.
    """
    df = spark.read.parquet(raw_path(root, table))
    return df.select(*[df[c].cast("string").alias(c) for c in RAW_COLUMNS[table]])
