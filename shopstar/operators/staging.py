"""Typed staging: one declarative projection per raw table.

Each spec lists output columns as (name, parsing rule, raw column). The same
spec produces a lazy DataFrame projection (`typed`) and the SQL text of a
persistent view over a stored staging table (`typed_select_sql`). No typed
projection drops a row: bad values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstar.functions.parse import rule_sql

TypedSpec = tuple[tuple[str, str, str], ...]

TYPED_SPECS: dict[str, TypedSpec] = {
    "shop_customers": (
        ("customer_id", "text", "customer_id"),
        ("customer_unique_id", "text", "customer_unique_id"),
        ("customer_zip_code_prefix", "text", "customer_zip_code_prefix"),
        ("customer_city", "text", "customer_city"),
        ("customer_state", "text", "customer_state"),
    ),
    "shop_orders": (
        ("order_id", "text", "order_id"),
        ("customer_id", "text", "customer_id"),
        ("order_status", "text", "order_status"),
        ("order_purchase_ts", "timestamp", "order_purchase_timestamp"),
        ("order_approved_ts", "timestamp", "order_approved_at"),
        ("order_delivered_carrier_ts", "timestamp", "order_delivered_carrier_date"),
        ("order_delivered_customer_ts", "timestamp", "order_delivered_customer_date"),
        ("order_estimated_delivery_ts", "timestamp", "order_estimated_delivery_date"),
    ),
    "order_lines": (
        ("order_id", "text", "order_id"),
        ("order_item_id", "text", "order_item_id"),
        ("product_id", "text", "product_id"),
        ("seller_id", "text", "seller_id"),
        ("shipping_limit_ts", "timestamp", "shipping_limit_date"),
        ("price", "double", "price"),
        ("freight_value", "double", "freight_value"),
    ),
    "order_payments": (
        ("order_id", "text", "order_id"),
        ("payment_sequential", "text", "payment_sequential"),
        ("payment_type", "text", "payment_type"),
        ("payment_installments", "int", "payment_installments"),
        ("payment_value", "double", "payment_value"),
    ),
    "order_reviews": (
        ("review_id", "text", "review_id"),
        ("order_id", "text", "order_id"),
        ("review_score", "int", "review_score"),
        ("review_creation_ts", "timestamp", "review_creation_date"),
        ("review_answer_ts", "timestamp", "review_answer_timestamp"),
    ),
    "shop_products": (
        ("product_id", "text", "product_id"),
        ("product_category_name", "text", "product_category_name"),
        ("product_name_length", "int", "product_name_lenght"),
        ("product_description_length", "int", "product_description_lenght"),
        ("product_photos_qty", "int", "product_photos_qty"),
        ("product_weight_g", "int", "product_weight_g"),
        ("product_length_cm", "int", "product_length_cm"),
        ("product_height_cm", "int", "product_height_cm"),
        ("product_width_cm", "int", "product_width_cm"),
    ),
    "shop_sellers": (
        ("seller_id", "text", "seller_id"),
        ("seller_zip_code_prefix", "text", "seller_zip_code_prefix"),
        ("seller_city", "text", "seller_city"),
        ("seller_state", "text", "seller_state"),
    ),
    "category_translation": (
        ("product_category_name", "text", "product_category_name"),
        ("product_category_name_english", "text", "product_category_name_english"),
    ),
    "zip_geolocation": (
        ("geolocation_zip_code_prefix", "text", "geolocation_zip_code_prefix"),
        ("geolocation_lat", "double", "geolocation_lat"),
        ("geolocation_lng", "double", "geolocation_lng"),
        ("geolocation_city", "text", "geolocation_city"),
        ("geolocation_state", "text", "geolocation_state"),
    ),
}

# Short entity names used for the typed layer (stg_t.<name>).
TYPED_VIEW_NAMES: dict[str, str] = {
    "shop_customers": "customers",
    "shop_orders": "orders",
    "order_lines": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "shop_products": "products",
    "shop_sellers": "sellers",
    "category_translation": "category_translation",
    "zip_geolocation": "geolocation",
}


def typed_select_list(table: str) -> list[str]:
    return [f"{rule_sql(rule, src)} AS `{name}`" for name, rule, src in TYPED_SPECS[table]]


def typed(raw: DataFrame, table: str) -> DataFrame:
    """Typed projection of a raw table (lazy; a narrow map, no shuffle)."""
    return raw.selectExpr(*typed_select_list(table))


def typed_select_sql(table: str, source: str) -> str:
    """SELECT text of the typed projection reading from `source`."""
    return "SELECT " + ", ".join(typed_select_list(table)) + f" FROM {source}"


def parsed_columns(table: str) -> list[tuple[str, str, str]]:
    """(raw column, rule, typed column) for every column the typed view parses."""
    return [(src, rule, name) for name, rule, src in TYPED_SPECS[table] if rule != "text"]
