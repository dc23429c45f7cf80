"""Star-schema model: five dimensions, two order-level rollups and the
order-item fact.

Scale notes. The fact and both rollups are keyed by `order_id`: the payment
and review rollups are pre-aggregated (partial aggregation before the shuffle)
so they carry one row per order, and the three joins into the fact all hash
on `order_id`, so Spark reuses one partitioning instead of reshuffling the
lines between joins. Dimensions that grow with the data (products, sellers,
customers) are never hinted for broadcast; adaptive execution turns a join
into a broadcast only after it has measured the small side. The translation
table and the calendar have bounded size (categories; days between the first
and last purchase).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
    "purchase_date_key", "order_status", "shipping_limit_ts", "order_approved_ts",
    "order_delivered_carrier_ts", "order_delivered_customer_ts",
    "order_estimated_delivery_ts", "item_price", "freight_value", "payment_total",
    "review_score_avg",
)


def dim_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (category_pt, category_en) pairs for categories products use.

    Matching is exact text; untranslated and NULL categories stay with a NULL
    English name; translations no product uses are absent. The product side is
    reduced to its distinct categories before the join, so the join input is
    as small as the number of categories.
    """
    used = products.select(F.col("product_category_name").alias("category_pt")).distinct()
    tr = translation.select(
        F.col("product_category_name").alias("category_pt"),
        F.col("product_category_name_english").alias("category_en"),
    )
    return (
        used.join(tr, used["category_pt"] == tr["category_pt"], "left")
        .select(used["category_pt"], tr["category_en"])
        .distinct()
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with both category names, weight, sizes and photo count.

    A left join on the exact category name: repeated product or translation
    rows multiply (the dimension keeps the exact join result); name and
    description lengths are dropped.
    """
    tr = translation.select(
        F.col("product_category_name").alias("_tr_name"),
        F.col("product_category_name_english").alias("category_en"),
    )
    return products.join(
        tr, products["product_category_name"] == tr["_tr_name"], "left"
    ).select(
        "product_id",
        F.col("product_category_name").alias("category_pt"),
        "category_en",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Seller dimension, one row per seller row, values unchanged."""
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension, one row per customer row, values unchanged."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix",
    )


def dim_date(orders: DataFrame, ts_col: str = "order_purchase_ts") -> DataFrame:
    """One row per day from the first to the last purchase date, inclusive.

    Bounds come from all orders (also those without lines) in one global
    aggregate; the days are generated from that single row. The row count is
    the span in days, bounded by the calendar, not by the data volume. Sunday
    is day 0. All NULL bounds give an empty calendar.
    """
    bounds = orders.agg(
        F.min(F.col(ts_col)).cast("date").alias("lo"),
        F.max(F.col(ts_col)).cast("date").alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        F.month("date_key").cast("long").alias("month"),
        F.dayofmonth("date_key").cast("long").alias("day"),
        (F.dayofweek("date_key") - 1).cast("long").alias("day_of_week"),
        F.date_format("date_key", "yyyy-MM").alias("year_month"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed payment value (NULLs skipped) and payment-row count."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_total"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score and earliest review creation time."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score_avg"),
        F.min("review_creation_ts").alias("first_review_created_ts"),
    )


def rated_orders(orders: DataFrame, payment_rollup: DataFrame, review_rollup: DataFrame) -> DataFrame:
    """What the fact takes from an order: its typed columns, payment total and
    mean review score."""
    return _with_totals(_order_columns(orders), payment_rollup, review_rollup)


def _order_columns(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_ts").cast("date").alias("purchase_date_key"),
        "order_approved_ts", "order_delivered_carrier_ts",
        "order_delivered_customer_ts", "order_estimated_delivery_ts",
    )


def _with_totals(df: DataFrame, payment_rollup: DataFrame, review_rollup: DataFrame) -> DataFrame:
    pay = payment_rollup.select("order_id", "payment_total")
    rev = review_rollup.select("order_id", "review_score_avg")
    return df.join(pay, "order_id", "left").join(rev, "order_id", "left")


def fact_order_item(
    items: DataFrame,
    orders: DataFrame,
    payment_rollup: DataFrame,
    review_rollup: DataFrame,
) -> DataFrame:
    """Order-item fact: typed lines inner-joined to typed orders, with the
    order's payment total and mean review score attached.

    Lines without an order and orders without lines drop out; repeated rows
    on either side multiply. The order's whole payment is repeated on each of
    its items, so summing `payment_total` at item grain overcounts
    multi-item orders; use `item_price + freight_value` for additive revenue.
    """
    joined = items.join(_order_columns(orders), "order_id", "inner")
    return _fact_columns(_with_totals(joined, payment_rollup, review_rollup))


def fact_of_rated_orders(items: DataFrame, rated: DataFrame) -> DataFrame:
    """The same fact from stored `rated_orders`, for lines that come in parts."""
    return _fact_columns(items.join(rated, "order_id", "inner"))


def _fact_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
        "purchase_date_key", "order_status", "shipping_limit_ts", "order_approved_ts",
        "order_delivered_carrier_ts", "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
        F.col("price").alias("item_price"),
        "freight_value", "payment_total", "review_score_avg",
    )
