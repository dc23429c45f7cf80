"""Further sales analytics on the mart: geolocation centroids, seller
scorecards and rankings, late deliveries, payment mix, a monthly KPI summary
and category revenue year over year.

Aggregations that feed a join are pre-aggregated first (per seller, per
product, per order), so a hot seller or product collapses in the map-side
combine before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import category_label, elapsed_days, month_start
from shopstar.functions.sizing import top_k_per_group
from shopstar.operators.dashboard import unique_customers


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix (exact text): number of valid points and their mean
    latitude and longitude (NULL when there is no valid point). A point is
    valid when both coordinates parse and lie within [-90, 90] / [-180, 180].
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    valid = lat.between(-90, 90) & lng.between(-180, 180)
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.when(valid, 1)).alias("points"),
        F.avg(F.when(valid, lat)).alias("lat_mean"),
        F.avg(F.when(valid, lng)).alias("lng_mean"),
    )


def customers_with_location(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every customer row with the centroid of its exact zip prefix (NULL when
    unknown).

    The centroid side has one row per zip prefix, so the join never
    multiplies. Customers concentrate on a few zip prefixes; with adaptive
    execution the centroids are broadcast once their measured size is small,
    and otherwise a hot prefix's partition is split by the skew-join rule.
    """
    cen = centroids.select(F.col("zip_code_prefix").alias("_zip"), "lat_mean", "lng_mean")
    return customers.join(cen, customers["customer_zip_code_prefix"] == cen["_zip"], "left").select(
        "customer_id", "customer_zip_code_prefix", "lat_mean", "lng_mean"
    )


def _order_level(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Fact reduced to one row per `keys` + order_id, carrying the order's
    attributes (identical on all of its rows) and its item totals."""
    return fact.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("item_price").alias("_price"),
        F.max("order_delivered_customer_ts").alias("_delivered"),
        F.max("order_estimated_delivery_ts").alias("_estimated"),
        F.max("review_score_avg").alias("_review"),
        F.max("customer_id").alias("_customer"),
    )


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller: items, distinct orders, item revenue, share of its orders
    delivered after the estimate (among orders with both times) and mean
    review score over its orders.

    Two-level aggregation (seller x order, then seller) keeps a seller that
    holds a large share of all lines spread over many tasks.
    """
    per_order = _order_level(fact.where(F.col("seller_id").isNotNull()), ["seller_id"])
    both = F.col("_delivered").isNotNull() & F.col("_estimated").isNotNull()
    late = F.when(both, F.when(F.col("_delivered") > F.col("_estimated"), 1.0).otherwise(0.0))
    return per_order.groupBy("seller_id").agg(
        F.sum("_items").cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_price").alias("item_revenue"),
        F.avg(late).alias("late_share"),
        F.avg("_review").alias("avg_review"),
    )


def late_delivery_by_state(distinct_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per raw customer state: delivered orders (both delivery and estimate
    parsed), those delivered after the estimate, and their share."""
    c = unique_customers(customers).select("customer_id", "customer_state")
    o = distinct_orders.where(
        F.col("order_delivered_customer_ts").isNotNull() & F.col("order_estimated_delivery_ts").isNotNull()
    ).select("customer_id", "order_delivered_customer_ts", "order_estimated_delivery_ts")
    is_late = F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts")
    return (
        o.join(c, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.sum(F.when(is_late, 1).otherwise(0)).cast("long").alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("delivered"))
    )


def payment_type_mix_by_month(payments: DataFrame, distinct_orders: DataFrame) -> DataFrame:
    """Per purchase month and raw payment type: payment rows and their total."""
    o = distinct_orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", month_start(F.col("order_purchase_ts")).alias("month_start")
    )
    return (
        payments.join(o, "order_id")
        .groupBy("month_start", "payment_type")
        .agg(F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("payment_value"))
    )


def monthly_kpi_summary(fact: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders, items, additive item revenue
    (price + freight where both exist), distinct buyers and mean review score
    over the month's orders."""
    dated = fact.where(F.col("purchase_date_key").isNotNull()).withColumn(
        "_month", month_start(F.col("purchase_date_key"))
    )
    both = F.col("item_price").isNotNull() & F.col("freight_value").isNotNull()
    per_order = dated.groupBy("_month", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.when(both, F.col("item_price") + F.col("freight_value"))).alias("_rev"),
        F.max("customer_id").alias("_customer"),
        F.max("review_score_avg").alias("_review"),
    )
    return per_order.groupBy(F.col("_month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("_rev").alias("item_revenue"),
        F.count_distinct("_customer").alias("buyers"),
        F.avg("_review").alias("avg_review"),
    )


def seller_rank_by_state(fact: DataFrame, dim_seller: DataFrame, top_n: int = 5) -> DataFrame:
    """The `top_n` sellers by item revenue in each raw seller state; NULL
    revenue last, ties by seller id.

    Revenue is summed per seller before the dimension join; the per-state
    ranking is salted (see `top_k_per_group`), so a state holding a large
    share of all sellers is ranked by many tasks, not one.
    """
    per_seller = fact.groupBy("seller_id").agg(F.sum("item_price").alias("item_revenue"))
    s = dim_seller.select(F.col("seller_id").alias("_sid"), "seller_state")
    joined = per_seller.join(s, per_seller["seller_id"] == s["_sid"]).select(
        "seller_state", "seller_id", "item_revenue"
    )
    ranked = top_k_per_group(
        joined,
        ["seller_state"],
        [F.desc_nulls_last("item_revenue"), F.asc("seller_id")],
        top_n,
        salt_col="seller_id",
    )
    return ranked.select("seller_state", F.col("rank").cast("int").alias("rank"), "seller_id", "item_revenue")


def category_revenue_yoy(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Item revenue per category label and purchase year, the previous year's
    revenue (NULL when that year has no row) and the growth between them
    (NULL when the previous revenue is NULL or 0).

    The fact is summed per (product, year) first; the window that finds the
    previous year then sees one row per (category, year) only.
    """
    per_product = (
        fact.where(F.col("purchase_date_key").isNotNull())
        .groupBy("product_id", F.year("purchase_date_key").alias("year"))
        .agg(F.sum("item_price").alias("_rev"))
    )
    prod = dim_product.select(F.col("product_id").alias("_pid"), category_label(F.col("category_en")).alias("category"))
    yearly = (
        per_product.join(prod, per_product["product_id"] == prod["_pid"])
        .groupBy("category", "year")
        .agg(F.sum("_rev").alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(w))
    out = yearly.withColumn("prev_revenue", prev_rev)
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return out.select("category", F.col("year").cast("int").alias("year"), "revenue", "prev_revenue", growth.alias("growth"))


def delivery_route_times(
    distinct_orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per shipping route (seller state, customer state): delivered orders,
    mean delivery days and the share delivered after the estimate.

    An order counts once per route it uses (an order with sellers in two
    states counts on both routes). Only orders with both purchase and
    delivery times, delivered not before purchase, count; the late share is
    taken over those that also have an estimate. Order-to-state pairs are made
    distinct before the join, so a route is never multiplied by item count.
    """
    delivered, bought, estimated = (
        F.col("order_delivered_customer_ts"), F.col("order_purchase_ts"), F.col("order_estimated_delivery_ts")
    )
    days = elapsed_days(delivered, bought)
    timed = distinct_orders.where(days >= 0).select(
        "order_id", "customer_id", days.alias("days"),
        F.when(estimated.isNotNull(), F.when(delivered > estimated, 1.0).otherwise(0.0)).alias("late"),
    )
    c = unique_customers(customers).select("customer_id", "customer_state")
    routes = (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    return (
        timed.join(c, "customer_id")
        .join(routes, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("days").alias("avg_delivery_days"),
            F.avg("late").alias("late_share"),
        )
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: review rows, rows with an answer time,
    and mean hours from creation to answer (answers not before creation)."""
    created, answered = F.col("review_creation_ts"), F.col("review_answer_ts")
    hours = elapsed_days(answered, created) * 24.0
    return (
        reviews.where(created.isNotNull())
        .groupBy(month_start(created).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(answered).alias("answered"),
            F.avg(F.when(hours >= 0, hours)).alias("mean_answer_hours"),
        )
    )


def repeat_buyer_rate(orders: DataFrame, customers: DataFrame, window_days: int = 90) -> DataFrame:
    """Per first-purchase month of people (customer_unique_id): people, people
    with a later order within `window_days` of their first purchase, and the
    share. Each person's first purchase time is a per-person minimum
    (combined map-side); the later-order test is a join on the person."""
    c = unique_customers(customers).select("customer_id", "customer_unique_id")
    person_orders = (
        orders.where(F.col("order_purchase_ts").isNotNull())
        .select("order_id", "customer_id", "order_purchase_ts")
        .distinct()
        .join(c, "customer_id")
        .select(F.col("customer_unique_id").alias("_who"), F.col("order_purchase_ts").alias("_ts"))
    )
    first = person_orders.groupBy("_who").agg(F.min("_ts").alias("_first"))
    horizon = F.col("_first") + F.expr(f"INTERVAL {int(window_days)} DAYS")
    again = F.when((F.col("_ts") > F.col("_first")) & (F.col("_ts") <= horizon), 1).otherwise(0)
    per_person = person_orders.join(first, "_who").groupBy("_who", "_first").agg(F.max(again).alias("_again"))
    return (
        per_person.groupBy(month_start(F.col("_first")).alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("people"), F.sum("_again").cast("long").alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("people"))
    )
