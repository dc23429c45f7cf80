"""Freight and delivery time by distance, the backlog of open orders, and how
long deliveries take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import elapsed_days

EARTH_RADIUS_KM = 6371.0
#: Orders with these statuses are never waited for.
NEVER_OPEN = ("canceled", "unavailable")


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere between points in degrees (haversine formula)."""
    half_lat, half_lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def freight_by_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Per band of distance between seller and buyer: order lines, mean freight
    and mean delivery days. Exact copies of rows count once; lines without a
    known place at both ends are left out.

    Lines are summed per seller and buyer zip prefix before they meet the
    sellers and places, so a seller with a large share of all lines brings at
    most one row per zip prefix to those joins.
    """
    days = elapsed_days(F.col("order_delivered_customer_ts"), F.col("order_purchase_ts"))
    buyers = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip")).distinct()
    shipped = (
        orders.select("order_id", "customer_id", F.when(days >= 0, days).alias("days")).distinct()
        .join(buyers, "customer_id").select("order_id", "buyer_zip", "days")
    )
    lines = items.select("order_id", "order_item_id", "seller_id", "freight_value").repartition("order_id").distinct()
    summed = lines.join(shipped, "order_id").groupBy("seller_id", "buyer_zip").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight"), F.count("freight_value").alias("freights"),
        F.sum("days").alias("days"), F.count("days").alias("timed"),
    )

    def places(end: str) -> DataFrame:
        return centroids.where("lat_mean is not null and lng_mean is not null").select(
            F.col("zip_code_prefix").alias(f"{end}_zip"), F.col("lat_mean").alias(f"{end}_lat"),
            F.col("lng_mean").alias(f"{end}_lng"))

    zips = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).distinct()
    km = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    return (
        summed.join(zips, "seller_id").join(places("seller"), "seller_zip").join(places("buyer"), "buyer_zip")
        .groupBy((F.floor(km / band_km) * band_km).cast("long").alias("band_km"))
        .agg(
            F.sum("lines").alias("lines"),
            F.try_divide(F.sum("freight"), F.sum("freights")).alias("freight_mean"),
            F.try_divide(F.sum("days"), F.sum("timed")).alias("delivery_days_mean"),
        )
    )


def open_orders_by_day(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders placed, delivered and still open at the end of each calendar day.

    Every order is reduced to changes on at most three dates, which are summed
    per date; the running total then sees one row per day. An order delivered
    before its purchase opens and closes on the same day.
    """
    bought, delivered = F.to_date("order_purchase_ts"), F.to_date("order_delivered_customer_ts")
    waits = F.when(F.lower("order_status").isin(*NEVER_OPEN), 0).otherwise(1)

    def change(day: Column, placed: int, arrived: int, opened: Column) -> Column:
        return F.struct(
            day.alias("date_key"), F.lit(placed).alias("placed"), F.lit(arrived).alias("delivered"), opened.alias("opened"))

    closed = F.when(delivered.isNotNull(), F.greatest(bought, delivered))
    changes = F.array(
        change(bought, 1, 0, waits), change(delivered, 0, 1, F.lit(0)), change(closed, 0, 0, -waits))
    per_day = (
        orders.where("order_purchase_ts is not null")
        .select("order_id", "order_status", "order_purchase_ts", "order_delivered_customer_ts").distinct()
        .select(F.inline(changes)).where("date_key is not null")
        .groupBy("date_key").agg(*[F.sum(c).alias(c) for c in ("placed", "delivered", "opened")])
    )
    so_far = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dim_date.select("date_key").join(per_day, "date_key", "left").fillna(0)
    return filled.select("date_key", "placed", "delivered", F.sum("opened").over(so_far).alias("open_orders"))


def delivery_time_curve(orders: DataFrame, customers: DataFrame, known_until: dt.date) -> DataFrame:
    """Per customer state and number of days in which an order was delivered: the
    share of orders delivered within so many days (product-limit estimate).

    `orders` and `customers` hold one row per key. Orders that are still open at
    the end of `known_until` count as long as they have been waiting, so recent
    orders don't make deliveries look faster than they are.
    """
    until, bought, arrived = F.lit(known_until), F.col("order_purchase_ts"), F.col("order_delivered_customer_ts")
    status = F.lower("order_status")
    counted = ~status.isin(*NEVER_OPEN) & ~((status == "delivered") & arrived.isNull())
    delivered = F.coalesce(arrived.cast("date") <= until, F.lit(False))
    ended = F.when(delivered, arrived.cast("date")).otherwise(until)
    per_day = (
        orders.where((bought.cast("date") <= until) & counted & F.coalesce(arrived >= bought, F.lit(True)))
        .select("customer_id", F.date_diff(ended, bought.cast("date")).cast("long").alias("days"), delivered.alias("delivered"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state", "days").agg(F.count_if("delivered").alias("delivered"), F.count(F.lit(1)).alias("orders"))
    )
    longest_first = Window.partitionBy("customer_state").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("customer_state").orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("orders").over(longest_first)).where("delivered > 0")
        .withColumn("share_delivered", 1 - F.product(1 - F.col("delivered") / F.col("at_risk")).over(shortest_first))
        .select("customer_state", "days", "delivered", "at_risk", "share_delivered")
    )
