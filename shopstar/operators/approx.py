"""Approximate aggregates with stated error: distinct buyers per month,
delivery-time quantiles per state, top products and cohort activity.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles use
the Greenwald-Khanna sketch behind `percentile_approx`; both are mergeable
partial aggregates, so per-task memory stays fixed however large a group is,
and a hot group is combined map-side before the shuffle. Top products are
summed exactly, since one sum per product is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import month_start, months_apart
from shopstar.operators.dashboard import delivery_days, unique_customers
from shopstar.operators.kpi import sorted_small
from shopstar.sources.store import materialized

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct people (customer_unique_id) buying in each purchase month."""
    c = unique_customers(customers).select("customer_id", "customer_unique_id")
    dated = orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "customer_id", month_start(F.col("order_purchase_ts")).alias("month_start")
    )
    return (
        dated.join(c, "customer_id")
        .groupBy("month_start")
        .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"))
    )


def approx_delivery_days_quantiles(distinct_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of delivery days per raw
    customer state (orders with both times, delivery not before purchase)."""
    c = unique_customers(customers).select("customer_id", "customer_state")
    days = delivery_days(distinct_orders.select(
        "customer_id", "order_purchase_ts", "order_delivered_customer_ts"
    )).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        days.join(c, "customer_id")
        .groupBy("customer_state")
        .agg(q.alias("_q"))
        .select(
            "customer_state",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_products(fact: DataFrame, share: float = 0.0075) -> DataFrame:
    """Products whose item revenue is at least `share` of all item revenue, with
    their revenue. Revenue is summed per product before the shuffle, so a hot
    product sends one row per task. The default share lies between the 1% at
    which a product must be reported and the 0.5% below which it must not."""
    rows = fact.where(F.col("product_id").isNotNull() & F.col("item_price").isNotNull())
    products = materialized(rows.groupBy("product_id").agg(F.sum("item_price").alias("revenue_estimate")), "product-revenue")
    total = products.agg(F.sum("revenue_estimate")).first()[0] or 0.0
    return products.where((F.lit(total) > 0) & (F.col("revenue_estimate") >= share * total))


def approx_cohort_activity(fact: DataFrame, max_month: int = 12, customer_col: str = "customer_id") -> DataFrame:
    """Cohort activity with estimated distinct customers per (cohort, offset).

    Purchases are first reduced to one row per customer and month, combined
    map-side, so that a busy customer's rows don't meet in one task. The
    customer's first month is then exact, and a distinct-count sketch counts
    the customers per (cohort, offset).
    """
    months = fact.where(F.col(customer_col).isNotNull() & F.col("purchase_date_key").isNotNull()).select(
        F.col(customer_col).alias("_who"), month_start(F.col("purchase_date_key")).alias("month")
    ).distinct()
    counted = (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("_who")))
        .withColumn("month_offset", months_apart(F.col("cohort"), F.col("month")))
        .where(F.col("month_offset").between(0, max_month))
        .groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_ym"), "month_offset")
        .agg(F.approx_count_distinct("_who", DISTINCT_RSD).cast("double").alias("active_customers_estimate"))
    )
    return sorted_small(counted, "cohort_ym", "month_offset")


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame, lg_k: int = 14) -> DataFrame:
    """One sketch of the people who bought on each day, to be stored. A few KB a
    day then answer `buyers_between` without reading orders or customers."""
    people = unique_customers(customers).select("customer_id", "customer_unique_id")
    bought = orders.where("order_purchase_ts is not null").select(
        "customer_id", F.col("order_purchase_ts").cast("date").alias("day"))
    return bought.join(people, "customer_id").groupBy("day").agg(
        F.hll_sketch_agg("customer_unique_id", lg_k).alias("buyers"))


def buyers_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct people who bought in each of the `ranges` (first_day,
    last_day), both days included; 0 where nobody did. The relative standard
    error is 0.65% for sketches of the default size.

    `ranges` is a report's short list; each range merges one sketch per day."""
    wanted = ranges.select("first_day", "last_day").distinct()
    days = wanted.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(sketches, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_estimate"))
    return wanted.join(merged, ["first_day", "last_day"], "left").fillna(0.0, ["buyers_estimate"])
