"""Dashboard aggregates: state totals, delivery-time histogram, person cohort
matrix and the leading category names.

These work at order grain on typed orders (the fact keeps only the purchase
date), count every order status, and never inherit the fact's payment
overcounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.labels import elapsed_days, elapsed_micros, exact_money, month_start, round_half_away
from shopstar.operators.kpi import _top_labels, cohort_offsets, sorted_small


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id, so joining orders to customers never
    multiplies an order. Rows sharing a customer id are identical copies in
    these exports, so a whole-row hash `distinct` suffices."""
    return customers.distinct()


def delivery_days(orders: DataFrame) -> DataFrame:
    """Adds `days`: fractional days from purchase to delivery, NULL when either
    time is missing or delivery precedes purchase."""
    days = elapsed_days(F.col("order_delivered_customer_ts"), F.col("order_purchase_ts"))
    return orders.withColumn("days", F.when(days >= 0, days))


def orders_of_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers, with the person behind the account and the state."""
    c = unique_customers(customers).select("customer_id", "customer_unique_id", "customer_state")
    return orders.select("order_id", "customer_id", "order_purchase_ts", "order_delivered_customer_ts").join(
        c, "customer_id").drop("customer_id")


def state_totals(
    distinct_orders: DataFrame, customers: DataFrame, payment_rollup: DataFrame
) -> DataFrame:
    """`state_totals_of` the orders of known customers."""
    return state_totals_of(orders_of_people(distinct_orders, customers), payment_rollup)


def state_totals_of(placed: DataFrame, payment_rollup: DataFrame) -> DataFrame:
    """Per raw customer state: revenue, orders, distinct people, average order
    value and mean delivery days, rounded to 2 decimals (halves away from
    zero), by revenue descending (NULL last) then state.

    Each order counts once; orders with a NULL or unknown customer drop.
    Revenue is the order-level payment total, so it is additive. Money and
    durations are summed exactly (decimal money, integer microseconds) so
    that rounding sees true halves whatever the order of partial sums.
    """
    delivered, bought = F.col("order_delivered_customer_ts"), F.col("order_purchase_ts")
    o = placed.select(
        "order_id", "customer_unique_id", "customer_state",
        F.when(delivered >= bought, elapsed_micros(delivered, bought)).alias("_us"),
    )
    pay = payment_rollup.select("order_id", "payment_total")
    per_state = (
        o.join(pay, "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.sum(exact_money(F.col("payment_total"))).alias("_revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_unique_id").alias("customers"),
            F.sum("_us").alias("_us"),
            F.count("_us").alias("_timed"),
        )
    )
    days = F.col("_us") / F.col("_timed").cast("decimal(20,0)") / F.lit(86_400_000_000).cast("decimal(12,0)")
    totals = per_state.select(
        "customer_state",
        round_half_away(F.col("_revenue")).alias("revenue"),
        "orders",
        "customers",
        round_half_away(F.col("_revenue") / F.col("orders").cast("decimal(20,0)")).alias("aov"),
        round_half_away(F.when(F.col("_timed") > 0, days)).alias("delivery_days"),
    )
    return sorted_small(totals, F.desc_nulls_last("revenue"), F.asc("customer_state"))


def delivery_histogram(
    spark: SparkSession, distinct_orders: DataFrame, width: float = 2.0, bins: int = 30
) -> DataFrame:
    """Orders by days from purchase to delivery in `bins` left-closed bins of
    `width` days; the last bin takes everything beyond. Orders missing either
    time, or delivered before purchase, are excluded. Empty bins are 0.
    """
    counted = (
        delivery_days(distinct_orders)
        .where(F.col("days").isNotNull())
        .groupBy(F.least(F.floor(F.col("days") / width), F.lit(bins - 1)).alias("bin"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    all_bins = spark.range(bins).select(F.col("id").alias("bin"))
    hist = all_bins.join(F.broadcast(counted), "bin", "left").select(
        (F.col("bin") * width).cast("double").alias("bin_start"),
        ((F.col("bin") + 1) * width).cast("double").alias("bin_end"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )
    return sorted_small(hist, "bin_start")


def person_cohort_counts(
    orders: DataFrame, customers: DataFrame, max_month: int = 12
) -> DataFrame:
    """(cohort month, offset, distinct people) at order grain, keyed by
    customer_unique_id: the person behind possibly several accounts."""
    return _cohort_counts(orders_of_people(orders, customers), max_month)


def _cohort_counts(placed: DataFrame, max_month: int) -> DataFrame:
    active = (
        placed.where(F.col("order_purchase_ts").isNotNull())
        .select(
            F.col("customer_unique_id").alias("_who"),
            month_start(F.col("order_purchase_ts")).alias("month"),
        )
        .distinct()
    )
    return (
        cohort_offsets(active, "_who", max_month)
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def cohort_matrix(orders: DataFrame, customers: DataFrame, max_month: int = 12) -> DataFrame:
    """`cohort_matrix_of` the orders of known customers."""
    return cohort_matrix_of(orders_of_people(orders, customers), max_month)


def cohort_matrix_of(placed: DataFrame, max_month: int = 12) -> DataFrame:
    """Dense cohort x months-since-first-purchase grid of distinct people as
    one record: cohort_months (ascending 'YYYY-MM-DD'), months_since 0..max,
    and matrix[i][j], 0 where nobody was active.

    Only the final grid (cohorts x offsets, bounded by the calendar) is
    gathered into one row; the counting itself is distributed.
    """
    counts = _cohort_counts(placed, max_month)
    offsets = list(range(max_month + 1))
    rows = counts.groupBy("cohort").agg(
        F.array(*[
            F.coalesce(F.sum(F.when(F.col("month_offset") == j, F.col("people"))), F.lit(0)).cast("long")
            for j in offsets
        ]).alias("cells")
    )
    one = rows.agg(F.sort_array(F.collect_list(F.struct("cohort", "cells"))).alias("grid"))
    return one.select(
        F.transform("grid", lambda g: F.date_format(g["cohort"], "yyyy-MM-dd")).alias("cohort_months"),
        F.array(*[F.lit(j).cast("int") for j in offsets]).alias("months_since"),
        F.transform("grid", lambda g: g["cells"]).alias("matrix"),
    )


def top_category_names(fact: DataFrame, dim_product: DataFrame, top_n: int = 20) -> DataFrame:
    """One row: the `top_n` category labels by item-price revenue, descending,
    ties by label; labels with NULL revenue are dropped."""
    totals = _top_labels(fact, dim_product, F.col("item_price"), "category_en").where(
        F.col("revenue").isNotNull()
    )
    top = totals.orderBy(F.desc("revenue"), F.asc("category")).limit(top_n)
    ranked = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("revenue")).alias("k"), "category"))).alias("l")
    )
    return ranked.select(F.transform("l", lambda x: x["category"]).alias("categories"))
