"""Where people lived when they bought, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.dashboard import unique_customers


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a person's orders from the same zip prefix,
    with the time from which it holds and the time of the next address.

    City and state are those of the run's first order; a change in them alone
    starts no new row. A return to an earlier address does.
    """
    accounts = unique_customers(customers).select(
        "customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    bought = orders.where("order_purchase_ts is not null").select("order_id", "customer_id", "order_purchase_ts").distinct()
    by_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_ts", "order_id")
    before = F.lag(F.struct("zip_code_prefix")).over(by_time)
    moves = F.when(before.eqNullSafe(F.struct("zip_code_prefix")), 0).otherwise(1)
    runs = bought.join(accounts, "customer_id").withColumn("moves", moves).withColumn(
        "version", F.sum("moves").over(by_time))
    first = F.min_by(F.struct("zip_code_prefix", "city", "state"), F.struct("order_purchase_ts", "order_id"))
    versions = runs.groupBy("customer_unique_id", "version").agg(
        first.alias("first"), F.min("order_purchase_ts").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return versions.select(
        "customer_unique_id", "version", "first.*", "valid_from", following.alias("valid_to"), "orders")


def products_bought_together(items: DataFrame) -> DataFrame:
    """For every product, the others found in the same orders: how many orders
    have both, and their share of the product's orders.

    Pairs are formed within an order only, each once, and turned around after
    they are counted.
    """
    baskets = items.where("product_id is not null").select("order_id", "product_id").repartition("order_id").distinct()
    others = baskets.withColumnRenamed("product_id", "also_bought")
    pairs = baskets.join(others, "order_id").where("product_id < also_bought").groupBy("product_id", "also_bought").agg(
        F.count(F.lit(1)).alias("orders"))
    one, other = F.col("product_id"), F.col("also_bought")
    both_ways = pairs.select("orders", F.inline(F.array(
        F.struct(one.alias("product_id"), other.alias("also_bought")),
        F.struct(other.alias("product_id"), one.alias("also_bought")))))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("all_orders"))
    return both_ways.join(bought, "product_id").select(
        "product_id", "also_bought", "orders", (F.col("orders") / F.col("all_orders")).alias("share"))
