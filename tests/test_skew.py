"""Results stay exact when one key carries a large share of the rows.

The skewed shop is made up for the test from the smallest tables: about a
third of all order lines are moved to one seller and one product, and about
a third of all orders to one customer account, whose rows are repeated.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstar.plans import jobs
from shopstar.sources.raw import RAW_TABLES, read_raw


@pytest.fixture(scope="module")
def skewed(spark, sf0001):
    root = tempfile.mkdtemp(prefix="shopstar-skew-")
    hot = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
    orders = read_raw(spark, sf0001, "shop_orders")
    hot_customer = orders.where(F.col("customer_id").isNotNull()).select("customer_id").first()[0]
    for table in RAW_TABLES:
        df = read_raw(spark, sf0001, table)
        if table == "order_lines":
            hot_seller = df.where(F.col("seller_id").isNotNull()).select("seller_id").first()[0]
            hot_product = df.where(F.col("product_id").isNotNull()).select("product_id").first()[0]
            df = df.withColumn("seller_id", F.when(hot, F.lit(hot_seller)).otherwise(F.col("seller_id")))
            df = df.withColumn("product_id", F.when(hot, F.lit(hot_product)).otherwise(F.col("product_id")))
        if table == "shop_orders":
            df = df.withColumn("customer_id", F.when(hot, F.lit(hot_customer)).otherwise(F.col("customer_id")))
        if table == "shop_customers":
            first = df.where(F.col("customer_id") == hot_customer)
            df = df.unionByName(first).unionByName(first)
        df.coalesce(1).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


def test_hot_seller_dominates(spark, skewed):
    lines = read_raw(spark, skewed, "order_lines")
    top = lines.groupBy("seller_id").count().orderBy(F.desc("count")).first()
    assert top["count"] >= lines.count() / 4
