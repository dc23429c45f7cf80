"""A lazy handle on one raw export folder and everything derived from it.

`Shop` wires the operators together: raw tables -> typed projections -> the
star schema. Every attribute is a lazy DataFrame, so asking for the fact builds
a plan, not data; Catalyst prunes the columns and pushes the filters of the
final query down to the raw Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import model, staging
from shopstar.sources.raw import read_raw


class Shop:
    """Raw, typed and modelled views of the exports under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    def typed(self, table: str) -> DataFrame:
        return staging.typed(self.raw(table), table)

    # typed layer
    @cached_property
    def orders(self) -> DataFrame:
        return self.typed("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.typed("order_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self.typed("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.typed("order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.typed("shop_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.typed("shop_products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.typed("shop_sellers")

    @cached_property
    def translation(self) -> DataFrame:
        return self.typed("category_translation")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.typed("zip_geolocation")

    # model layer
    @cached_property
    def payment_rollup(self) -> DataFrame:
        return model.order_payment_rollup(self.payments)

    @cached_property
    def review_rollup(self) -> DataFrame:
        return model.order_review_rollup(self.reviews)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_order_item(self.items, self.orders, self.payment_rollup, self.review_rollup)

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(self.products, self.translation)

    @cached_property
    def dim_category(self) -> DataFrame:
        return model.dim_category(self.products, self.translation)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(self.customers)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return model.dim_seller(self.sellers)

    @cached_property
    def distinct_orders(self) -> DataFrame:
        """Typed orders, one row per order id.

        Rows that share an order id are identical copies in these exports, so
        a whole-row `distinct` (a hash aggregate, combined map-side) gives one
        row per order without the sort that a first-row-per-key would need.
        """
        return self.orders.distinct()
