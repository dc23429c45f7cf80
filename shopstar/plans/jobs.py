"""Ready-to-run jobs over a folder of raw shop exports.

Each function takes a SparkSession and the export folder (one Parquet
dataset per raw table) and returns a lazy DataFrame; nothing runs until the
caller acts on it. Jobs that store tables write under the session's shared
storage root (see `shopstar.sources.store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import (
    analytics, approx, buying, dashboard, drift, finance, forecast, kpi, learning, logistics, places, profiling, quality)
from shopstar.plans.shop import Shop
from shopstar.sources.raw import RAW_TABLES
from shopstar.sources.store import materialized

# ------------------------------------------------------------ typed staging


def typed_orders(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).orders


def typed_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).items


def typed_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).payments


def typed_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).reviews


def typed_products(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).products


def typed_customers(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).customers


def typed_sellers(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).sellers


def typed_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).translation


def typed_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).geolocation


# ------------------------------------------------------------------- model


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).dim_category


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).dim_product


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).dim_seller


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).dim_customer


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).dim_date


def order_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).payment_rollup


def order_review_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).review_rollup


def fact_order_item(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).fact


# --------------------------------------------------------------- profiling


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return profiling.staging_row_counts({t: shop.raw(t) for t in RAW_TABLES})


def timestamp_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.timestamp_parse_profile(Shop(spark, root).orders)


def fact_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return profiling.fact_row_reconciliation(shop.raw("order_lines"), shop.fact)


def fact_null_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.fact_null_key_profile(Shop(spark, root).fact)


def cast_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    tables = ("shop_orders", "order_lines", "order_payments", "order_reviews", "shop_products", "zip_geolocation")
    return profiling.cast_failure_profile({t: shop.raw(t) for t in tables})


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return profiling.exact_duplicate_report({t: shop.raw(t) for t in RAW_TABLES})


# ------------------------------------------------------------------ checks


def check_pk_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_pk_unique(Shop(spark, root).fact)


def check_non_negative_money(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_non_negative_money(Shop(spark, root).fact)


def check_date_fk(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.check_date_fk(shop.fact, shop.dim_date)


def check_customer_fk(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.check_customer_fk(shop.fact, shop.dim_customer)


def check_product_fk(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.check_product_fk(shop.fact, shop.dim_product)


def check_seller_fk(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.check_seller_fk(shop.fact, shop.dim_seller)


def check_review_score_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_review_score_range(Shop(spark, root).fact)


# --------------------------------------------------------------------- KPIs


def year_month_rollup(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    shop = Shop(spark, root)
    return kpi.year_month_rollup(shop.fact, shop.dim_date, year)


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return kpi.revenue_by_month(shop.fact, shop.dim_date)


def revenue_rolling_3m(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return kpi.revenue_rolling_3m(kpi.revenue_by_month(shop.fact, shop.dim_date))


def top_categories(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    shop = Shop(spark, root)
    return kpi.top_categories(shop.fact, shop.dim_product, top_n=top_n)


def customer_first_month(spark: SparkSession, root: str) -> DataFrame:
    return kpi.customer_first_month(Shop(spark, root).fact)


def cohort_activity(spark: SparkSession, root: str, max_month: int = 12) -> DataFrame:
    return kpi.cohort_activity(Shop(spark, root).fact, max_month)


def cohort_pivot(spark: SparkSession, root: str, max_month: int = 12) -> DataFrame:
    return kpi.cohort_pivot(kpi.cohort_activity(Shop(spark, root).fact, max_month), max_month)


# --------------------------------------------------------------- dashboard


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return dashboard.state_totals(shop.distinct_orders, shop.customers, shop.payment_rollup)


def delivery_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.delivery_histogram(spark, Shop(spark, root).distinct_orders)


def cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return dashboard.cohort_matrix(shop.orders, shop.customers)


def top_category_names(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return dashboard.top_category_names(shop.fact, shop.dim_product)


# --------------------------------------------------------------- analytics


def geolocation_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return analytics.geolocation_zip_centroids(Shop(spark, root).geolocation)


def customers_with_location(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.customers_with_location(
        shop.customers, analytics.geolocation_zip_centroids(shop.geolocation)
    )


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_scorecard(Shop(spark, root).fact)


def late_delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.late_delivery_by_state(shop.distinct_orders, shop.customers)


def payment_type_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.payment_type_mix_by_month(shop.payments, shop.distinct_orders)


def monthly_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_kpi_summary(Shop(spark, root).fact)


def seller_rank_by_state(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.seller_rank_by_state(shop.fact, shop.dim_seller)


def category_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.category_revenue_yoy(shop.fact, shop.dim_product)


def delivery_route_times(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.delivery_route_times(shop.distinct_orders, shop.items, shop.sellers, shop.customers)


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_response_times(Shop(spark, root).reviews)


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return analytics.repeat_buyer_rate(shop.orders, shop.customers)


# ------------------------------------------- finance, logistics and buying


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return finance.payment_reconciliation(shop.orders, shop.items, shop.payments)


def payment_by_item(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return finance.payment_by_item(shop.items, shop.payments)


def freight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return logistics.freight_by_distance(
        shop.items, shop.orders, shop.customers, shop.sellers, analytics.geolocation_zip_centroids(shop.geolocation))


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return logistics.open_orders_by_day(shop.orders, shop.dim_date)


def person_address_history(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return buying.person_address_history(shop.orders, shop.customers)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return buying.products_bought_together(Shop(spark, root).items)


def category_demand_forecast(
    spark: SparkSession, root: str, first_week: dt.date = dt.date(2021, 11, 1), weeks: int = 8
) -> DataFrame:
    shop = Shop(spark, root)
    weekly = forecast.weekly_items(shop.orders, shop.items, shop.products, shop.translation)
    return forecast.category_demand_forecast(weekly, first_week, weeks)


def installment_receivables(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return finance.installment_receivables(shop.distinct_orders, shop.payments)


def delivery_time_curve(spark: SparkSession, root: str, known_until: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    shop = Shop(spark, root)
    return logistics.delivery_time_curve(shop.distinct_orders, dashboard.unique_customers(shop.customers), known_until)


def monthly_value_drift(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return drift.monthly_value_drift(shop.distinct_orders, shop.items, shop.payments, shop.reviews)


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return places.city_spellings(
        shop.raw("shop_customers").select("customer_city"), shop.raw("shop_sellers").select("seller_city"),
        shop.raw("zip_geolocation").select("geolocation_city"))


# ------------------------------------------------------------ approximate


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return approx.approx_distinct_buyers_by_month(shop.orders, shop.customers)


def approx_buyers_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Estimated people buying in each of the quarter years that have orders,
    from one stored sketch per day."""
    shop = Shop(spark, root)
    sketches = materialized(approx.daily_buyer_sketches(shop.orders, shop.customers), "daily-buyers")
    start = F.trunc("day", "quarter")
    quarters = sketches.select(start.alias("first_day"), F.date_sub(F.add_months(start, 3), 1).alias("last_day")).distinct()
    return approx.buyers_between(sketches, quarters)


def approx_delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return approx.approx_delivery_days_quantiles(shop.distinct_orders, shop.customers)


def approx_top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_products(Shop(spark, root).fact)


def approx_cohort_activity(spark: SparkSession, root: str, max_month: int = 12) -> DataFrame:
    return approx.approx_cohort_activity(Shop(spark, root).fact, max_month)


# ----------------------------------------------------------------- models


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return learning.delivery_days_model(
        shop.distinct_orders, shop.items, shop.customers, shop.sellers, shop.products
    )


def low_review_risk_model(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return learning.low_review_risk_model(shop.reviews, shop.orders, shop.items)


def review_text_low_score_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.review_text_low_score_model(Shop(spark, root).raw("order_reviews"))


def buyer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return learning.buyer_rfm_segments(shop.distinct_orders, shop.customers, shop.payment_rollup)
