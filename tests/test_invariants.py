"""Invariants: the calendar has no gaps, offset-0 cohort counts add up to the
distinct dated customers, and results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.plans import jobs
from shopstar.plans.shop import Shop


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_calendar_has_no_gaps(spark, request, name):
    root = request.getfixturevalue(name)
    cal = jobs.dim_date(spark, root)
    stats = cal.agg(F.min("date_key"), F.max("date_key"), F.count(F.lit(1)), F.count_distinct("date_key")).first()
    lo, hi, n, distinct = stats
    assert n == distinct == (hi - lo).days + 1
    orders = Shop(spark, root).orders.agg(F.min("order_purchase_ts"), F.max("order_purchase_ts")).first()
    assert (lo, hi) == (orders[0].date(), orders[1].date())


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_offset_zero_counts_every_dated_customer_once(spark, request, name):
    root = request.getfixturevalue(name)
    activity = jobs.cohort_activity(spark, root)
    zero = activity.where("month_offset = 0").agg(F.sum("active_customers")).first()[0]
    fact = Shop(spark, root).fact
    dated = fact.where(F.col("customer_id").isNotNull() & F.col("purchase_date_key").isNotNull())
    assert zero == dated.select("customer_id").distinct().count()


@pytest.mark.parametrize("query", ["state_totals", "delivery_histogram", "dim_date", "cohort_activity"])
def test_results_ignore_session_time_zone(spark, odd, query):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(map(tuple, getattr(jobs, query)(spark, odd).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        b = sorted(map(tuple, getattr(jobs, query)(spark, odd).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b
