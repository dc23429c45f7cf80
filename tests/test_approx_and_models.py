"""Approximate queries stay within their stated error of the exact answer,
and the learned models clear their quality bars on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstar.functions.parse import parse_int
from shopstar.operators.dashboard import delivery_days, unique_customers
from shopstar.plans import jobs
from shopstar.plans.shop import Shop


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    y = np.asarray(labels)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_distinct_buyers_within_5_percent(spark, request, name):
    root = request.getfixturevalue(name)
    shop = Shop(spark, root)
    est = {r.month_start: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_month(spark, root).collect()}
    c = unique_customers(shop.customers).select("customer_id", "customer_unique_id")
    exact = {
        r[0]: r[1] for r in shop.orders.where(F.col("order_purchase_ts").isNotNull())
        .join(c, "customer_id").groupBy(F.trunc(F.col("order_purchase_ts").cast("date"), "month"))
        .agg(F.count_distinct("customer_unique_id")).collect()
    }
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_cohort_estimates_within_5_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_cohort_activity(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in jobs.cohort_activity(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_rank_error(spark, sf001):
    shop = Shop(spark, sf001)
    c = unique_customers(shop.customers).select("customer_id", "customer_state")
    days = (
        delivery_days(shop.distinct_orders).where(F.col("days").isNotNull())
        .join(c, "customer_id").select("customer_state", "days").toPandas()
    )
    got = jobs.approx_delivery_days_quantiles(spark, sf001).toPandas().set_index("customer_state")
    assert set(got.index) == set(days.customer_state)
    for state, grp in days.groupby("customer_state"):
        values = np.sort(grp.days.to_numpy())
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.quantile(values, max(q - 0.01, 0), method="inverted_cdf")
            hi = np.quantile(values, min(q + 0.01, 1), method="inverted_cdf")
            exact = np.quantile(values, q, method="inverted_cdf")
            v = got.loc[state, col]
            assert lo <= v <= hi or abs(v - exact) <= 0.05 * abs(exact)


def test_top_products(spark, sf001):
    shop = Shop(spark, sf001)
    fact = shop.fact.where(F.col("product_id").isNotNull() & F.col("item_price").isNotNull())
    exact = fact.groupBy("product_id").agg(F.sum("item_price").alias("rev")).toPandas().set_index("product_id").rev
    total = exact.sum()
    got = jobs.approx_top_products_by_revenue(spark, sf001).toPandas().set_index("product_id").revenue_estimate
    assert set(exact[exact >= 0.01 * total].index) <= set(got.index)
    assert not set(exact[exact < 0.005 * total].index) & set(got.index)
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.001 * total


def test_delivery_model_beats_median(spark, sf001):
    shop = Shop(spark, sf001)
    pred = jobs.delivery_days_model(spark, sf001).toPandas()
    labels = delivery_days(shop.distinct_orders).where(F.col("days").isNotNull()).select("order_id", "days").toPandas()
    held = labels.order_id.str[-1].isin(list("cdef"))
    test = labels[held].merge(pred, on="order_id", how="left")
    assert len(pred) == len(test) and test.predicted_days.notna().all()
    mae = (test.predicted_days - test.days).abs().mean()
    baseline = (labels[~held].days.median() - test.days).abs().mean()
    assert mae <= 0.95 * baseline


@pytest.mark.parametrize("name, bar", [("low_review_risk_model", 0.60), ("review_text_low_score_model", 0.80)])
def test_low_review_models(spark, sf001, name, bar):
    shop = Shop(spark, sf001)
    scored = getattr(jobs, name)(spark, sf001).toPandas()
    assert not scored.duplicated(["review_id", "order_id"]).any()
    assert scored.p_low.between(0, 1).all()
    assert scored.review_id.str[-1].isin(list("cdef")).all()
    truth = (
        shop.raw("order_reviews").select("review_id", "order_id", parse_int("review_score").alias("s"))
        .dropDuplicates(["review_id", "order_id"]).toPandas()
    )
    joined = scored.merge(truth, on=["review_id", "order_id"])
    assert len(joined) == len(scored)
    assert auc((joined.s <= 2).astype(int), joined.p_low) >= bar


def test_rfm_segments_are_stable(spark, sf001):
    seg = jobs.buyer_rfm_segments(spark, sf001).toPandas()
    assert sorted(seg.segment.unique()) == [0, 1, 2, 3]
    assert not seg.customer_unique_id.duplicated().any()
    names = ["recency_days", "frequency", "monetary"]
    z = (seg[names] - seg[names].mean()) / seg[names].std(ddof=0)
    centres = z.groupby(seg.segment).mean()
    d = ((z.to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(seg)), seg.segment.map({s: i for i, s in enumerate(centres.index)}).to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_top_products_when_negatives_dominate(spark):
    from shopstar.operators.approx import top_products

    # Made-up fact rows: large refunds make the net total small.
    rows = [("p1", 50.0), ("p2", 40.0), ("p3", -80.0)] + [(f"q{i}", 1.0) for i in range(100)]
    fact = spark.createDataFrame(rows, "product_id string, item_price double")
    got = {r.product_id: r.revenue_estimate for r in top_products(fact).collect()}
    total = sum(w for _, w in rows)
    assert got == {p: w for p, w in rows if w >= 0.0075 * total}


def test_buyers_of_any_range_from_daily_sketches(spark, sf001):
    from shopstar.operators.approx import buyers_between, daily_buyer_sketches

    shop = Shop(spark, sf001)
    sketches = daily_buyer_sketches(shop.orders, shop.customers)
    ranges = spark.sql("select date'2020-03-05' first_day, date'2020-11-20' last_day union all select date'1999-01-01', date'1999-01-02'")
    found = {str(r.first_day): r.buyers_estimate for r in buyers_between(sketches, ranges).collect()}
    exact = shop.orders.where("cast(order_purchase_ts as date) between '2020-03-05' and '2020-11-20'").join(
        shop.customers, "customer_id").select("customer_unique_id").distinct().count()
    assert found["1999-01-01"] == 0 and abs(found["2020-03-05"] - exact) <= 0.03 * exact
    assert all(r.buyers_estimate > 0 for r in jobs.approx_buyers_by_quarter(spark, sf001).collect())


def test_rfm_segments_come_from_stored_features(spark, sf0001):
    files = jobs.buyer_rfm_segments(spark, sf0001).inputFiles()
    assert files and all("rfm-features" in f for f in files)
