"""Exact expectations on the hand-written edge shop."""

from __future__ import annotations

import datetime as dt

import pytest

from shopstar.operators import kpi
from shopstar.plans import jobs, mart
from shopstar.plans.shop import Shop
from tests.edge_fixture import write_edge_shop

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    return write_edge_shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_counts(spark, edge):
    assert rows(jobs.staging_row_counts(spark, edge)) == [
        ("category_translation", 2), ("order_lines", 7), ("order_payments", 5), ("order_reviews", 4),
        ("shop_customers", 3), ("shop_orders", 5), ("shop_products", 3), ("shop_sellers", 1),
        ("zip_geolocation", 2),
    ]


def test_installments_round_half_away(spark, edge):
    got = {r.order_id: r.payment_installments for r in jobs.typed_order_payments(spark, edge).collect()
           if r.payment_sequential == "1"}
    assert got["o2"] == 3


def test_parse_profile(spark, edge):
    assert rows(jobs.timestamp_parse_profile(spark, edge)) == [("orders", 5, 1)]


def test_dim_category_keeps_untranslated_and_null(spark, edge):
    assert sorted(rows(jobs.dim_category(spark, edge)), key=repr) == sorted(
        [("brinquedos", "toys"), ("sem_traducao", None), (None, None)], key=repr
    )


def test_calendar_spans_all_orders(spark, edge):
    cal = jobs.dim_date(spark, edge).orderBy("date_key").collect()
    assert len(cal) == 107
    assert (cal[0].date_key, cal[0].day_of_week) == (D(2017, 12, 30), 6)
    assert (cal[-1].date_key, cal[-1].day_of_week) == (D(2018, 4, 15), 0)


def test_rollups(spark, edge):
    pay = {r.order_id: (r.payment_total, r.payment_rows) for r in jobs.order_payment_rollup(spark, edge).collect()}
    assert pay == {"o1": (100.0, 2), "o2": (50.0, 1), "o3": (19.0, 1), "o4": (8.0, 1)}
    rev = {r.order_id: (r.review_score_avg, r.first_review_created_ts)
           for r in jobs.order_review_rollup(spark, edge).collect()}
    assert rev == {"o1": (4.5, dt.datetime(2018, 2, 3)), "o2": (None, None), "o5": (7.0, None)}


def test_fact_and_reconciliation(spark, edge):
    assert jobs.fact_order_item(spark, edge).count() == 6
    assert rows(jobs.fact_row_reconciliation(spark, edge)) == [(7, 6)]
    assert rows(jobs.fact_null_key_profile(spark, edge)) == [(0, 0, 0, 0)]


def test_checks_list_offenders(spark, edge):
    assert rows(jobs.check_pk_unique(spark, edge)) == [("o5", "1", 2)]
    assert [r.order_id for r in jobs.check_non_negative_money(spark, edge).collect()] == ["o3"]
    assert rows(jobs.check_date_fk(spark, edge)) == [(None,)]
    assert rows(jobs.check_customer_fk(spark, edge)) == [("c9",)]
    assert rows(jobs.check_product_fk(spark, edge)) == [("p9",)]
    assert rows(jobs.check_seller_fk(spark, edge)) == [("s9",)]
    assert rows(jobs.check_review_score_range(spark, edge)) == [(7.0,)]


def test_results_count_rows_and_gate_raises(spark, edge):
    results = dict(rows(mart.qa_results(spark, edge)))
    assert results == {
        "fact_pk_unique (order_id, order_item_id)": 1, "no_negative_money": 1,
        "purchase_date_key_exists_in_dim_date": 2, "customer_fk_exists": 2, "product_fk_exists": 2,
        "seller_fk_exists": 2, "review_score_avg_in_1_to_5": 2,
    }
    with pytest.raises(Exception, match="QA tests failed. See qa.test_results."):
        mart.qa_gate(spark, edge).collect()
    with pytest.raises(Exception, match="QA tests failed. See qa.test_results."):
        mart.qa_gate(spark, edge).count()
    stored = dict(rows(spark.table("qa.test_results")))
    assert stored == results


def test_gate_passes_on_clean_results(spark):
    from shopstar.operators.quality import qa_gate

    clean = spark.createDataFrame([("a", 0), ("b", 0)], "test_name string, failing_rows bigint")
    empty = spark.createDataFrame([], "test_name string, failing_rows bigint")
    assert rows(qa_gate(clean)) == [(1,)]
    assert rows(qa_gate(empty)) == [(1,)]
    assert qa_gate(clean).count() == 1


def test_report_order(spark, edge):
    report = rows(mart.qa_report(spark, edge))
    assert [r[2] for r in report] == ["FAIL"] * 7
    assert [r[1] for r in report] == [2, 2, 2, 2, 2, 1, 1]
    assert [r[0] for r in report][:2] == ["customer_fk_exists", "product_fk_exists"]


def test_year_month_rollup_counts_payment_per_item(spark, edge):
    assert rows(jobs.year_month_rollup(spark, edge, year=2018)) == [
        (2018, 1, 2, 200.0), (2018, 2, 1, 50.0), (2018, 4, 1, 19.0)
    ]


def test_rolling_mean_counts_rows(spark, edge):
    got = [r.rev_roll3 for r in jobs.revenue_rolling_3m(spark, edge).collect()]
    assert got == pytest.approx([200.0, 125.0, 269.0 / 3])


def test_top_categories_merge_unknown(spark, edge):
    assert rows(jobs.top_categories(spark, edge)) == [("toys", 150.0), ("unknown", 119.0)]


def test_cohorts(spark, edge):
    assert rows(jobs.cohort_activity(spark, edge)) == [("2018-01", 0, 1), ("2018-01", 1, 1), ("2018-04", 0, 1)]
    grid = rows(jobs.cohort_pivot(spark, edge))
    assert grid[0][:3] == ("2018-01", 1, 1) and sum(grid[0][3:]) == 0


def test_state_totals(spark, edge):
    assert rows(jobs.state_totals(spark, edge)) == [
        ("SP", 158.0, 3, 2, 52.67, 36.0), ("RJ", 19.0, 1, 1, 19.0, None)
    ]


def test_delivery_histogram(spark, edge):
    hist = rows(jobs.delivery_histogram(spark, edge))
    assert len(hist) == 30
    assert {(b, n) for b, _, n in hist if n} == {(2.0, 1), (58.0, 1)}


def test_cohort_matrix_by_person(spark, edge):
    m = jobs.cohort_matrix(spark, edge).first()
    assert m.cohort_months == ["2017-12-01", "2018-01-01"]
    assert m.months_since == list(range(13))
    assert m.matrix[0] == [1] + [0] * 12
    assert m.matrix[1] == [1, 1, 0, 1] + [0] * 9


def test_resolvers_pick_columns_and_fail_without_them(spark, edge):
    shop = Shop(spark, edge)
    full = rows(kpi.revenue_by_resolved_measure(shop.fact, shop.dim_date))
    price_only = rows(kpi.revenue_by_resolved_measure(shop.fact.drop("payment_total", "freight_value"), shop.dim_date))
    assert full[0] == (D(2018, 1, 1), 200.0)
    assert price_only[0] == (D(2018, 1, 1), 90.0)
    with pytest.raises(kpi.MissingColumnError):
        kpi.resolve_revenue(shop.fact.drop("payment_total", "freight_value", "item_price"))
    renamed = shop.dim_date.withColumnRenamed("date_key", "day_start")
    assert rows(kpi.revenue_by_resolved_date(shop.fact, renamed)) == rows(kpi.revenue_by_month(shop.fact, shop.dim_date))
    with pytest.raises(kpi.MissingColumnError):
        kpi.resolve_calendar_date(shop.dim_date.drop("date_key"))
    pt = shop.dim_product.drop("category_en").withColumnRenamed("category_pt", "PRODUCT_CATEGORY_NAME")
    assert kpi.resolve_category(pt) == "PRODUCT_CATEGORY_NAME"
    with pytest.raises(kpi.MissingColumnError):
        kpi.resolve_category(shop.dim_product.drop("category_en", "category_pt"))


def test_quarantine_split_is_complete(spark, edge):
    q = {(r.order_id, r.price, r.reason) for r in mart.quarantine_bad_lines(spark, edge).collect()}
    assert q == {("o5", "oops", "bad_price"), ("o9", "10.00", "orphan_order")}
    accepted = spark.table("stg.order_items_accepted").count()
    assert accepted + len(q) == 7
