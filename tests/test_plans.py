"""Physical-plan properties: filters and column pruning reach the scans,
year partitions are pruned on the laid-out fact, the fact build shuffles
only on the order key, and no plan evaluates Python per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopstar.operators import kpi
from shopstar.plans import jobs, mart
from shopstar.plans.shop import Shop


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def laid(spark, sf0001):
    shop = Shop(spark, sf0001)
    return mart.write_fact_layout(shop.fact), shop.dim_date


def test_rollup_on_layout_prunes_years_and_pushes_dates(laid):
    fact, calendar = laid
    text = plan(kpi.year_month_rollup(fact, calendar, 2020))
    scan = text[text.index("Scan parquet spark_catalog.mart.fact_order_item_by_date"):]
    assert re.search(r"PartitionFilters: \[.*purchase_year.*2020", scan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(purchase_date_key,2020-01-01\)", scan)
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    assert read_schema == "struct<purchase_date_key:date,payment_total:double>"
    assert "BroadcastHashJoin" in text


def test_layout_keeps_every_row(spark, sf0001, laid):
    fact, _ = laid
    plain = Shop(spark, sf0001).fact
    cols = plain.columns
    assert fact.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(fact.select(*cols)).count() == 0


def test_layout_filters_agree_with_plain_fact(spark, sf0001, laid):
    fact, _ = laid
    plain = Shop(spark, sf0001).fact
    some = plain.where("customer_id IS NOT NULL").select("customer_id").first()[0]
    for cond in ["purchase_date_key BETWEEN '2020-03-01' AND '2020-05-31'", f"customer_id = '{some}'",
                 "purchase_date_key IS NULL"]:
        a = plain.where(cond).count()
        b = fact.where(cond).count()
        assert a == b, cond


def test_fact_build_shuffles_only_on_order_id(spark, sf0001):
    text = plan(Shop(spark, sf0001).fact)
    keys = re.findall(r"Arguments: hashpartitioning\(([a-z_]+)#", text)
    assert keys and set(keys) == {"order_id"}


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.revenue_by_month(spark, sf0001))
    lines_scan = text[text.index("order_lines.parquet"):]
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", lines_scan).group(1)
    assert schema == "struct<order_id:string>"


@pytest.mark.parametrize("name", [
    "fact_order_item", "year_month_rollup", "top_categories", "cohort_activity", "state_totals",
    "seller_rank_by_state", "category_revenue_yoy", "monthly_kpi_summary", "cast_failure_profile",
])
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.cohort_activity(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.cohort_activity(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from shopstar.__main__ import available_jobs, main

    assert "build_and_store_mart" not in available_jobs()
    assert main(["timestamp_parse_profile", sf0001, "--show", "5"]) == 0
    assert "null_purchase_ts" in capsys.readouterr().out


def test_recommended_settings_do_not_override(spark):
    from shopstar.settings import RECOMMENDED, apply_recommended

    for k in RECOMMENDED:
        spark.conf.unset(k)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    try:
        applied = apply_recommended(spark)
        assert "spark.sql.files.maxPartitionBytes" not in applied
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
        assert applied["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "256m"
    finally:
        for k in RECOMMENDED:
            spark.conf.unset(k)


def test_command_line_writes_output(spark, sf0001, tmp_path):
    from shopstar.__main__ import main

    out = str(tmp_path / "rollup")
    assert main(["year_month_rollup", sf0001, "--year", "2020", "--output", out]) == 0
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(
        map(tuple, jobs.year_month_rollup(spark, sf0001, 2020).collect())
    )


def test_seller_ranking_is_salted(spark, sf0001):
    text = plan(jobs.seller_rank_by_state(spark, sf0001))
    keys = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert any("seller_state" in k and "_salt" in k for k in keys)
    assert any(k.startswith("seller_state") and "_salt" not in k for k in keys)


def test_dashboard_documents_share_their_inputs(spark, sf0001):
    orders, placed, sold = mart.dashboard_inputs(Shop(spark, sf0001))
    assert all("dashboard-orders" in f for f in orders.inputFiles())
    assert all("dashboard-buyers" in f for f in placed.inputFiles())
    assert not any("order_payments" in f or "order_reviews" in f for f in sold.inputFiles())
