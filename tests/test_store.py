"""Stored tables replace earlier content, views track their tables, merges
are idempotent, builds are repeatable and JSON documents keep NULLs."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstar.operators import quality, staging
from shopstar.plans import jobs, mart
from shopstar.plans.shop import Shop
from shopstar.sources import store
from shopstar.sources.raw import RAW_TABLES, read_raw


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_table_leaves_nothing_of_the_first_write(spark, sf0001):
    sellers = read_raw(spark, sf0001, "shop_sellers")
    store.replace_table(sellers.where(F.col("seller_state") == "QA"), "stg", "sellers")
    stored = store.replace_table(sellers, "stg", "sellers")
    assert multiset(stored) == multiset(sellers)
    assert multiset(spark.table("stg.sellers")) == multiset(sellers)


def test_view_shows_current_staging_content(spark, sf0001):
    orders = read_raw(spark, sf0001, "shop_orders")
    store.replace_table(orders.limit(5), "stg", "orders_v")
    view = store.replace_view(spark, "stg_t", "orders_v", staging.typed_select_sql("shop_orders", "stg.orders_v"))
    assert view.count() == 5
    store.replace_table(orders, "stg", "orders_v")
    assert spark.table("stg_t.orders_v").count() == orders.count()
    assert multiset(spark.table("stg_t.orders_v")) == multiset(staging.typed(orders, "shop_orders"))


def test_build_twice_gives_same_tables(spark, sf0001):
    first = multiset(mart.build_mart(spark, sf0001))
    second = multiset(mart.build_mart(spark, sf0001))
    assert first == second == multiset(Shop(spark, sf0001).fact)
    assert spark.table("mart.dim_date").count() == Shop(spark, sf0001).dim_date.count()


def test_merge_into_fact_is_idempotent_and_equals_full_build(spark, sf0001):
    shop = Shop(spark, sf0001)
    cutoff = dt.datetime(2020, 7, 1)
    first = F.coalesce(F.col("order_purchase_ts") < F.lit(cutoff), F.lit(False))
    o1, o2 = shop.orders.where(first), shop.orders.where(~first)
    ids1 = o1.select("order_id").distinct()
    i1, i2 = shop.items.join(ids1, "order_id", "left_semi"), shop.items.join(ids1, "order_id", "left_anti")
    mart.store_mergeable_fact(mart.fact_from_batch(o1, i1, shop.payments, shop.reviews),
                              name="fact_merge_test", buckets=8)
    before = {r[0] for r in spark.sql("SHOW PARTITIONS mart.fact_merge_test").collect()}
    batch2 = mart.fact_from_batch(o2, i2, shop.payments, shop.reviews)
    cols = shop.fact.columns
    once = multiset(mart.merge_into_fact(spark, batch2, name="fact_merge_test").select(*cols))
    twice = multiset(mart.merge_into_fact(spark, batch2, name="fact_merge_test").select(*cols))
    assert once == twice == multiset(shop.fact)
    after = {r[0] for r in spark.sql("SHOW PARTITIONS mart.fact_merge_test").collect()}
    assert before <= after


def test_merge_rewrites_only_touched_buckets(spark, sf0001):
    shop = Shop(spark, sf0001)
    fact = shop.fact
    mart.store_mergeable_fact(fact, name="fact_bucket_test", buckets=16)
    one_order = fact.select("order_id").first()[0]
    update = fact.where(F.col("order_id") == one_order).withColumn("order_status", F.lit("updated"))
    before = versions_by(spark.table("mart.fact_bucket_test"), "order_bucket")
    merged = mart.merge_into_fact(spark, update, name="fact_bucket_test")
    assert merged.where(F.col("order_status") == "updated").count() == update.count()
    assert merged.count() == fact.count()
    after = versions_by(merged, "order_bucket")
    changed = {b for b in before if before[b] != after[b]}
    touched = {r.order_bucket for r in merged.where(F.col("order_id") == one_order).select("order_bucket").collect()}
    assert changed == touched and len(touched) == 1


def test_merge_finds_a_fact_that_the_catalog_lacks(spark, sf0001):
    """As in a process other than the one that stored it."""
    fact = Shop(spark, sf0001).fact
    mart.store_mergeable_fact(fact, name="fact_unlisted_test", buckets=3)
    spark.sql("DROP TABLE mart.fact_unlisted_test")
    merged = mart.merge_into_fact(spark, fact.limit(0), name="fact_unlisted_test")
    assert merged.count() == fact.count()


def test_merge_of_one_month_leaves_the_others(spark, sf0001):
    fact = Shop(spark, sf0001).fact
    mart.store_mergeable_fact(fact, name="fact_month_test", buckets=2)
    before = versions_by(spark.table("mart.fact_month_test"), "purchase_month")
    june = fact.where("purchase_date_key between '2020-06-01' and '2020-06-30'")
    merged = mart.merge_into_fact(spark, june, name="fact_month_test")
    after = versions_by(merged, "purchase_month")
    assert {m for m in before if before[m] != after[m]} == {"2020-06"}
    assert multiset(merged.select(*fact.columns)) == multiset(fact)


def test_merge_moves_an_order_to_its_corrected_month(spark, sf0001):
    fact = Shop(spark, sf0001).fact.where("purchase_date_key between '2020-06-01' and '2020-06-30'")
    mart.store_mergeable_fact(fact, name="fact_moved_test", buckets=1)
    moved = fact.withColumn("purchase_date_key", F.lit(dt.date(2020, 7, 1)))
    for _ in range(2):
        merged = mart.merge_into_fact(spark, moved, name="fact_moved_test")
        assert multiset(merged.select(*fact.columns)) == multiset(moved)
        assert {r.purchase_month for r in merged.select("purchase_month").distinct().collect()} == {"2020-07"}


def versions_by(df, partition):
    """Files that the rows of each partition are read from."""
    pairs = df.select(partition, F.input_file_name().alias("file")).distinct().collect()
    out = {}
    for value, name in pairs:
        out.setdefault(value, set()).add(name)
    return out


def test_json_document_keeps_nulls_and_order(spark, tmp_path):
    df = spark.createDataFrame([(2, None), (1, "a")], "k int, v string").orderBy("k")
    path = store.write_json_document(df, str(tmp_path / "doc.json"))
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert json.loads(text) == [{"k": 1, "v": "a"}, {"k": 2, "v": None}]


def test_only_documents_of_this_library_are_replaced(spark, tmp_path):
    path = str(tmp_path / "doc.json")
    for value in ("a", "b"):
        store.write_json_value(spark.createDataFrame([([value],)], "v array<string>"), "v", path)
        assert json.loads((tmp_path / "doc.json").read_text()) == [value]
    assert [p.name for p in tmp_path.iterdir() if p.name[0] not in "._"] == ["doc.json"]
    (tmp_path / "other.json").write_text("kept")
    with pytest.raises(FileExistsError):
        store.write_json_value(spark.createDataFrame([(["c"],)], "v array<string>"), "v", str(tmp_path / "other.json"))
    assert (tmp_path / "other.json").read_text() == "kept"
    (tmp_path / "doc.json").write_text("edited by hand")
    with pytest.raises(FileExistsError):
        store.write_json_value(spark.createDataFrame([(["c"],)], "v array<string>"), "v", path)


def test_removing_superseded_versions_spares_current_and_foreign_ones(spark, tmp_path):
    root = str(tmp_path)
    old = store.replace_table(spark.range(3), "stg", "superseded", root).inputFiles()
    store.replace_table(spark.range(5), "stg", "superseded", root)
    foreign = tmp_path / "stg" / "superseded" / "v-foreign"
    foreign.mkdir()
    removed = store.remove_superseded(spark, root)
    assert len(removed) == 1 and all(removed[0] in f for f in old)
    assert store.remove_superseded(spark, root) == []
    assert foreign.exists() and store.stored_versions(spark, "stg", "superseded", root) == 2
    assert spark.table("stg.superseded").count() == 5


def test_dashboard_numbers_are_those_of_the_jobs(spark, sf0001, tmp_path):
    mart.dashboard_export(spark, sf0001, str(tmp_path))
    shown = {}
    for r in mart.dashboard_numbers(spark, str(tmp_path)).collect():
        shown.setdefault(r.document, {})[r.item, r.field] = r.value
    for r in jobs.state_totals(spark, sf0001).collect():
        assert all(shown["state_totals.json"][r.customer_state, f] == r[f] for f in ("revenue", "orders", "customers", "aov", "delivery_days"))
    bins = {(str(int(r.bin_start)), "orders"): r.orders for r in jobs.delivery_histogram(spark, sf0001).collect()}
    assert shown["delivery_hist.json"] == bins
    grid = jobs.cohort_matrix(spark, sf0001).first()
    assert shown["cohort_matrix.json"] == {
        (month, str(j)): n for month, row in zip(grid.cohort_months, grid.matrix) for j, n in enumerate(row)}
    names = jobs.top_category_names(spark, sf0001).first().categories
    assert shown["top_categories.json"] == {(name, "rank"): i + 1 for i, name in enumerate(names)}


def test_failing_items_add_up_to_the_stored_results(spark, odd):
    mart.build_and_store_mart(spark, odd, show_report=False)
    items = mart.failing_items(spark).groupBy("test_name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("fact_rows").alias("rows")).collect()
    expected = {r.test_name: r.failing_rows for r in spark.table("qa.test_results").collect() if r.failing_rows}
    assert {r.test_name: r["items"] if r.test_name == quality.PK_UNIQUE else r["rows"] for r in items} == expected
    with pytest.raises(Exception, match="QA tests failed"):
        mart.stored_gate(spark).collect()


def test_quality_gate_run_stores_results_before_failing(spark, sf0001):
    report = mart.quality_gate_run(spark, sf0001)
    stored = spark.table("qa.test_results").collect()
    assert len(stored) == 7 and any(r.failing_rows > 0 for r in stored)
    try:
        report.collect()
        raised = False
    except Exception as e:
        raised = "QA tests failed. See qa.test_results." in str(e)
    assert raised


def test_dashboard_export_counts(spark, sf0001):
    counts = dict(tuple(r) for r in mart.dashboard_export(spark, sf0001).collect())
    assert counts["delivery_hist"] == 30 and counts["cohort_matrix"] == 1
    assert counts["top_categories"] <= 20
    assert counts["state_totals"] == jobs.state_totals(spark, sf0001).count()
    assert counts["top_categories"] == len(jobs.top_category_names(spark, sf0001).first().categories)


def test_gate_and_charts_use_the_stored_mart(spark, sf0001):
    built = mart.build_and_store_mart(spark, sf0001, show_report=False)
    before = built.fact.inputFiles()
    sizes = {r.dataset: r.rows for r in mart.kpi_refresh(spark).collect()}
    assert sizes == {name: spark.table(f"kpi.{name}").count() for name in ("revenue_by_month", "top_categories", "cohort_pivot")}
    assert all(sizes.values())
    report = mart.quality_gate_run(spark)
    assert spark.table("qa.test_results").count() == 7
    with pytest.raises(Exception, match="QA tests failed"):
        report.collect()
    assert spark.table("mart.fact_order_item").inputFiles() == before


def test_csv_exports_to_fact_in_one_run(spark, sf0001, tmp_path):
    paths = {}
    for table in RAW_TABLES:
        paths[table] = str(tmp_path / table)
        read_raw(spark, sf0001, table).write.csv(
            paths[table], header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    fact = mart.build_mart_from_csv(spark, paths)
    assert fact.exceptAll(Shop(spark, sf0001).fact).isEmpty() and fact.count() == Shop(spark, sf0001).fact.count()


def test_explicit_root_and_repointed_entry(spark, tmp_path):
    first = store.replace_table(spark.range(3), "stg", "repointed", str(tmp_path))
    assert first.count() == 3
    assert store.replace_table(spark.range(5), "stg", "repointed", str(tmp_path)).count() == 5
    assert store.replace_table(spark.range(2).selectExpr("id as other"), "stg", "repointed", str(tmp_path)).columns == ["other"]


def run_job(*args, fails=False):
    """Run a job in a process of its own."""
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=8 pyspark-shell"}
    done = subprocess.run(
        [sys.executable, "-m", "shopstar", *map(str, args)], env=env, cwd=Path(__file__).parents[1], capture_output=True, text=True)
    assert (done.returncode != 0) == fails, done.stderr[-3000:]
    return done.stdout + done.stderr


def test_other_processes_use_what_one_has_stored(spark, sf0001, tmp_path):
    csv, exported, storage = tmp_path / "csv", tmp_path / "page", tmp_path / "storage"
    for table in RAW_TABLES:
        read_raw(spark, sf0001, table).write.csv(
            str(csv / f"{table}.csv"), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    run_job("csv_to_mart", csv, "--storage", storage)
    run_job("mart_catalogue", "--storage", storage, "--output", tmp_path / "catalogue")
    assert "QA tests failed" in run_job("quality_gate_run", "--storage", storage, fails=True)
    assert "cohort_pivot" in run_job("kpi_refresh", "--storage", storage)
    rows = {r.column_name: r for r in spark.read.parquet(str(tmp_path / "catalogue")).where("table_name = 'fact_order_item'").collect()}
    fact = Shop(spark, sf0001).fact
    assert list(rows) and set(rows) == set(fact.columns)
    for name, kind in fact.dtypes:
        distinct = None if kind == "double" else fact.select(name).na.drop().distinct().count()
        assert (rows[name].column_type, rows[name].rows, rows[name].distinct_values) == (kind, fact.count(), distinct)
        assert rows[name].filled == fact.select(F.count(name)).first()[0]
    # An export of this process takes the place of one by another process.
    mart.json_export(spark, sf0001, str(exported))
    before = (exported / "state_totals.json").read_text()
    code = ("import sys; from pyspark.sql import SparkSession; from shopstar.plans import mart; "
            "mart.json_export(SparkSession.builder.getOrCreate(), *sys.argv[1:]).collect()")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={storage} pyspark-shell"}
    subprocess.run([sys.executable, "-c", code, sf0001, str(exported)], env=env, cwd=Path(__file__).parents[1], check=True)
    mart.json_export(spark, sf0001, str(exported))
    assert (exported / "state_totals.json").read_text() == before
    assert [p.name for p in exported.iterdir() if p.name[0] not in "._"] == ["state_totals.json"]
