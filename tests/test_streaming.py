"""Streaming jobs give the batch answer over the whole input, even when the
input arrives in two rounds and the job is stopped and restarted between
them from its saved progress."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstar.functions.parse import parse_timestamp
from shopstar.plans.shop import Shop
from shopstar.sources.raw import read_raw
from shopstar.streaming import jobs


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def arrive_in_two_rounds(spark, sf_dir, table, run):
    """Write the first half of the rows as files, run, write the rest, run again."""
    base = tempfile.mkdtemp(prefix=f"shopstar-stream-{table}-")
    source, output, checkpoint = (os.path.join(base, p) for p in ("source", "output", "checkpoint"))
    raw = read_raw(spark, sf_dir, table).withColumn("_i", F.monotonically_increasing_id())
    cut = raw.approxQuantile("_i", [0.5], 0.01)[0]
    raw.where(F.col("_i") <= cut).drop("_i").coalesce(1).write.parquet(source, mode="append")
    run(source, output, checkpoint)
    raw.where(F.col("_i") > cut).drop("_i").coalesce(2).write.parquet(source, mode="append")
    return run(source, output, checkpoint)


@pytest.fixture(scope="module")
def shop(spark, odd):
    return Shop(spark, odd)


def test_ingest_keeps_each_row_once(spark, odd, shop):
    out = arrive_in_two_rounds(spark, odd, "shop_orders",
                               lambda s, o, c: jobs.ingest_orders(spark, s, o, c, max_files_per_trigger=1))
    assert multiset(out) == multiset(shop.orders)


def test_dedup_drops_late_repeats(spark, odd):
    out = arrive_in_two_rounds(spark, odd, "order_lines",
                               lambda s, o, c: jobs.dedup_order_lines(spark, s, o, c, max_files_per_trigger=1))
    assert multiset(out) == multiset(read_raw(spark, odd, "order_lines").distinct())


def test_fact_stream_equals_batch_fact(spark, odd, shop):
    places = []

    def run(source, _, checkpoint):
        places[:] = source, checkpoint
        return jobs.build_fact_stream(spark, source, checkpoint, shop.orders, shop.payments, shop.reviews, max_files_per_trigger=1)

    out = arrive_in_two_rounds(spark, odd, "order_lines", run)
    expected = multiset(shop.fact)
    assert multiset(out) == expected
    # The last batch was merged, but the stream stopped before it noted so.
    source, checkpoint = places
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, f))
    assert multiset(run(source, None, checkpoint)) == expected
    with pytest.raises(ValueError, match="unused folder"):
        jobs.build_fact_stream(spark, source, checkpoint, shop.orders, shop.payments, shop.reviews, name="other_fact")


def test_running_counts_cover_whole_stream(spark, odd):
    out = arrive_in_two_rounds(spark, odd, "order_lines",
                               lambda s, o, c: jobs.line_quality_counts(spark, s, o, c, max_files_per_trigger=1))
    lines = read_raw(spark, odd, "order_lines")
    (row,) = out.collect()
    assert row.rows == lines.count()


def test_late_alerts_once_per_order(spark, odd, shop):
    out = arrive_in_two_rounds(spark, odd, "shop_orders",
                               lambda s, o, c: jobs.late_delivery_alerts(spark, s, o, c, max_files_per_trigger=1))
    ids = [r.order_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    late = shop.distinct_orders.where(F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts"))
    assert set(ids) == {r.order_id for r in late.collect()}


def test_hourly_counts_lose_no_order(spark, sf001):
    """One made-up order of 2031 arrives with the first quarter of the feed."""
    base = tempfile.mkdtemp(prefix="shopstar-hourly-")
    source = os.path.join(base, "source")
    feed = spark.read.parquet(os.path.join(sf001, "order_arrivals.parquet")).toPandas().sort_values("arrived_at")
    feed.loc[feed.index[5], "order_purchase_timestamp"] = "2031-01-01 00:00:00"
    for i in range(4):
        part = feed.iloc[i * len(feed) // 4 : (i + 1) * len(feed) // 4]
        spark.createDataFrame(part, jobs.ARRIVALS).coalesce(1).write.mode("append").parquet(source)
        hours = jobs.hourly_orders_watermarked(
            spark, source, os.path.join(base, "hours"), os.path.join(base, "hours-progress"))
    aside = jobs.set_aside_orders(spark, source, os.path.join(base, "aside"), os.path.join(base, "aside-progress"))
    counted, aside = hours.collect(), {r.set_aside: r.orders for r in aside.collect()}
    assert len({r.hour_start for r in counted}) == len(counted)
    assert aside["in the future"] >= 1 and aside["late"] > 0
    last = max(r.hour_end for r in counted)
    bought = spark.createDataFrame(feed, jobs.ARRIVALS).select(
        parse_timestamp("order_purchase_timestamp").alias("bought"), parse_timestamp("arrived_at").alias("arrived"))
    still_open = bought.where(
        (F.col("bought") >= F.lit(last)) & (F.col("bought") <= F.col("arrived"))
        & (F.col("bought") >= F.col("arrived") - F.expr("INTERVAL 2 days"))).count()
    assert sum(r.orders for r in counted) + sum(aside.values()) + still_open == len(feed)
    assert still_open < len(feed) / 50


def test_replayed_batch_counts_once(spark, tmp_path):
    """The batch was written twice, with sums that differ in the last digit."""
    out = str(tmp_path / "out")
    for epoch, attempt, revenue in ((1, 1, 5.0), (2, 2, 0.30000000000000004), (2, 3, 0.3)):
        spark.createDataFrame([("2020-01-01", revenue, epoch, attempt)], "day string, revenue double, epoch long, attempt long") \
            .write.mode("append").partitionBy("epoch", "attempt").parquet(out)
    assert [tuple(r) for r in jobs.read_latest_epoch(spark, out).collect()] == [("2020-01-01", 0.3)]


def test_a_batch_leaves_the_files_of_earlier_batches_alone(spark, sf0001, tmp_path):
    shop = Shop(spark, sf0001)
    source = f"{tmp_path}/source"

    def first_batch_files():
        jobs.build_fact_stream(
            spark, source, f"{tmp_path}/checkpoint", shop.orders, shop.payments, shop.reviews, name="fact_files_test")
        return set(spark.table("mart.fact_files_test").where(F.col(jobs.ARRIVED_IN) == 0).inputFiles())

    for lines in ("substring(order_id, 1, 1) < '8'", "substring(order_id, 1, 1) >= '8'"):
        shop.raw("order_lines").where(lines).write.mode("append").parquet(source)
        if lines.endswith("< '8'"):
            before = first_batch_files()
    assert before and first_batch_files() == before
