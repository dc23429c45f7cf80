"""Structured Streaming jobs over raw exports that arrive as files.

Every job reads a folder of arriving raw Parquet files with the raw table's
all-text schema, keeps its progress in a checkpoint folder, and writes to a
sink that makes each record land exactly once across stops and restarts:

- The fact build merges each micro-batch into a stored table.
- Other row-producing jobs (ingest, dedup, alerts, hourly counts) use
  the file sink in append mode; its commit log in `<output>/_spark_metadata`
  makes a replayed micro-batch invisible to readers, and `read_sink` reads
  only committed files.
- Running aggregates (daily revenue, line-quality counts) use complete
  output and write each micro-batch's whole result into an append-only
  folder tagged with the batch id; `read_latest_epoch` returns the result of
  the newest batch. A replayed batch rewrites the same rows, so readers that
  collapse exact copies see the same answer.

Jobs run with `availableNow`: they process everything that has arrived,
then stop; running them again resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.labels import elapsed_days
from shopstar.functions.parse import parse_double, parse_timestamp
from shopstar.operators import model, staging
from shopstar.plans import mart
from shopstar.sources import store
from shopstar.sources.raw import raw_schema


def raw_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw rows from Parquet files arriving in `source_dir`."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run_to_sink(df: DataFrame, output: str, checkpoint: str, name: str) -> None:
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start(output)
    )
    q.awaitTermination()


def read_sink(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Committed rows of a file-sink output folder."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(output)


# ---------------------------------------------------------------- ingest


def ingest_orders(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Type arriving raw orders and append them to the stored table at
    `output`, each input row exactly once (repeats in the input stay repeats).
    Returns the stored table."""
    typed = staging.typed(raw_stream(spark, source_dir, "shop_orders", max_files_per_trigger), "shop_orders")
    _run_to_sink(typed, output, checkpoint, "ingest_orders")
    return read_sink(spark, output)


def dedup_order_lines(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct raw order line once; repeats of all seven columns
    are dropped however late they arrive.

    The deduplication state holds one key per distinct line, hash-partitioned
    across tasks by the whole row; no watermark bounds it, because repeats may
    arrive at any distance. On a cluster, use the RocksDB state store
    provider so that state lives on local disk rather than in the JVM heap.
    """
    lines = raw_stream(spark, source_dir, "order_lines", max_files_per_trigger)
    distinct = lines.dropDuplicates(list(lines.columns))
    _run_to_sink(distinct, output, checkpoint, "dedup_order_lines")
    return read_sink(spark, output)


def late_delivery_alerts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit one alert per order delivered after its estimate: (order_id,
    days_late). Only late orders enter the deduplication state, keyed by
    order id, so an order repeated in the input alerts once."""
    orders = staging.typed(raw_stream(spark, source_dir, "shop_orders", max_files_per_trigger), "shop_orders")
    delivered, estimated = F.col("order_delivered_customer_ts"), F.col("order_estimated_delivery_ts")
    late = (
        orders.where(delivered.isNotNull() & estimated.isNotNull() & (delivered > estimated))
        .select("order_id", elapsed_days(delivered, estimated).alias("days_late"))
        .dropDuplicates(["order_id"])
    )
    _run_to_sink(late, output, checkpoint, "late_delivery_alerts")
    return read_sink(spark, output)


#: The batch of the stream that a fact row came with.
ARRIVED_IN = "arrived_in"


def build_fact_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                      orders: DataFrame, payments: DataFrame, reviews: DataFrame,
                      max_files_per_trigger: int | None = None, name: str = "fact_order_item_stream",
                      order_buckets: int = 16) -> DataFrame:
    """Turn arriving order lines into fact rows, merge each batch into the stored
    table `mart.<name>`, and return the fact. Orders, payments and reviews are
    static typed tables; each line joins them exactly as in the batch fact, so
    the stored fact equals the batch fact as a multiset.

    A line that arrives again adds a row, as it does in the batch fact. Rows are
    therefore merged by key and batch: a batch that runs again after a failure
    replaces what it had written, and no batch rewrites the rows of another. The table belongs to its checkpoint folder; with
    an unused one, the stream and the table start over.

    Orders, with their payment totals and review scores, are laid out in
    `order_buckets` folders by a hash of their id before the stream starts, and a batch reads only the folders of its own orders.
    Choose as many as there are GB of orders.
    """
    if store.facts_about(spark, "mart", name).get("checkpoint") != checkpoint:
        if store.exists(spark, f"{checkpoint}/offsets"):
            raise ValueError(f"mart.{name} isn't the table that {checkpoint} has filled; choose an unused folder")
        no_lines = staging.typed(spark.createDataFrame([], raw_schema("order_lines")), "order_lines")
        nothing = mart.fact_from_batch(orders, no_lines, payments, reviews).limit(0)
        mart.store_mergeable_fact(
            nothing.withColumn(ARRIVED_IN, F.lit(0).cast("long")), name=name, facts={"checkpoint": checkpoint}, apart=ARRIVED_IN)

    bucket = mart.order_bucket(order_buckets)
    rated = model.rated_orders(orders, model.order_payment_rollup(payments), model.order_review_rollup(reviews))
    by_order = store.materialized(rated.withColumn(mart.MERGE_BUCKET, bucket), "stream-orders", mart.MERGE_BUCKET)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = staging.typed(batch, "order_lines")
        own = [row[0] for row in lines.select(bucket).distinct().collect()]
        known = by_order.where(F.col(mart.MERGE_BUCKET).isin(own))
        rows = model.fact_of_rated_orders(lines, known).withColumn(ARRIVED_IN, F.lit(batch_id).cast("long"))
        mart.merge_into_fact(spark, rows, name=name, keys=("order_id", "order_item_id", ARRIVED_IN))

    q = (
        raw_stream(spark, source_dir, "order_lines", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .queryName("build_fact_stream")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.stored_table(spark, "mart", name).select(*model.FACT_COLUMNS)


REMINDERS = "order_id string, customer_id string, remind_on date"


def collect_for_reminders(spark: SparkSession, orders_dir: str, reviews_dir: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Take in what has arrived of orders and reviews: the delivered orders and
    the day to remind their buyers, a week after delivery, and when each order
    was reviewed. Both are appended exactly once below `output`."""
    orders = staging.typed(raw_stream(spark, orders_dir, "shop_orders", max_files_per_trigger), "shop_orders")
    delivered = orders.where("order_delivered_customer_ts is not null").select(
        "order_id", "customer_id", F.date_add(F.col("order_delivered_customer_ts").cast("date"), 7).alias("remind_on"))
    _run_to_sink(delivered.dropDuplicates(["order_id"]), f"{output}/delivered", f"{checkpoint}/delivered", "delivered_orders")
    reviews = raw_stream(spark, reviews_dir, "order_reviews", max_files_per_trigger).select(
        "order_id", parse_timestamp("review_creation_date").cast("date").alias("created"))
    _run_to_sink(reviews, f"{output}/reviews", f"{checkpoint}/reviews", "reviews_of_orders")


def write_review_reminders(spark: SparkSession, output: str, until: dt.date | None = None) -> DataFrame:
    """Add a reminder for each delivered order that had no review by its day to
    be reminded, and return all reminders. A review without a readable date
    counts as one in time.

    Run it with `until` some days back, so that reviews have arrived, or without
    it once both streams have ended. What is already written isn't written
    again, also after a run that stopped halfway.
    """
    path = f"{output}/reminders"
    spark.createDataFrame([], REMINDERS).write.mode("ignore").parquet(path)
    written = spark.read.schema(REMINDERS).parquet(path)
    first = read_sink(spark, f"{output}/reviews").groupBy("order_id").agg(
        F.min(F.coalesce("created", F.lit("0001-01-01").cast("date"))).alias("created"))
    due = read_sink(spark, f"{output}/delivered").where(F.lit(True) if until is None else F.col("remind_on") <= until)
    missing = due.join(first, "order_id", "left").where("created is null or created > remind_on").join(
        written.select("order_id"), "order_id", "left_anti")
    # The same files can't be read and added to at once.
    store.materialized(missing.select("order_id", "customer_id", "remind_on"), "new-reminders").write.mode("append").parquet(path)
    return spark.read.schema(REMINDERS).parquet(path)


ARRIVALS = "order_id string, order_purchase_timestamp string, arrived_at string"


def _arrivals(spark: SparkSession, source_dir: str, lateness: str, max_files_per_trigger: int | None) -> DataFrame:
    """Arriving orders with event_time and set_aside: null for an order that
    counts, else why it doesn't ("no time", "in the future" of its arrival, or
    "late", by more than `lateness`)."""
    reader = spark.readStream.schema(ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bought = parse_timestamp("order_purchase_timestamp").cast("timestamp")
    arrived = parse_timestamp("arrived_at").cast("timestamp")
    why = (
        F.when(bought.isNull() | arrived.isNull(), "no time")
        .when(bought > arrived, "in the future")
        .when(bought < arrived - F.expr(f"INTERVAL {lateness}"), "late")
    )
    return reader.parquet(source_dir).select(bought.alias("event_time"), why.alias("set_aside"))


def hourly_orders_watermarked(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                              lateness: str = "2 days", max_files_per_trigger: int | None = 1) -> DataFrame:
    """Hourly order counts by purchase time, from a feed of orders in the order
    of their arrival. Each hour is emitted once, after the watermark (latest
    purchase time seen minus `lateness`) passes its end.

    Only orders that arrived within `lateness` of their purchase count and move
    the watermark. A mistyped purchase time in the future therefore can't close
    hours that are still coming in, and no counted order is ever too late.
    `set_aside_orders` counts the others.
    """
    hourly = (
        _arrivals(spark, source_dir, lateness, max_files_per_trigger)
        .where("set_aside is null").select("event_time")
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
            "orders",
        )
    )
    _run_to_sink(hourly, output, checkpoint, "hourly_orders_watermarked")
    return read_sink(spark, output)


def set_aside_orders(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                     lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running number of orders that `hourly_orders_watermarked` doesn't count,
    by reason."""
    rows = _arrivals(spark, source_dir, lateness, max_files_per_trigger).where("set_aside is not null")
    _run_complete(
        rows.groupBy("set_aside").agg(F.count(F.lit(1)).alias("orders")), output, checkpoint, "set_aside_orders")
    return read_latest_epoch(spark, output)


# ------------------------------------------------------ running aggregates


def _run_complete(df: DataFrame, output: str, checkpoint: str, name: str) -> None:
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        tries = {"epoch": F.lit(epoch_id).cast("long"), "attempt": F.lit(time.time_ns())}
        batch.withColumns(tries).write.mode("append").partitionBy(*tries).parquet(output)

    q = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_latest_epoch(spark: SparkSession, output: str) -> DataFrame:
    """Result of the newest micro-batch written by a complete-mode job. If a
    batch was replayed after a failure, its last attempt counts."""
    rows = spark.read.parquet(output)
    newest = rows.agg(F.max(F.struct("epoch", "attempt")).alias("newest"))
    return (
        rows.join(F.broadcast(newest), F.struct("epoch", "attempt") == F.col("newest"))
        .drop("epoch", "attempt", "newest")
    )


def daily_item_revenue(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       distinct_orders: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running item count and item revenue (price + freight where both parse)
    per purchase date, as order lines arrive, joined to the static orders.
    Money is summed as decimals, so the order of arrival doesn't matter."""
    lines = staging.typed(raw_stream(spark, source_dir, "order_lines", max_files_per_trigger), "order_lines")
    # Every batch reads them.
    o = store.materialized(distinct_orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", F.col("order_purchase_ts").cast("date").alias("purchase_date")), "order-dates")
    money = lambda name: F.col(name).cast("decimal(24,6)")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    daily = (
        lines.join(o, "order_id")
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.when(both, money("price") + money("freight_value"))).cast("double").alias("item_revenue"),
        )
    )
    _run_complete(daily, output, checkpoint, "daily_item_revenue")
    return read_latest_epoch(spark, output)


def line_quality_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of order lines, lines with a bad price (missing,
    unparsable or negative) and lines missing a product or seller."""
    lines = raw_stream(spark, source_dir, "order_lines", max_files_per_trigger)
    price = parse_double("price")
    bad_price = price.isNull() | (price < 0)
    missing = F.col("product_id").isNull() | F.col("seller_id").isNull()
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(bad_price, 1).otherwise(0)), F.lit(0)).cast("long").alias("bad_price"),
        F.coalesce(F.sum(F.when(missing, 1).otherwise(0)), F.lit(0)).cast("long").alias("missing_key"),
    )
    _run_complete(counts, output, checkpoint, "line_quality_counts")
    return read_latest_epoch(spark, output)
