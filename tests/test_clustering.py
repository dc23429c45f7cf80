"""The clustered fact: same rows, and filters on any of its keys skip files."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopstar.plans import mart
from shopstar.sources import store


def files_to_read(df, column, value):
    """Files whose smallest and largest values of `column` admit `value`."""
    found = 0
    for path in df.inputFiles():
        meta = pq.read_metadata(path.removeprefix("file://"))
        stats = [meta.row_group(i).column(meta.schema.names.index(column)).statistics for i in range(meta.num_row_groups)]
        found += any(s is not None and s.has_min_max and s.min <= value <= s.max for s in stats)
    return found


def test_filters_on_every_key_skip_files(spark, tmp_path):
    """Made-up sales: one seller holds a third of them, and some have no product."""
    name = lambda c: F.md5(c.cast("string").cast("binary"))
    n = F.col("id")
    rows = spark.range(40_000).select(
        name(n).alias("order_id"), F.date_add(F.lit("2020-01-01").cast("date"), (n % 700).cast("int")).alias("purchase_date_key"),
        name(F.when(n % 3 == 0, -1).otherwise(F.pmod(F.hash(n), F.lit(500)))).alias("seller_id"),
        F.when(n % 50 > 0, name(F.pmod(F.xxhash64(n), F.lit(300)))).alias("product_id"))
    fact = store.materialized(rows, "made-up-fact")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set(coalesce, "false")
    try:
        clustered = mart.write_fact_clustered(fact, name="clustering_test")
        by_date = store.replace_table(fact.repartitionByRange("purchase_date_key", "order_id"), "mart", "by_date_test")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set(coalesce, "true")
    assert clustered.count() == fact.count() and clustered.exceptAll(fact).isEmpty()
    busy = fact.groupBy("seller_id").count().orderBy(F.desc("count")).first().seller_id
    small, product = fact.where(F.col("seller_id") != busy).select("seller_id", "product_id").dropna().first()
    n_files = len(clustered.inputFiles())
    read = [files_to_read(clustered, c, v) / n_files for c, v in (("seller_id", busy), ("seller_id", small), ("product_id", product))]
    assert read[0] < 0.6 and read[1] < 0.5 and read[2] < 0.5, read
    for column, value in (("seller_id", busy), ("seller_id", small), ("product_id", product)):
        assert files_to_read(by_date, column, value) > 0.9 * len(by_date.inputFiles())


def test_place_among_cuts_counts_those_up_to_the_number(spark):
    cuts = [1, 1, 4, 6, 6, 6, 9]
    numbers = [None, *range(11)]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    found = {r.n: r.place for r in df.select("n", mart._cuts_up_to(df.n, cuts, 3).alias("place")).collect()}
    assert found == {n: sum(c <= n for c in cuts) if n is not None else 0 for n in numbers}
