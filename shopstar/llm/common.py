"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.sources.store import storage_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Groups with more than this share of all rows are joined by broadcast; there
#: are fewer than 1 / HOT_SHARE of them, whatever the size of the data.
HOT_SHARE = 0.001

#: Texts in one batch for a Python worker.
TEXTS_AT_ONCE = 1000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the cluster's shared folder and read
    it back: later steps start from these files, also after an executor is
    lost, and Spark plans joins with their true size."""
    small_batches(df.sparkSession)
    path = f"{storage_root(df.sparkSession)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python at most TEXTS_AT_ONCE at a time, as a batch is held
    several times over next to the executor's heap. A smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, TEXTS_AT_ONCE)


def attach(rows: DataFrame, groups: DataFrame, key: str, n_rows: str, total: int) -> DataFrame:
    """`rows` with the columns of `groups` (one row per value of `key`, null
    where there is none), whatever share of the rows one key holds.

    `n_rows` names the column of `groups` with the number of rows of the key,
    and `total` is the number of all rows. The fewer than 1 / HOT_SHARE keys
    that hold more than HOT_SHARE of the rows are broadcast, so their rows stay
    where they are; only keys with a small share are shuffled.
    """
    hot = F.col(n_rows) > HOT_SHARE * total
    frequent = F.broadcast(groups.where(hot))
    by_broadcast = rows.join(frequent, key)
    by_shuffle = rows.join(frequent.select(key), key, "left_anti").join(groups.where(~hot), key, "left")
    return by_broadcast.unionByName(by_shuffle)


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that columns made along the way can't
    clash with those of `df`; `select("_row.*")` gives them back."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("_row")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """`df` with `place`: 0, 1, 2, ... in the given order.

    Spark sorts by range, so every task holds a stretch of the order; only the
    lengths of these stretches are added up in one place.
    """
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_task", F.shiftrightunsigned("_at", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_task").agg(F.count("*").alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_task").select(*df.columns, place.alias("place"))


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
