"""Exact deduplication of texts that differ only in white space.

A first pass puts the text hashes seen more than once into a Bloom filter. A
second pass tests every row against it: rows surely without a copy pass
straight through, and only the rest is shuffled and grouped by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm import bloom
from shopstar.llm.common import attach, documents, stored, whole_row


def text_sha256(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without ASCII white space; null
    counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "").cast("binary"), 256)


def _hash(sha: Column) -> Column:
    """The first 15 hex digits as a number: a hash that costs nothing more."""
    return F.conv(F.substring(sha, 1, 15), 16, 10).cast("long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, keep_id, group_size,
    kept, text_sha256.

    Of equal texts, the one with the most code points before white space is
    removed stays, then the one with the smallest doc_id (null last). All null,
    empty and blank texts form one group. Rows that repeat both id and text
    count in group_size and share one answer. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            "doc_id",
            text_sha256(F.col("text")).alias("text_sha256"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        ),
        "text-hashes",
    )
    h = _hash(F.col("text_sha256"))
    repeated = stored(bloom.containing_repeated(rows.select(h.alias("h")), "h"), "repeated-texts")
    maybe, single = bloom.split(rows, h, repeated)
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    groups = stored(
        maybe.groupBy("text_sha256").agg(best["keep_id"].alias("keep_id"), F.count("*").alias("group_size")),
        "text-groups",
    )
    grouped = attach(maybe, groups, "text_sha256", "group_size", rows.count())
    alone = single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, one of each group, with their columns.

    The choice is that of `duplicate_groups`; rows equal in id and length are
    told apart by their text, so one row stays even of wholly repeated rows.
    Spark keeps the best row of each group per task before it shuffles, so a
    group with a large share of the corpus sends one row per task.
    """
    sha = text_sha256(F.col("text"))
    repeated = stored(bloom.containing_repeated(docs.select(_hash(sha).alias("h")), "h"), "repeated-texts")
    maybe, single = bloom.split(docs, _hash(sha), repeated)
    order = Window.partitionBy("sha").orderBy(
        F.coalesce(F.length("_row.text"), F.lit(0)).desc(), F.col("_row.doc_id").asc_nulls_last(), F.col("_row.text"))
    best = (
        maybe.select(whole_row(maybe), sha.alias("sha")).withColumn("rank", F.row_number().over(order))
        .where("rank = 1").select("_row.*")
    )
    return single.unionByName(best)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return duplicate_groups(documents(spark, root))
