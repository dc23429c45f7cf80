"""Near-duplicates by SimHash fingerprints.

Two fingerprints at most r bits apart have a common point within half of r
flips of both. So every distinct fingerprint emits all variants within that
half radius, variants meet in a shuffle, and the fingerprints that meet are
checked for their true distance. No bucket of similar texts is ever compared
pair by pair: at most a few dozen fingerprints can share a variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm import bloom
from shopstar.llm.common import attach, documents, stored, whole_row
from shopstar.llm.components import connected

SHINGLE = 3
RADIUS = 2
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash as a signed number.

    Bits set in over half of the XXH64 hashes (seed 42) of all word shingles,
    repeats included. A-Z is lower-cased. A text with fewer words than a
    shingle is one shingle; a null, empty or blank one gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, shingles, BLOCK):
        part = words[start : min(start + BLOCK, shingles) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > shingles, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_key (a hash of the text) and fp of every row, stored."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash("text").alias("fp")), "fingerprints")


def near_pairs(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints `fp` at most `radius` bits
    apart. Any two fingerprints that close are connected by links, though not
    always by one of their own.

    With an odd radius half of it is rounded up on one side and down on the
    other. Among the fingerprints that meet in a variant, all are within the
    radius of one that came by the smaller half, so each links to the first
    such one.
    """
    small, large = radius // 2, (radius + 1) // 2
    masks = [(sum(1 << b for b in bits), flips) for flips in range(large + 1) for bits in combinations(range(64), flips)]
    signed = [(m - (1 << 64) if m >> 63 else m, flips <= small) for m, flips in masks]
    flips = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(near).alias("near")) for m, near in signed])
    emitted = fingerprints.select("fp", F.explode(flips).alias("v")).select(
        F.col("fp").bitwiseXOR(F.col("v.mask")).alias("variant"), "fp",
        F.when(F.col("v.near"), F.col("fp")).alias("near"))
    met = emitted.withColumn("center", F.min("near").over(Window.partitionBy("variant")))
    return (
        met.where("center != fp").select(F.col("fp").alias("a"), F.col("center").alias("b")).distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, text_key, fp and `first` (doc_id, text_key) of every row: the
    first row, by id (null last), that links of near fingerprints reach.

    Null, empty and blank texts share fingerprint 0, and rows with equal
    fingerprints belong together. Other columns are ignored.
    """
    rows = with_fingerprints(docs, shingle)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    prints = stored(rows.groupBy("fp").agg(F.count("*").alias("n"), F.min(order).alias("first")), "distinct-fingerprints")
    linked = stored(
        connected(near_pairs(prints, radius)).withColumnRenamed("node", "fp").join(prints, "fp"), "linked-fingerprints")
    groups = linked.groupBy("root").agg(F.count("*").alias("n_prints"), F.min("first").alias("group_first"))
    in_groups = attach(linked, groups, "root", "n_prints", linked.count()).select("fp", "group_first")
    firsts = stored(
        prints.join(in_groups, "fp", "left").select("fp", "n", F.coalesce("group_first", "first").alias("first")),
        "fingerprint-groups",
    )
    return attach(rows, firsts, "fp", "n", rows.count()).drop("n")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The first document of each group, with its columns. Rows that repeat
    both id and text count as one document and stay together.

    The ids to drop go into a Bloom filter first, so the text of documents
    that surely stay is not shuffled.
    """
    drop = near_duplicate_groups(docs, shingle, radius).where(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    ).select(F.xxhash64("doc_id", "text_key").alias("row_key"), "doc_id", "text_key")
    drop = stored(drop, "near-duplicates")
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    maybe, stay = bloom.split(docs, key, stored(bloom.containing(drop, "row_key"), "near-duplicates-filter"))
    maybe = maybe.select(whole_row(maybe), key.alias("row_key"), F.xxhash64("text").alias("text_hash"))
    same = (
        (F.col("m.row_key") == F.col("d.row_key")) & F.col("m._row.doc_id").eqNullSafe(F.col("d.doc_id"))
        & (F.col("m.text_hash") == F.col("d.text_key")))
    return stay.unionByName(maybe.alias("m").join(drop.alias("d"), same, "left_anti").select("_row.*"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most 2 bits."""
    groups = near_duplicate_groups(documents(spark, root))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))
