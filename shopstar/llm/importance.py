"""Resample a corpus so that it resembles a target text collection.

Every run of a few words is a feature and falls into one of a fixed number of
buckets by its CRC-32. A bucket that is likelier in the target than in the
corpus raises the weight of the documents that use it. Documents are then drawn
without replacement, with chances that grow with their weight: the highest sums
of weight and Gumbel noise are taken.

Each document is read once. The CRCs of its prefixes are kept, and the CRC of
any run of words follows from those of the two prefixes that end before and
after it, however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import documents, numbered, stored

BUCKETS = 10_000

#: Letters and digits, lower-cased, and all bytes of other characters stay; the
#: rest separates words.
SEPARATED = bytes(range(256)).lower().translate(
    bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)))


def _byte_steps() -> np.ndarray:
    """[k][i][b]: what byte i with value b of a CRC becomes after 2**k zero bytes."""
    step = np.arange(256, dtype="u4")
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ 0xEDB88320, step >> 1).astype("u4")
    single = np.arange(256, dtype="u4")[None] << np.arange(0, 32, 8, dtype="u4")[:, None]
    tables = [step[single & 255] ^ single >> 8]
    while len(tables) < 32:
        tables.append(_advance(tables[-1], tables[-1]))
    return np.array(tables)


def _advance(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


STEPS = _byte_steps()


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of a text which goes on for `n_bytes` more."""
    crc = crc.copy()
    for k in range(int(n_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero(n_bytes >> k & 1)
        crc[at] = _advance(crc[at], STEPS[k])
    return crc


def run_crcs(text: str | None, longest: int = 1) -> tuple[int, np.ndarray]:
    """(number of words, CRC-32 of every run of 1 to `longest` words joined by
    one space, repeats included). Null gives no words."""
    words, crc = (text or "").encode().translate(SEPARATED).split(), 0
    ends = np.array([0] + [crc := crc32(word, crc32(b" ", crc)) for word in words], "u4")
    starts = _advance(ends, STEPS[0]) ^ np.uint32(crc32(b" "))
    at = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    runs = [
        ends[n:] ^ shifted(starts[:-n], at[n:] - at[:-n] - 1) for n in range(1, min(longest, len(words)) + 1)]
    return len(words), np.concatenate(runs) if runs else np.zeros(0, "u4")


def features(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_words, n_features and the
    buckets of all features (32-bit numbers) of every row, stored."""

    @F.pandas_udf("struct<n_words:long, buckets:binary>")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [run_crcs(t, longest) for t in texts]
            yield pd.DataFrame({
                "n_words": np.array([n for n, _ in found], "i8"),
                "buckets": [(crcs % buckets).astype("<u4").tobytes() for _, crcs in found]})

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), of_text("text").alias("f"))
    return stored(rows.select(
        "doc_id", "text_key", "f.n_words", (F.octet_length("f.buckets") / 4).cast("long").alias("n_features"), "f.buckets"), "text-features")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all `rows`. Every task adds up its own, so
    at most one number per bucket and task is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for own in batch["buckets"]:
                total += np.bincount(np.frombuffer(own, "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = rows.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, "i8")
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural logarithm each bucket is likelier in
    the target, with one more feature counted in every bucket of both."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        floor(1000 * log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], "i8")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id, so that reruns agree."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(u)))


def ranked(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
           buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_key, n_features,
    weight, score, and rank: 1, 2, 3, ... for the drawn documents, else null.

    `target` has a text column. Drawn are `percent` of the documents with at
    least `least_words` words, rounded down; of equal scores, the smaller doc_id
    (null last) comes first. Null, empty and wordless texts weigh 0 and are only
    drawn if `least_words` is 0. Repeated rows count each. Other columns are ignored.
    """
    rows = features(docs, longest, buckets)
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("long")
    def total_gain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([int(gain[np.frombuffer(own, "<u4")].sum()) for own in batch], dtype="int64")

    scored = rows.select(
        "doc_id", "text_key", "n_features", total_gain("buckets").alias("weight"), (F.col("n_words") >= least_words).alias("eligible"))
    scored = scored.withColumn("score", F.col("weight") + noise(seed))
    drawn = rows.where(F.col("n_words") >= least_words).count() * percent // 100
    placed = numbered(scored, F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return placed.select(
        "doc_id", "text_key", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, with their columns; options as for `ranked`. Rows
    that repeat both id and text are drawn together."""
    drawn = ranked(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_id"), "text_key")
    same = docs["doc_id"].eqNullSafe(drawn["_id"]) & (F.xxhash64(docs["text"]) == drawn["text_key"])
    return docs.join(drawn, same, "left_semi")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that best resembles the benchmark texts, and
    the weight of every document."""
    return ranked(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).drop("text_key")
