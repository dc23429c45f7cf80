"""A blocked Bloom filter kept in DataFrames.

The filter is an array of 64-bit words. A hash picks one word and three bits
of it, so a membership test reads a single word. The table holds only words
with a set bit and never more than WORDS rows, so it can be broadcast at any
corpus size; a corpus that fills it up only gets more false positives, and
callers decide those rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.common import whole_row

#: Words of the filter: 2^21 rows of 16 bytes, 134 million bits.
WORDS = 1 << 21


def _word(h: Column) -> Column:
    return h.bitwiseAND(F.lit(WORDS - 1))


def _bits(h: Column) -> Column:
    one = [
        F.call_function("shiftleft", F.lit(1).cast("long"),
                        F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int"))
        for shift in (40, 46, 52)
    ]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2])


def _table(slots: DataFrame) -> DataFrame:
    return slots.groupBy("_word").agg(F.bit_or("_bits").alias("_filter"))


def containing(hashes: DataFrame, column: str) -> DataFrame:
    """The filter with every hash of `column`."""
    return _table(hashes.select(_word(F.col(column)).alias("_word"), _bits(F.col(column)).alias("_bits")))


def containing_repeated(hashes: DataFrame, column: str) -> DataFrame:
    """The filter with every hash that occurs at least twice in `column`.

    Word and bits of each hash are counted (combined before the shuffle), and
    those seen more than once are set.
    """
    slots = hashes.select(_word(F.col(column)).alias("_word"), _bits(F.col(column)).alias("_bits"))
    return _table(slots.groupBy("_word", "_bits").agg(F.count("*").alias("_n")).where("_n > 1"))


def split(rows: DataFrame, h: Column, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose hash `h` may be in the filter, rows whose hash surely is not).

    The filter is broadcast, so no row moves.
    """
    marked = rows.select(whole_row(rows), h.alias("_h")).withColumn("_word", _word(F.col("_h"))).join(
        F.broadcast(table), "_word", "left")
    inside = F.coalesce(F.col("_filter").bitwiseAND(_bits(F.col("_h"))) == _bits(F.col("_h")), F.lit(False))
    return marked.where(inside).select("_row.*"), marked.where(~inside).select("_row.*")
