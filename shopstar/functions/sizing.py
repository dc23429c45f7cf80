"""Skew-safe top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Exact top-k rows per group, safe when one group holds much of the data.

    A plain window partitioned by the group sends a whole hot group to one
    task. Here the rows are first split into `salt_buckets` sub-groups by a
    hash of `salt_col` (or of all columns); the top k of each sub-group are
    kept, which is a superset of the group's top k. The final window then
    ranks at most `k * salt_buckets` candidates per group. `order_by` must be
    a total order (include a unique tiebreaker) for the result to be exact.
    """
    salt_source = F.col(salt_col) if salt_col else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_by)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        candidates.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
