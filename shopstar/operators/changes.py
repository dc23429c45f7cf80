"""What changed between two loads of a table, and how to bring a copy up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: key, change ("added", "removed" or
    "changed"), changed_columns (their names, NULL unless changed) and new_row.

    Both loads have the same columns. Exact copies of a row count once, and rows
    with equal keys must be such copies. NULL equals only NULL. Each load is
    shuffled once, by key.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*new.columns).repartition(key).distinct().select(F.col(key), F.struct(*new.columns).alias(name))

    both = keyed(old, "old_row").join(keyed(new, "new_row"), key, "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old_row.`{c}`").eqNullSafe(F.col(f"new_row.`{c}`")), F.lit(c)) for c in new.columns]),
        lambda c: c.isNotNull())
    change = (
        F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed")
        .when(F.size(differing) > 0, "changed"))
    return both.select(key, change.alias("change"), differing.alias("columns"), "new_row").where("change is not null").select(
        key, "change", F.when(F.col("change") == "changed", F.array_join("columns", ",")).alias("changed_columns"), "new_row")


def with_changes(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """`copy` of the older load, brought up to date by its `table_changes`.
    Applying them again changes nothing."""
    kept = copy.join(changes.select(key), key, "left_anti").select(*copy.columns)
    return kept.unionByName(changes.where("new_row is not null").select("new_row.*").select(*copy.columns))
