"""Spark settings these jobs are tuned for on a large cluster.

Each value is applied only when the session (or spark-submit) has not set
it, so cluster-wide choices always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and turn sort-merge joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Parquet splits of a size that keeps tasks short and memory bounded.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keep streaming deduplication state on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def explicitly_set(spark: SparkSession) -> set[str]:
    """Keys set on this session or its launch configuration (not defaults)."""
    return {row[0] for row in spark.sql("SET").collect()}


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each recommended value that was not set explicitly; return what
    was set."""
    given = explicitly_set(spark)
    applied = {}
    for key, value in RECOMMENDED.items():
        if key not in given:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
