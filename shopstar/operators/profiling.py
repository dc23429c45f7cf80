"""Load profiling and validation reports: row counts, parse failures, exact
duplicates, fact reconciliation and NULL keys, and the split of order lines
into accepted and quarantined rows. These report numbers; they never fail a
run.
"""

from __future__ import annotations

from collections.abc import Mapping

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.labels import null_count
from shopstar.functions.parse import rule_sql
from shopstar.operators.staging import parsed_columns


def staging_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, ordered by table name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1).orderBy("table_name")


def timestamp_parse_profile(typed_orders: DataFrame, label: str = "orders") -> DataFrame:
    """Total orders and orders whose purchase time is missing or unparsable."""
    return typed_orders.agg(
        F.lit(label).alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        null_count(F.col("order_purchase_ts")).alias("null_purchase_ts"),
    )


def fact_row_reconciliation(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Source line count beside fact row count (two one-row aggregates)."""
    src = items.agg(F.count(F.lit(1)).alias("stg_order_items"))
    out = fact.agg(F.count(F.lit(1)).alias("fact_order_items"))
    return src.crossJoin(out)


def fact_null_key_profile(fact: DataFrame) -> DataFrame:
    """NULL counts of the four fact keys, 0 when none."""
    return fact.agg(*[
        null_count(F.col(k)).alias(f"null_{k}")
        for k in ("order_id", "customer_id", "product_id", "seller_id")
    ])


def cast_failure_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every raw column a typed projection parses: rows where the raw value
    is present (empty text counts as present) and rows where it fails to parse.

    One aggregate per table computes all of its columns in a single scan.
    """
    parts = []
    for table, df in sorted(raw_tables.items()):
        cols = parsed_columns(table)
        if not cols:
            continue
        aggs = []
        for src, rule, _ in cols:
            parsed = F.expr(rule_sql(rule, src))
            aggs.append(F.count(F.col(src)).alias(f"p__{src}"))
            aggs.append(
                F.coalesce(F.sum(F.when(F.col(src).isNotNull() & parsed.isNull(), 1).otherwise(0)), F.lit(0))
                .cast("long").alias(f"f__{src}")
            )
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{src}', `p__{src}`, `f__{src}`" for src, _, _ in cols)
        parts.append(
            wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, present, failed)")
            .select(F.lit(table).alias("table_name"), "column_name", "present", "failed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (every column compared, NULL equal
    to NULL) and the number of distinct rows that occur two or more times.

    Two passes keep the shuffle small when rows are wide (long review texts):
    the first groups a 64-bit hash of the whole row, moving only hashes and
    counts; rows whose hash occurs once are distinct and unrepeated. Only rows
    that share a hash with another row are then grouped by their full
    content, which settles repeats exactly and separates hash collisions.
    """
    parts = []
    for name, df in sorted(tables.items()):
        hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
        per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        singles = per_hash.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_rows"),
            F.count(F.when(F.col("_n") == 1, 1)).alias("_single"),
        )
        shared = per_hash.where(F.col("_n") > 1).select("_h")
        exact = (
            hashed.join(shared, "_h", "left_semi")
            .groupBy("_h", *df.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(
                F.count(F.lit(1)).alias("_distinct"),
                F.count(F.when(F.col("_n") >= 2, 1)).alias("_repeated"),
            )
        )
        parts.append(
            singles.crossJoin(exact).select(
                F.lit(name).alias("table_name"),
                F.col("_rows").alias("rows"),
                (F.col("_single") + F.col("_distinct")).alias("distinct_rows"),
                F.col("_repeated").alias("repeated"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value",
)


def classify_lines(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Raw order lines with `reason`: the first rule that rejects the row, or
    NULL when it is accepted.

    Rules, in order: 'orphan_order' (no order with that id), 'bad_price'
    (missing, unparsable or negative price), 'missing_key' (NULL product or
    seller). Orders are reduced to distinct ids before the join, so a line
    never multiplies.
    """
    known = raw_orders.select(F.col("order_id").alias("_oid")).distinct().withColumn("_known", F.lit(True))
    price = F.expr(rule_sql("double", "price"))
    joined = raw_lines.join(known, raw_lines["order_id"] == known["_oid"], "left")
    reason = (
        F.when(F.col("_known").isNull(), "orphan_order")
        .when(price.isNull() | (price < 0), "bad_price")
        .when(F.col("product_id").isNull() | F.col("seller_id").isNull(), "missing_key")
    )
    return joined.select(*[raw_lines[c] for c in LINE_COLUMNS], reason.alias("reason"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def column_catalogue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of the tables: its type, rows of the table, rows where it is
    filled, and how many different values it has (NULL for doubles, where that
    says little).

    All values of a table are counted in one pass; rows with the same value are
    combined before the shuffle, so a frequent one costs no more than others.
    """

    def described(name: str, df: DataFrame) -> DataFrame:
        entry = [
            F.struct(
                F.lit(i).alias("i"), F.col(f.name).isNotNull().alias("filled"),
                (F.lit(None) if f.dataType.simpleString() == "double" else F.col(f.name)).cast("string").alias("value"))
            for i, f in enumerate(df.schema)]
        values = df.select(F.explode(F.array(*entry)).alias("c")).groupBy("c.i", "c.filled", "c.value").agg(F.count(F.lit(1)).alias("n"))
        counts = values.groupBy("i").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).alias("filled"),
            F.count("value").alias("distinct_values"))
        columns = df.sparkSession.createDataFrame(
            [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema)], "i int, column_name string, column_type string")
        count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        return columns.join(counts, "i", "left").select(
            F.lit(name).alias("table_name"), "column_name", "column_type", count("rows").alias("rows"), count("filled").alias("filled"),
            F.when(F.col("column_type") != "double", count("distinct_values")).alias("distinct_values"))

    return reduce(DataFrame.unionByName, [described(name, df) for name, df in tables.items()])
