"""Data-quality checks on the mart, the results table, the report and the gate.

Each check has a listing form (the offending keys or rows; empty is a pass)
and a counting form used by the results table. Foreign-key checks first
reduce the fact to (key, row count) with a map-side combine, then anti-join
those keys against the dimension: the shuffle carries one row per distinct
key instead of every fact row, and a hot key collapses before it is sent.
A NULL key never matches, so it is always reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GATE_MESSAGE = "QA tests failed. See qa.test_results."

# Check names as stored in the results table, in evaluation order.
PK_UNIQUE = "fact_pk_unique (order_id, order_item_id)"
NON_NEGATIVE_MONEY = "no_negative_money"
DATE_FK = "purchase_date_key_exists_in_dim_date"
CUSTOMER_FK = "customer_fk_exists"
PRODUCT_FK = "product_fk_exists"
SELLER_FK = "seller_fk_exists"
REVIEW_RANGE = "review_score_avg_in_1_to_5"


def check_pk_unique(fact: DataFrame, keys: tuple[str, ...] = ("order_id", "order_item_id")) -> DataFrame:
    """Key combinations occurring more than once, with their row count
    (NULLs group together)."""
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("dupes"))
        .where(F.col("dupes") > 1)
    )


def negative_money(fact: DataFrame) -> Column:
    return (F.col("item_price") < 0) | (F.col("freight_value") < 0) | (F.col("payment_total") < 0)


def check_non_negative_money(fact: DataFrame) -> DataFrame:
    """Whole fact rows with a negative price, freight or payment (zero and NULL pass)."""
    return fact.where(negative_money(fact))


def orphan_key_counts(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None
) -> DataFrame:
    """(key, rows): fact keys with no dimension row, and how many fact rows carry each."""
    dim_key = dim_key or fact_key
    per_key = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    d = dim.select(F.col(dim_key).alias("_dk"))
    return per_key.join(d, per_key["_k"] == d["_dk"], "left_anti").select(
        F.col("_k").alias(fact_key), "_rows"
    )


def check_fk(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Distinct fact keys missing from the dimension, NULL included."""
    return orphan_key_counts(fact, dim, fact_key, dim_key).select(fact_key)


def check_date_fk(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return check_fk(fact, dim_date, "purchase_date_key", "date_key")


def check_customer_fk(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return check_fk(fact, dim_customer, "customer_id")


def check_product_fk(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return check_fk(fact, dim_product, "product_id")


def check_seller_fk(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    return check_fk(fact, dim_seller, "seller_id")


def review_out_of_range(fact: DataFrame) -> Column:
    c = F.col("review_score_avg")
    return c.isNotNull() & ((c < 1) | (c > 5))


def check_review_score_range(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL mean scores outside 1..5 inclusive."""
    return fact.where(review_out_of_range(fact)).select("review_score_avg").distinct()


def _named(name: str, count: Column) -> list[Column]:
    return [F.lit(name).alias("test_name"), F.coalesce(count, F.lit(0)).cast("long").alias("failing_rows")]


def qa_results(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """One row per check with its failure count, zeros included.

    The primary-key check counts duplicate key groups; the others count fact
    rows (not distinct values). The two row-level checks and the calendar
    check share one scan of the fact: the calendar's distinct days (bounded
    by its date span) are joined on, and rows without a matching day are
    counted alongside the negative-money and score-range rows.
    """
    pk = check_pk_unique(fact).agg(*_named(PK_UNIQUE, F.count(F.lit(1))))
    days = dim_date.select(F.col("date_key").alias("_day")).distinct()
    dated = fact.join(days, fact["purchase_date_key"] == days["_day"], "left")
    flags = dated.agg(
        F.sum(F.when(negative_money(fact), 1).otherwise(0)).alias("_neg"),
        F.sum(F.when(review_out_of_range(fact), 1).otherwise(0)).alias("_rng"),
        F.sum(F.when(F.col("_day").isNull(), 1).otherwise(0)).alias("_nodate"),
    )
    # One aggregate row becomes three result rows, so the scan runs once.
    row_checks = flags.selectExpr(
        f"stack(3, '{NON_NEGATIVE_MONEY}', _neg, '{DATE_FK}', _nodate, '{REVIEW_RANGE}', _rng)"
        " AS (test_name, failing_rows)"
    ).select("test_name", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"))

    def fk(name: str, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
        return orphan_key_counts(fact, dim, fact_key, dim_key).agg(*_named(name, F.sum("_rows")))

    return (
        pk.unionByName(row_checks)
        .unionByName(fk(CUSTOMER_FK, dim_customer, "customer_id"))
        .unionByName(fk(PRODUCT_FK, dim_product, "product_id"))
        .unionByName(fk(SELLER_FK, dim_seller, "seller_id"))
    )


def failing_items(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """(test_name, order_id, order_item_id, fact_rows): every order item that
    fails a check, with its number of failing fact rows.

    Missing keys are found on distinct keys first; fact rows then meet only
    the keys without a dimension row, NULL included.
    """
    item = ("order_id", "order_item_id")

    def orphans(name: str, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
        missing = orphan_key_counts(fact, dim, fact_key, dim_key).select(F.col(fact_key).alias("_missing"))
        return fact.join(missing, fact[fact_key].eqNullSafe(missing["_missing"]), "left_semi").select(
            F.lit(name).alias("test_name"), *item)

    row_tests = F.explode(F.array_compact(F.array(
        F.when(negative_money(fact), F.lit(NON_NEGATIVE_MONEY)), F.when(review_out_of_range(fact), F.lit(REVIEW_RANGE)))))
    failing = (
        fact.select(row_tests.alias("test_name"), *item)
        .unionByName(orphans(DATE_FK, dim_date, "purchase_date_key", "date_key"))
        .unionByName(orphans(CUSTOMER_FK, dim_customer, "customer_id"))
        .unionByName(orphans(PRODUCT_FK, dim_product, "product_id"))
        .unionByName(orphans(SELLER_FK, dim_seller, "seller_id"))
        .groupBy("test_name", *item).agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    repeated = check_pk_unique(fact).select(F.lit(PK_UNIQUE).alias("test_name"), *item, F.col("dupes").alias("fact_rows"))
    return failing.unionByName(repeated)


def qa_report(results: DataFrame) -> DataFrame:
    """Results with PASS/FAIL; PASS first, then failures descending, then name."""
    status = F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL")
    return results.select("test_name", "failing_rows", status.alias("status")).coalesce(1).orderBy(
        F.desc("status"), F.desc("failing_rows"), F.asc("test_name")
    )


def qa_gate(results: DataFrame) -> DataFrame:
    """One row `ok = 1`, or an error raised when the row is computed if any
    check failed. No checks at all is a pass. The gate sits in a filter, so
    even a plain row count evaluates it."""
    failed = results.agg(F.sum(F.when(F.col("failing_rows") > 0, 1).otherwise(0)).alias("_failed"))
    ok = (
        F.when(F.coalesce(F.col("_failed"), F.lit(0)) > 0, F.raise_error(F.lit(GATE_MESSAGE)))
        .otherwise(F.lit(1))
        .cast("int")
    )
    return failed.select(ok.alias("ok")).where(F.col("ok") == 1)
