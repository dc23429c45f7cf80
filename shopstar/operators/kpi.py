"""KPI queries over the star schema: the benchmark rollup, monthly revenue
and its rolling mean, top categories, customer cohorts, and schema-resolving
variants that run on marts of different shapes.

Revenue defaults to `payment_total`, the order's whole payment repeated on
each of its items, so multi-item orders are overcounted: these KPIs keep the
established definition on purpose, for continuity with earlier reports. Pass
`item_price + freight_value` (see `additive_revenue`) for additive item
revenue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.labels import category_label, month_start, months_apart


def additive_revenue() -> Column:
    """Item price plus freight: revenue that adds up across items."""
    return F.col("item_price") + F.col("freight_value")


def sorted_small(df: DataFrame, *cols) -> DataFrame:
    """Globally sort a result whose size is bounded by the calendar or a
    fixed cut (months, bins, states, a top-N). Only its finished rows move to
    one partition; the sort needs no range-partitioning pass and no sampling job."""
    return df.repartition(1).orderBy(*cols)


def year_month_rollup(fact: DataFrame, dim_date: DataFrame, year: int = 2020) -> DataFrame:
    """Item count and summed payment per month of one year (the benchmark query).

    The year is applied to the fact as a date range, which reaches the Parquet
    scan as a pushed filter (skipping row groups of a date-ordered layout),
    and, when the fact carries a `purchase_year` partition column, as a
    partition filter that skips other years' folders entirely. The calendar
    is cut to that year, at most 366 rows whatever the data volume, so the
    planner's size estimate broadcasts it and the fact is aggregated map-side
    without being shuffled.
    """
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    in_year = F.col("purchase_date_key").between(F.lit(lo), F.lit(hi))
    if "purchase_year" in fact.columns:
        in_year = (F.col("purchase_year") == year) & in_year
    f = fact.where(in_year).select("purchase_date_key", "payment_total")
    d = dim_date.where(F.col("year") == year).select("date_key", "year", "month")
    totals = (
        f.join(d, f["purchase_date_key"] == d["date_key"])
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("order_items"), F.sum("payment_total").alias("revenue"))
    )
    return sorted_small(totals, "year", "month")


def revenue_by_month(
    fact: DataFrame,
    dim_date: DataFrame,
    revenue: Column | None = None,
    fact_date_col: str = "purchase_date_key",
    calendar_date_col: str = "date_key",
) -> DataFrame:
    """Revenue per calendar month of purchase, ascending; empty months absent.

    Fact rows are matched to the calendar on the purchase date (NULL dates
    drop). The fact is first reduced to one row per purchase date, so the
    calendar join and the month grouping see at most one row per day.
    """
    rev = F.col("payment_total") if revenue is None else revenue
    daily = (
        fact.where(F.col(fact_date_col).isNotNull())
        .groupBy(F.col(fact_date_col).cast("date").alias("_day"))
        .agg(F.sum(rev.cast("double")).alias("_rev"))
    )
    cal = dim_date.select(F.col(calendar_date_col).cast("date").alias("_cal_day")).distinct()
    monthly = (
        daily.join(cal, daily["_day"] == cal["_cal_day"])
        .groupBy(month_start(F.col("_day")).alias("month_start"))
        .agg(F.sum("_rev").alias("revenue"))
    )
    return sorted_small(monthly, "month_start")


def revenue_rolling_3m(monthly: DataFrame) -> DataFrame:
    """Adds rev_roll3: mean of the non-NULL revenue of this and the two
    preceding result rows in month order (rows, not months).

    The window has no partition key; it runs after aggregation on one row per
    month, so its single partition is bounded by the calendar.
    """
    w = Window.orderBy("month_start").rowsBetween(-2, 0)
    return sorted_small(monthly.withColumn("rev_roll3", F.avg("revenue").over(w)), "month_start")


def _top_labels(
    fact: DataFrame,
    products: DataFrame,
    revenue: Column,
    category_col: str,
) -> DataFrame:
    """(category, revenue) over fact rows joined to product rows.

    The fact is pre-aggregated per product before the join (hot products
    collapse in the map-side combine); repeated product rows still multiply,
    because each product total is added once per matching product row.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(revenue.cast("double")).alias("_rev"))
    )
    prod = products.select(
        F.col("product_id").alias("_pid"), category_label(F.col(category_col)).alias("category")
    )
    return (
        per_product.join(prod, per_product["product_id"] == prod["_pid"])
        .groupBy("category")
        .agg(F.sum("_rev").alias("revenue"))
    )


def top_categories(
    fact: DataFrame,
    dim_product: DataFrame,
    revenue: Column | None = None,
    category_col: str = "category_en",
    top_n: int = 15,
) -> DataFrame:
    """The `top_n` category labels with the most revenue.

    Labels are trimmed of Unicode spaces; NULL or blank becomes 'unknown'
    (no fallback to the Portuguese name). NULL revenue ranks last; ties break
    by label. Fact rows with no product row drop; NULL purchase dates stay.
    """
    rev = F.col("payment_total") if revenue is None else revenue
    totals = _top_labels(fact, dim_product, rev, category_col)
    return totals.orderBy(F.desc_nulls_last("revenue"), F.asc("category")).limit(top_n)


def customer_first_month(fact: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Each fact customer's cohort month: the month of their first purchase date.

    A NULL customer is one group; customers whose dates are all NULL are
    absent. A hot customer is handled by partial aggregation.
    """
    return (
        fact.groupBy(customer_col)
        .agg(F.min("purchase_date_key").alias("_first"))
        .where(F.col("_first").isNotNull())
        .select(customer_col, month_start(F.col("_first")).alias("cohort_month"))
    )


def cohort_offsets(active: DataFrame, who: str, max_month: int) -> DataFrame:
    """(who, cohort month, month offset) from distinct (who, month) activity.

    `active` must already be distinct on (who, month), so the window below
    sees at most one row per month for each customer: bounded by the calendar,
    never by how much a hot customer buys.
    """
    w = Window.partitionBy(who)
    return (
        active.withColumn("cohort", F.min("month").over(w))
        .withColumn("month_offset", months_apart(F.col("cohort"), F.col("month")))
        .where(F.col("month_offset").between(0, max_month))
    )


def cohort_activity(
    fact: DataFrame, max_month: int = 12, customer_col: str = "customer_id"
) -> DataFrame:
    """Distinct active customers per first-purchase cohort and month offset.

    Uses fact rows with a customer and a purchase date. Activity is first made
    distinct per (customer, month), which shuffles on both columns and so
    spreads a hot customer; counting the distinct rows then gives distinct
    customers exactly.
    """
    active = (
        fact.where(F.col(customer_col).isNotNull() & F.col("purchase_date_key").isNotNull())
        .select(F.col(customer_col).alias("_who"), month_start(F.col("purchase_date_key")).alias("month"))
        .distinct()
    )
    counts = (
        cohort_offsets(active, "_who", max_month)
        .groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_ym"), "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return sorted_small(counts, "cohort_ym", "month_offset")


def cohort_pivot(activity: DataFrame, max_month: int = 12) -> DataFrame:
    """Cohort activity as a grid: one row per cohort, one column per offset
    0..max_month named by its digits, missing cells 0.

    The offsets are passed to `pivot`, so the schema is fixed and Spark runs
    no extra job to discover them.
    """
    offsets = list(range(max_month + 1))
    grid = (
        activity.groupBy("cohort_ym")
        .pivot("month_offset", offsets)
        .agg(F.sum("active_customers"))
    )
    cols = [F.coalesce(F.col(str(j)), F.lit(0)).cast("long").alias(str(j)) for j in offsets]
    return sorted_small(grid.select("cohort_ym", *cols), "cohort_ym")


# ---------------------------------------------------------------- resolvers


class MissingColumnError(ValueError):
    """Raised when a table offers none of the columns a query can use."""


def _find(df: DataFrame, name: str) -> str | None:
    lowered = {f.name.lower(): f.name for f in df.schema.fields}
    return lowered.get(name.lower())


def resolve_revenue(fact: DataFrame) -> Column:
    """Best money measure a fact offers (names matched case-insensitively):
    payment_total, else item_price + freight_value, else item_price."""
    pay = _find(fact, "payment_total")
    if pay:
        return F.col(pay)
    price, freight = _find(fact, "item_price"), _find(fact, "freight_value")
    if price and freight:
        return F.col(price) + F.col(freight)
    if price:
        return F.col(price)
    raise MissingColumnError(
        "fact has no revenue column: expected payment_total, item_price + freight_value or item_price"
    )


def resolve_calendar_date(calendar: DataFrame) -> str:
    """The calendar's date column: date_key when present, else the first
    column whose type is a date or timestamp."""
    key = _find(calendar, "date_key")
    if key:
        return key
    for f in calendar.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return f.name
    raise MissingColumnError("calendar has no date_key and no date or timestamp column")


CATEGORY_PREFERENCE: tuple[str, ...] = (
    "category_en", "product_category_name", "product_category", "category", "category_name",
)


def resolve_category(products: DataFrame, preference: Sequence[str] = CATEGORY_PREFERENCE) -> str:
    """First category column of a product table from the preference list."""
    for name in preference:
        found = _find(products, name)
        if found:
            return found
    raise MissingColumnError(f"product table has none of the category columns {list(preference)}")


def revenue_by_resolved_measure(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue on the best measure the fact offers."""
    date_col = _find(fact, "purchase_date_key") or "purchase_date_key"
    return revenue_by_month(fact, dim_date, resolve_revenue(fact), fact_date_col=date_col)


def revenue_by_resolved_date(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue joined on the calendar's resolved date column (cast to a date)."""
    return revenue_by_month(fact, calendar, calendar_date_col=resolve_calendar_date(calendar))


def revenue_by_resolved_category(
    fact: DataFrame, products: DataFrame, top_n: int = 15
) -> DataFrame:
    """Top categories on the first category column the product table has."""
    return top_categories(fact, products, category_col=resolve_category(products), top_n=top_n)
