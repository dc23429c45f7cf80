"""How far the values of an export move from one month to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import month_start

#: Table and column of each watched measure.
MEASURES = {
    "price": "items", "freight_value": "items", "payment_value": "payments", "review_score": "reviews"}


def monthly_value_drift(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per measure and purchase month: its values, and the largest difference
    between their cumulative distribution and that of the month before (0: equal,
    1: no overlap; NULL if that month has none).

    `orders` holds one row per order; exact copies of other rows count once.
    Equal values of a month are counted before any are put in order, so a month
    is as large as its number of different values.
    """
    tables = {"items": items, "payments": payments, "reviews": reviews}
    months = orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", month_start(F.col("order_purchase_ts")).alias("month_start"))

    def values(table: str) -> DataFrame:
        names = [name for name, own in MEASURES.items() if own == table]
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names]))
        return tables[table].repartition("order_id").distinct().join(months, "order_id").select("month_start", each.alias("m")).select(
            "month_start", "m.measure", "m.value").where("value is not null")

    every = reduce(DataFrame.unionByName, map(values, tables)).groupBy("measure", "month_start", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # A month meets its predecessor's values as counts with the next month's date.
    both = F.explode(F.array(
        F.struct("month_start", F.col("n").alias("own"), F.lit(0).cast("long").alias("before")),
        F.struct(F.add_months("month_start", 1).alias("month_start"), F.lit(0).cast("long").alias("own"), F.col("n").alias("before"))))
    met = every.select("measure", "value", both.alias("b")).groupBy("measure", "b.month_start", "value").agg(
        F.sum("b.own").alias("own"), F.sum("b.before").alias("before"))
    month = Window.partitionBy("measure", "month_start")
    share = lambda c: F.try_divide(F.sum(c).over(month.orderBy("value")), F.sum(c).over(month))
    return (
        met.withColumn("apart", F.abs(share("own") - share("before")))
        .groupBy("measure", "month_start").agg(F.sum("own").alias("filled"), F.sum("before").alias("before"), F.max("apart").alias("apart"))
        .where("filled > 0").select("measure", "month_start", "filled", F.when(F.col("before") > 0, F.col("apart")).alias("distance"))
    )
