"""What each order was charged and paid, and how a payment divides over its items.

Rows that repeat a line or a payment exactly are copies and count once. All
tables are spread by order id before copies are dropped, so that one shuffle
serves the removal of copies, the sums and the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import exact_money, month_start


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines without exact copies, spread by order id."""
    return items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").repartition(
        "order_id").distinct()


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments without exact copies, spread by order id."""
    return payments.select("order_id", "payment_sequential", "payment_value").repartition("order_id").distinct()


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id found in any of the tables: what its lines charge (price
    and freight), what was paid, the difference, and a status for follow-up.

    Amounts that are missing or don't parse are skipped in the sums and make
    the order 'unreadable'. Sums are exact decimals, rounded to cents.
    """
    nothing = F.lit(None)

    def entries(df: DataFrame, kind: str, part: Column, first: Column, second: Column) -> DataFrame:
        return df.select(
            "order_id", F.lit(kind).alias("kind"), part.cast("string").alias("part"),
            first.cast("double").alias("first"), second.cast("double").alias("second"))

    every = (
        entries(orders, "order", nothing, nothing, nothing)
        .union(entries(items, "line", F.col("order_item_id"), F.col("price"), F.col("freight_value")))
        .union(entries(payments, "payment", F.col("payment_sequential"), F.col("payment_value"), F.lit(0)))
    )
    first, second = exact_money(F.col("first")), exact_money(F.col("second"))
    amount = F.coalesce(first + second, first, second)
    is_line, is_payment = F.col("kind") == "line", F.col("kind") == "payment"

    def cents(total: Column) -> Column:
        return F.round(total, 2).cast("decimal(36,2)")

    per_order = every.repartition("order_id").distinct().groupBy("order_id").agg(
        cents(F.sum(F.when(is_line, amount))).alias("charged"),
        cents(F.sum(F.when(is_payment & first.isNotNull(), amount))).alias("paid"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(is_line).alias("lines"),
        F.count_if(is_payment).alias("payments"),
        F.count_if((F.col("kind") != "order") & (first.isNull() | second.isNull())).alias("unreadable"),
    ).withColumn("difference", F.col("paid") - F.col("charged"))
    status = (
        F.when(F.col("orders") == 0, "no_order")
        .when(F.col("lines") == 0, "no_lines")
        .when(F.col("payments") == 0, "no_payment")
        .when(F.col("unreadable") > 0, "unreadable")
        .when(F.col("difference") == 0, "matched")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    money = [F.col(c).cast("double").alias(c) for c in ("charged", "paid", "difference")]
    return per_order.select("order_id", *money, status.alias("status"))


def payment_by_item(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payment divided among its items by price plus freight, so
    that shares add up to what was paid. Missing, unparsable and negative
    amounts weigh nothing; if no item weighs anything, all get equal parts."""

    def weight(name: str) -> Column:
        return F.greatest(F.coalesce(F.col(name), F.lit(0.0)), F.lit(0.0))

    paid = distinct_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    order = Window.partitionBy("order_id")
    weighed = distinct_lines(items).withColumn("weight", weight("price") + weight("freight_value")).withColumns({
        "all_weights": F.sum("weight").over(order), "n_items": F.count(F.lit(1)).over(order)})
    part = F.when(F.col("all_weights") > 0, F.col("weight") / F.col("all_weights")).otherwise(1 / F.col("n_items"))
    return weighed.join(paid, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", (F.col("paid") * part).alias("paid_share"))


def installment_receivables(orders: DataFrame, payments: DataFrame, most_parts: int = 24) -> DataFrame:
    """Per month: the instalments that fall due, their sum, and what buyers who
    have bought by then still owe after it.

    `orders` holds one row per order. A payment is split to the cent into as many
    parts as it has instalments (1 if that is missing or beyond `most_parts`);
    the first part takes the remainder and is due in the month of purchase.
    Payments are summed per month and number of parts before they are split, so
    at most `most_parts` rows per month are multiplied.
    """
    n = F.when(F.col("payment_installments").between(1, most_parts), F.col("payment_installments")).otherwise(1)
    cents = (F.round(exact_money(F.col("payment_value")), 2) * 100).cast("long")
    plans = (
        payments.repartition("order_id").distinct()
        .join(orders.where(F.col("order_purchase_ts").isNotNull()).select("order_id", "order_purchase_ts"), "order_id")
        .where(F.col("payment_value").isNotNull())
        .select(month_start(F.col("order_purchase_ts")).alias("bought"), n.alias("n"), cents.alias("cents"))
        .withColumn("later", F.expr("cents div n"))
        .groupBy("bought", "n")
        .agg(F.count(F.lit(1)).alias("parts"), F.sum("cents").alias("cents"), F.sum("later").alias("later"))
    )
    due = plans.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")).groupBy(
        F.add_months("bought", F.col("i")).alias("due_month")).agg(
        F.sum("parts").alias("parts"),
        F.sum(F.when(F.col("i") == 0, F.col("cents") - F.col("later") * (F.col("n") - 1)).otherwise(F.col("later"))).alias("amount"),
        F.sum(F.when(F.col("i") == 0, F.col("cents")).otherwise(0)).alias("bought"))
    so_far = Window.orderBy("due_month")  # one row per month
    return due.select(
        "due_month", "parts", (F.col("amount") / 100.0).alias("amount"),
        (F.sum(F.col("bought") - F.col("amount")).over(so_far) / 100.0).alias("outstanding"))
