"""A tiny hand-written shop (made up for the tests) that trips every data
check: a bad purchase time, an unknown customer, product and seller, a
negative freight, a repeated line, an out-of-range review score, a split
payment, a fractional installment count and an unused translation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from shopstar.sources.raw import RAW_COLUMNS

ROWS = {
    "shop_customers": [
        ("c1", "u1", "01001", "alpha", "SP"),
        ("c2", "u1", "02002", "beta", "RJ"),
        ("c3", "u2", "03003", "gamma", "SP"),
    ],
    "shop_orders": [
        ("o1", "c1", "delivered", "2018-01-31 12:00:00", "2018-01-31 13:00:00", "2018-02-01 09:00:00",
         "2018-02-02 12:00:00", "2018-02-10 00:00:00"),
        ("o2", "c1", "delivered", "2018-02-01 00:00:00", None, None, "2018-04-12 00:00:00", "2018-03-01 00:00:00"),
        ("o3", "c2", "shipped", "2018-04-15 08:00:00", None, None, None, "2018-05-01 00:00:00"),
        ("o4", "c3", "canceled", "2017-12-30 10:00:00", None, None, None, "2018-01-20 00:00:00"),
        ("o5", "c9", "delivered", "not a date", None, None, None, "2018-01-20 00:00:00"),
    ],
    "order_lines": [
        ("o1", "1", "p1", "s1", "2018-02-05 00:00:00", "60.00", "5.00"),
        ("o1", "2", "p2", "s1", None, "30.00", "5.00"),
        ("o2", "1", "p1", "s1", None, "45.00", "5.00"),
        ("o3", "1", "p3", "s1", None, "20.00", "-1.00"),
        ("o5", "1", "p9", "s9", None, "oops", "1.00"),
        ("o5", "1", "p9", "s9", None, "4.00", "1.00"),
        ("o9", "1", "p1", "s1", None, "10.00", "1.00"),
    ],
    "order_payments": [
        ("o1", "1", "card", "3", "70.00"),
        ("o1", "2", "voucher", "1", "30.00"),
        ("o2", "1", "card", "2.5", "50.00"),
        ("o3", "1", "card", "1", "19.00"),
        ("o4", "1", "card", "1", "8.00"),
    ],
    "order_reviews": [
        ("r1", "o1", "5", None, 'said "fine",\r\nthen left', "2018-02-04 00:00:00", None),
        ("r2", "o1", "4", None, None, "2018-02-03 00:00:00", None),
        ("r3", "o5", "7", None, None, None, None),
        ("r4", "o2", "x", None, None, None, None),
    ],
    "shop_products": [
        ("p1", "brinquedos", "10", "100", "1", "500", "10", "10", "10"),
        ("p2", "sem_traducao", None, None, None, None, None, None, None),
        ("p3", None, None, None, None, None, None, None, None),
    ],
    "shop_sellers": [("s1", "04004", "delta", "MG")],
    "category_translation": [("brinquedos", "toys"), ("livros", "books")],
    "zip_geolocation": [
        ("01001", "-23.5", "-46.6", "alpha", "SP"),
        ("01001", "n/a", "-46.7", "alpha", "SP"),
    ],
}


def write_edge_shop(spark: SparkSession) -> str:
    """Write the fixture as a raw export folder and return its path."""
    root = tempfile.mkdtemp(prefix="shopstar-edge-")
    for table, rows in ROWS.items():
        schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[table])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root
