"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "category_translation", "order_lines", "order_payments", "order_reviews", "shop_customers",
    "shop_orders", "shop_products", "shop_sellers", "zip_geolocation",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: numbers as floats, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _coarse(v):
    """Sort key that ignores last-digit noise of doubles."""
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def rows_key(r):
    return repr(_coarse(r))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], df.columns


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [tuple(norm(x) for x in r) for r in res.fetchall()], cols


def compare(df, con, sql, ordered: bool = False) -> str | None:
    """None when equal (as multisets, or in order when `ordered`), else a message."""
    s, scols = spark_rows(df)
    d, dcols = duck_rows(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duck={dcols}"
    if not ordered:
        s, d = sorted(s, key=rows_key), sorted(d, key=rows_key)
    if len(s) == len(d) and all(same(a, b) for a, b in zip(s, d)):
        return None
    diffs = [(a, b) for a, b in zip(s, d) if not same(a, b)][:3]
    return f"rows differ: spark {len(s)} duck {len(d)}; first differences (spark, duck): {diffs}"
