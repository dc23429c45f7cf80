"""Safe parsing rules for raw text columns.

Every raw column arrives as text. These rules turn text into timestamps,
doubles and integers without ever failing a job: a value that does not have
the expected shape, or names an impossible date, becomes NULL and the row is
kept. Each rule exists twice from one template: as a Spark SQL expression
(so persistent views can be published over stored tables) and as a `Column`
(for DataFrame code). Both run inside whole-stage codegen; no Python is
involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp shapes: YYYY-MM-DD, optionally followed by HH:MM:SS and
# fractional seconds; '-' or '/' between date parts. Hours 00-23, minutes and
# seconds 00-59; nothing may follow, not even a line break. The date itself is validated by the cast (2021-02-30 -> NULL).
TIMESTAMP_SHAPE = (
    "^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}"
    "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?\\\\z"
)

# Accepted number shape: optional minus, digits, optional dot and digits.
# Decimal commas, currency signs, blanks and words do not match.
NUMBER_SHAPE = "^-?[0-9]+([.][0-9]+)?\\\\z"


def _q(name: str) -> str:
    return f"`{name}`"


def timestamp_sql(name: str) -> str:
    """SQL text parsing column `name` into TIMESTAMP_NTZ (NULL when invalid)."""
    c = _q(name)
    return (
        f"CASE WHEN {c} RLIKE '{TIMESTAMP_SHAPE}' "
        f"THEN try_cast(translate({c}, '/', '-') AS TIMESTAMP_NTZ) END"
    )


def double_sql(name: str) -> str:
    """SQL text parsing column `name` into DOUBLE (NULL when not a number)."""
    c = _q(name)
    return f"CASE WHEN {c} RLIKE '{NUMBER_SHAPE}' THEN try_cast({c} AS DOUBLE) END"


def int_sql(name: str) -> str:
    """SQL text parsing column `name` into INT, rounding halves away from zero.

    The value goes through DECIMAL(38,0), whose cast rounds half-up, so '2.5'
    gives 3 and '1.0' gives 1. Values outside the INT range become NULL.
    """
    c = _q(name)
    return (
        f"CASE WHEN {c} RLIKE '{NUMBER_SHAPE}' "
        f"THEN try_cast(try_cast({c} AS DECIMAL(38,0)) AS INT) END"
    )


def parse_timestamp(name: str) -> Column:
    return F.expr(timestamp_sql(name))


def parse_double(name: str) -> Column:
    return F.expr(double_sql(name))


def parse_int(name: str) -> Column:
    return F.expr(int_sql(name))


RULES = {"timestamp": timestamp_sql, "double": double_sql, "int": int_sql}


def rule_sql(rule: str, name: str) -> str:
    """SQL text applying the named parsing rule ('timestamp', 'double', 'int', 'text')."""
    if rule == "text":
        return _q(name)
    return RULES[rule](name)
