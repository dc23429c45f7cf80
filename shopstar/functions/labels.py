"""Label, calendar and arithmetic helpers shared by the KPI and dashboard queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "unknown"


def strip_unicode_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode space separators (\\p{Zs}), like a
    SQL TRIM that also knows no-break and ideographic spaces. Tabs stay."""
    return F.regexp_replace(c, r"^\p{Zs}+|\p{Zs}+$", "")


def category_label(c: Column) -> Column:
    """Display label of a category: trimmed, with NULL or blank as 'unknown'."""
    trimmed = strip_unicode_spaces(c.cast("string"))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(UNKNOWN_CATEGORY))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(c.cast("date"), "month")


def months_apart(start_month: Column, end_month: Column) -> Column:
    """Whole calendar months from one month start to another (31 Jan -> 1 Feb is 1)."""
    return (
        (F.year(end_month) - F.year(start_month)) * 12
        + (F.month(end_month) - F.month(start_month))
    ).cast("long")


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Fractional days between two zone-less timestamps.

    Subtracting TIMESTAMP_NTZ values gives a day-time interval that does not
    depend on the session time zone (a cast to zoned timestamps would shift
    across daylight-saving gaps); its seconds are read exactly as a decimal.
    """
    seconds = (later - earlier).cast("interval second").cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(86400.0)


def exact_money(c: Column) -> Column:
    """Money as DECIMAL(38,10): sums of it are exact and independent of the
    order in which partial sums are combined, unlike double sums."""
    return c.cast("decimal(38,10)")


def elapsed_micros(later: Column, earlier: Column) -> Column:
    """Whole microseconds between two zone-less timestamps, as an exact decimal."""
    seconds = (later - earlier).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("decimal(38,0)")


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round to `digits` places, halves away from zero, returned as a double.
    Pass an exact decimal to round true halves (410.795 -> 410.80)."""
    return F.round(c, digits).cast("double")


def null_count(c: Column) -> Column:
    """Number of rows where `c` is NULL; 0 (not NULL) on empty input."""
    return F.coalesce(F.sum(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)).cast("long")
