"""Surrogate keys, money and duration expressions for the gold layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp (session zone UTC); NULL -> -1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.date_format(col, "yyyyMMdd").cast("int"), F.lit(UNKNOWN_KEY))


def unknown_member(c: Column | str) -> Column:
    """A NULL foreign key becomes the unknown member -1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(UNKNOWN_KEY).cast("bigint"))


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity x price of sale, rounded half-up to cents (exact decimals)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return F.round(q.cast("decimal(10,0)") * p, 2).cast("decimal(21,2)")


def whole_second_days(start: Column | str, end: Column | str) -> Column:
    """Days between two timestamps from whole epoch seconds, rounded to 2 decimals."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = (F.unix_timestamp(e) - F.unix_timestamp(s)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(86400), 2).cast("double")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Days between two timestamps with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(86_400_000_000.0)
