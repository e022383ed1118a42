"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python in the data path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The canonical order statuses, in lifecycle order.
ORDER_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(price: str | Column) -> Column:
    """A two-decimal money amount as an exact integer number of cents."""
    return F.round(col_(price) * 100).cast("long")


def exact_money_sum(price: str | Column, weight: str | Column | None = None) -> Column:
    """Exact sum of two-decimal amounts, returned as a double; NULL when all are NULL.

    Summing whole cents as 64-bit integers is exact and as fast as a plain sum, where a
    double sum drifts with the order of the additions.
    """
    amount = cents(price)
    if weight is not None:
        amount = amount * col_(weight)
    return F.sum(amount) / F.lit(100.0)


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def wall_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time, with no time zone involved:
    days since the epoch plus the clock fields, so daylight-saving shifts of the
    session zone never enter."""
    t = col_(ts)
    return (F.unix_date(F.to_date(t)).cast("double") * 86400.0 + F.hour(t) * 3600.0
            + F.minute(t) * 60.0 + F.extract(F.lit("SECOND"), t).cast("double"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` as a double."""
    return wall_seconds(end) - wall_seconds(start)


def canonical_status(status: str | Column) -> Column:
    """Free-text order status to its canonical spelling, or 'Unknown'.

    Surrounding white space is removed and case is ignored.
    """
    key = F.lower(strip_space(status))
    expr = F.lit("Unknown")
    for name in reversed(ORDER_STATUSES):
        expr = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def strip_space(text: str | Column) -> Column:
    """Text without surrounding white space (spaces, no-break spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(text), r"(?U)^\s+|\s+$", "")


def email_key(email: str | Column) -> Column:
    """Email with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(email))


def count_rows() -> Column:
    return F.count(F.lit(1))
