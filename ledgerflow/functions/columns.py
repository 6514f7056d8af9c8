"""Column expressions shared by the reports. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_gap(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, time of day ignored.

    23:59 on Jan 1 to 00:01 on Jan 5 is 4. Negative when ``end`` comes first,
    NULL when either side is NULL.
    """
    return F.datediff(F.to_date(col_or_name(end)), F.to_date(col_or_name(start)))


def usd_value(amount: Column | str, dollar: Column | str) -> Column:
    """Amount in US dollars given the units of its currency per 1 USD.

    NULL for a NULL amount or a missing, NULL or zero rate.
    """
    return F.try_divide(col_or_name(amount), col_or_name(dollar))


def parse_int_text(text: Column | str) -> Column:
    """An integer written as text, surrounding spaces allowed: ``' 3'``, ``'03'``.

    NULL when the trimmed text is not an optionally signed run of digits or
    does not fit in an INT.
    """
    t = F.trim(col_or_name(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(col_or_name(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week, as a DATE."""
    return F.to_date(F.date_trunc("week", col_or_name(ts)))
