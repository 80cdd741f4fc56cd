"""Strict parsing of the exports' text dates and times.

A value is accepted only in exactly the expected layout and only if it names
a real calendar day or time; anything else (padding, 'T' form, seconds,
impossible days, junk) gives NULL. Parsing never depends on the session time
zone: times become TIMESTAMP_NTZ built from their fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import as_col

MINUTE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
DAY_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_LAYOUT = r"^[0-9]{2}:[0-9]{2}$"


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_minute_time(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' as TIMESTAMP_NTZ, else NULL."""
    c = as_col(c)
    ts = F.try_make_timestamp_ntz(
        _field(c, 1, 4), _field(c, 6, 2), _field(c, 9, 2), _field(c, 12, 2), _field(c, 15, 2), F.lit(0)
    )
    return F.when((F.length(c) == 16) & c.rlike(MINUTE_LAYOUT), ts)


def parse_day(c: str | Column) -> Column:
    """'yyyy-MM-dd' as DATE, else NULL."""
    c = as_col(c)
    day = F.try_make_timestamp_ntz(
        _field(c, 1, 4), _field(c, 6, 2), _field(c, 9, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when((F.length(c) == 10) & c.rlike(DAY_LAYOUT), F.to_date(day))


def parse_clock(c: str | Column) -> Column:
    """'HH:mm' of a real time of day as 'HH:mm:ss' text, else NULL."""
    c = as_col(c)
    ok = (
        (F.length(c) == 5)
        & c.rlike(CLOCK_LAYOUT)
        & (_field(c, 1, 2) < 24)
        & (_field(c, 4, 2) < 60)
    )
    return F.when(ok, F.concat(c, F.lit(":00")))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    return F.trunc(F.to_date(as_col(ts)), "month")
