"""Date and time expressions.

All of them are JVM-side Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birthday is a calendar date, optionally followed by 'T' and a time of day.
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal for a datetime, date or ISO text.

    Built from text, so the session and machine time zones never shift it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_birthday(text) -> Column:
    """Birthday text to ``timestamp_ntz``; NULL unless it is a real date.

    The trimmed text must be ``YYYY-MM-DD`` (a real calendar date), alone or
    followed by ``T`` and a time of day; the date alone means midnight.
    """
    t = F.trim(_col(text))
    # The calendar has no year 0, so 0000-MM-DD is not a date.
    date_part = F.when(F.substring(t, 1, 4) != "0000",
                       F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    clock = F.substring(t, 12, 64)
    seconds = F.when(F.length(clock) == 5, F.lit("0")).otherwise(F.substring(clock, 7, 16))
    with_time = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"), F.substring(clock, 1, 2).cast("int"),
        F.substring(clock, 4, 2).cast("int"), seconds.cast("decimal(16,6)"))
    return (F.when(t.rlike(_DATE_ONLY) & date_part.isNotNull(),
                   date_part.cast("timestamp_ntz"))
            .when(t.rlike(_DATE_TIME) & date_part.isNotNull(), with_time))


def birthday_is_bad(text) -> Column:
    """True for non-empty birthday text that is not a valid date."""
    c = _col(text)
    return c.isNotNull() & (c != "") & parse_birthday(c).isNull()


def age_in_years(birthday, as_of) -> Column:
    """Year of ``as_of`` minus the birth year; month and day are ignored."""
    b = _col(birthday)
    return F.year(F.lit(as_of) if isinstance(as_of, (dt.date, str)) else as_of) - F.year(b)


def month_start(ts) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def month_end(ts) -> Column:
    """Last calendar date of the value's month; NULL for NULL."""
    return F.last_day(F.to_date(_col(ts)))


def elapsed_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` by wall-clock time.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval
    without consulting any time zone; its fields carry the sign.
    """
    iv = _col(end) - _col(start)

    def field(name: str) -> Column:
        return F.extract(F.lit(name), iv)
    whole_minutes = (field("DAY").cast("bigint") * 24 + field("HOUR")) * 60 + field("MINUTE")
    return whole_minutes * F.lit(60000000) + (field("SECOND") * F.lit(1000000)).cast("bigint")


def elapsed_hours(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return (elapsed_micros(start, end) / F.lit(3600000000)).cast("bigint")


def hour_field(start, end) -> Column:
    """The hour field of the interval ``end - start``: whole hours modulo
    24 with the sign kept (3 days 5.5 hours gives 5, minus 1 hour gives -1)."""
    return elapsed_hours(start, end) % F.lit(24)


def kept_hours(start, end) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(3600000000.0)


def days_late(start, end, allowed_days) -> Column:
    """Whole days by which ``end - start`` exceeds ``allowed_days`` days,
    rounded down and never negative; NULL when ``end`` is NULL."""
    excess_us = (elapsed_micros(start, end)
                 - _col(allowed_days).cast("bigint") * F.lit(86400000000))
    return (F.when(excess_us > 0, F.floor(excess_us / F.lit(86400000000)))
            .when(excess_us.isNotNull(), F.lit(0)).cast("bigint"))
