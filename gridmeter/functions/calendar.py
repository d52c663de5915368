"""Wall-clock calendar fields of ``TIMESTAMP_NTZ`` reading times.

Readings carry no zone and tariffs follow the wall clock, so every field
here is computed without a time-zone conversion: the hour of 2025-03-30
01:00 stays 1 under any session zone.  ``date_trunc`` and ``date_format``
are avoided on purpose, since they pass through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmeter.functions.numeric import col_of


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23."""
    return F.hour(col_of(ts)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """0 = Monday ... 6 = Sunday (not ``dayofweek``, where Sunday is 1)."""
    return F.weekday(col_of(ts)).cast("int")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number without its year; 2024-12-30 is week 1."""
    return F.weekofyear(col_of(ts)).cast("int")


def iso_year(ts: Column | str) -> Column:
    """ISO-8601 week-numbering year; 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), col_of(ts)).cast("int")


def day_type(ts: Column | str) -> Column:
    """'Weekend' for Saturday and Sunday, 'Weekday' otherwise."""
    return F.when(day_of_week(ts) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def is_weekend(ts: Column | str) -> Column:
    return day_of_week(ts) >= 5


def calendar_date(ts: Column | str) -> Column:
    """Wall-clock calendar date."""
    return F.to_date(col_of(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the wall-clock calendar month."""
    return F.trunc(calendar_date(ts), "month")


def hour_start(ts: Column | str) -> Column:
    """The reading time truncated to the start of its wall-clock hour.

    A one-hour tumbling window on a TIMESTAMP_NTZ is plain arithmetic on
    its wall-clock microseconds, so no zone is involved.
    """
    return F.window(col_of(ts), "1 hour").start


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, as a long.

    Built from the calendar fields, which Spark reads from a TIMESTAMP_NTZ
    without any zone; ``timestamp_diff`` and ``unix_micros`` would pass the
    value through the session zone and shift it across clock changes.
    """
    c = col_of(ts)
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact difference end - start in hours, as a double."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(3_600_000_000.0)
