"""Time expressions over epoch-millisecond event times.

Event times are UTC epoch milliseconds. They become ``TIMESTAMP_NTZ`` wall
clock values by adding milliseconds to 1970-01-01, so results never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ts) -> Column:
    """UTC wall clock of an epoch-millisecond value, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(_EPOCH))


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC clock hour holding an epoch-millisecond value."""
    return from_epoch_ms(F.floor(_col(ts) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def iso_week_start(d) -> Column:
    """Monday of the ISO 8601 week holding a date (or timestamp)."""
    d = F.to_date(_col(d))
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekday_sunday0(c) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(_col(c)) - F.lit(1)


def time_parts(start_time, month_from_day: bool = False) -> list[Column]:
    """Calendar parts of a timestamp: hour, day, week, month, year, weekday.

    ``week`` is the ISO 8601 week number, ``year`` the calendar year and
    ``weekday`` counts from Sunday = 0. With ``month_from_day`` the month
    column repeats the day of month, as the original load wrote it.
    """
    st = _col(start_time)
    day = F.dayofmonth(st)
    return [
        F.hour(st).alias("hour"),
        day.alias("day"),
        F.weekofyear(st).alias("week"),
        (day if month_from_day else F.month(st)).alias("month"),
        F.year(st).alias("year"),
        weekday_sunday0(st).alias("weekday"),
    ]


def epoch_ms_of(start_time) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP_NTZ`` UTC wall clock."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), _col(start_time))
