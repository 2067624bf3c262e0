"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and Python datetime literals all convert through the session time zone,
which shifts timestamps around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hour_bucket(ts: Column) -> Column:
    """Truncate ``ts`` to the hour, preserving nulls.

    A tumbling window uses integer arithmetic, which is several times faster than extracting timestamp fields.
    Spark allows only one such window per ``select``. It also drops rows with a null timestamp, so nulls are
    coalesced to a sentinel first.
    """
    hour_window = F.window(
        F.coalesce(ts, timestamp_ntz_lit(date(1970, 1, 1))), "1 hour"
    )
    return F.when(ts.isNotNull(), hour_window["start"])


def is_on_the_hour(ts: Column) -> Column:
    """Return whether the minutes, seconds and fractional seconds are all zero."""
    return (F.minute(ts) == 0) & (F.extract(F.lit("second"), ts) == 0)


def month_start(ts: Column) -> Column:
    """Return the first day of the month containing ``ts``."""
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return F.trunc(ts.cast("date"), "week")


def day_of_week(ts: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(ts.cast("date"))


def is_weekend(ts: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for weekdays."""
    return (day_of_week(ts) >= 5).cast("int")


def weekend_days(start_date: Column, end_date: Column) -> Column:
    """Count the Saturdays and Sundays between two dates, inclusive."""

    def count_weekend_days_before(day: Column) -> Column:
        days = F.datediff(day, week_start(start_date))
        return F.floor(days / 7) * 2 + F.greatest(days % 7 - 5, F.lit(0))

    return count_weekend_days_before(
        F.date_add(end_date, 1)
    ) - count_weekend_days_before(start_date)


def shift_timestamp(
    ts: Column, hours: Column | int = 0, minutes: Column | int = 0
) -> Column:
    """Add ``hours`` and ``minutes`` to ``ts`` in wall-clock time."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock hours from ``start`` to ``end``."""
    return (end - start).cast("interval hour").cast("bigint")


def duration_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds / float(SECONDS_PER_HOUR)
