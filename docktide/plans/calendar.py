"""Time-of-week features, holiday flags and time bounds for wall-clock timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import day_of_week, is_weekend, weekend_days
from docktide.operators.joins import skew_aware_join


def time_of_week_columns(timestamp: Column) -> dict[str, Column]:
    """Return ``hour_of_day``, ``day_of_week`` and ``is_weekend`` expressions for ``withColumns``."""
    return {
        "hour_of_day": F.hour(timestamp),
        "day_of_week": day_of_week(timestamp),
        "is_weekend": is_weekend(timestamp),
    }


def service_days(start_date: Column, end_date: Column) -> list[Column]:
    """Count the ``weekdays`` and ``weekend_days`` between two dates, inclusive."""
    weekend_count = weekend_days(start_date, end_date)
    return [
        (F.datediff(end_date, start_date) + 1 - weekend_count).alias("weekdays"),
        weekend_count.alias("weekend_days"),
    ]


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, timestamp: Column
) -> DataFrame:
    """Add ``is_holiday``: 1 if ``timestamp`` falls on a date in ``holidays``, else 0."""
    holiday_flags = holidays.select(
        "holiday_date", F.lit(1).alias("is_holiday")
    ).distinct()
    with_date = df.withColumn("holiday_date", timestamp.cast("date"))
    return (
        skew_aware_join(with_date, holiday_flags, "holiday_date")
        .drop("holiday_date")
        .fillna({"is_holiday": 0})
    )


def get_time_bounds(df: DataFrame, time_column: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_column`` as literals for predicate pushdown, or nulls if ``df`` is empty."""
    min_time, max_time = df.agg(
        F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    return F.lit(min_time).cast("timestamp_ntz"), F.lit(max_time).cast("timestamp_ntz")
