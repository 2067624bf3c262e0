"""Business constants, and tuning settings that can be overridden in the Spark session config."""

from datetime import date
from decimal import Decimal
from typing import TypeVar

from pyspark.sql import SparkSession

# Valid trip durations range from the minimum to Q3 + multiplier * IQR, with quartiles computed per source file.
MIN_DURATION_SECONDS = 60
FENCE_MULTIPLIER = 1.5
QUARANTINE_REASON = "ERR_DURATION_OUT_OF_BOUNDS"

# Placeholder values for stations that are referenced by trips but missing from every feed.
PLACEHOLDER_NAME = "Archived Historical Station"
PLACEHOLDER_LAT = Decimal("43.6532")
PLACEHOLDER_LON = Decimal("-79.3832")
PLACEHOLDER_CAPACITY = 0

# Reporting: revenue per ride and classification thresholds.
RIDE_PRICE = Decimal("4.50")
ARCHETYPE_NET = 50
CRITICAL_NET = 10
LIGHT_RAIN_MAX_MM = Decimal("2.5")

# Default calendar year overwritten by a weather reload.
WEATHER_YEAR = 2025

# Statutory holidays for 2025, used when no calendar is provided.
DEFAULT_HOLIDAYS = {
    date(2025, 1, 1): "New Year's Day",
    date(2025, 2, 17): "Family Day",
    date(2025, 4, 18): "Good Friday",
    date(2025, 5, 19): "Victoria Day",
    date(2025, 7, 1): "Canada Day",
    date(2025, 9, 1): "Labour Day",
    date(2025, 10, 13): "Thanksgiving",
    date(2025, 12, 25): "Christmas Day",
    date(2025, 12, 26): "Boxing Day",
}

T = TypeVar("T", int, float, str)


def get_setting(spark: SparkSession, name: str, default: T) -> T:
    """Return the session's ``spark.docktide.<name>`` cast to the type of ``default``, or ``default`` if unset."""
    value = spark.conf.get(f"spark.docktide.{name}", None)
    return default if value is None else type(default)(value)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a broadcast table."""
    return get_setting(spark, "maxBroadcastRows", 1_000_000)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return get_setting(spark, "maxBroadcastBytes", 64 * 2**20)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting an ordered group across multiple tasks."""
    return get_setting(spark, "maxGroupRows", 100_000)


def max_task_rows(spark: SparkSession) -> int:
    """Return the target average row count per task for large aggregations and windows."""
    return get_setting(spark, "maxTaskRows", 500_000)
