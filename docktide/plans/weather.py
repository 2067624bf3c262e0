"""Weather impact on the network, and the traffic excluded from reports by gaps in the weather data."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.config import RIDE_PRICE
from docktide.functions.aggregates import total
from docktide.functions.clock import hours_between, is_on_the_hour, shift_timestamp
from docktide.functions.flow import revenue, weather_condition
from docktide.operators.sequences import OrderedGroups, max_before
from docktide.plans.calendar import get_time_bounds
from docktide.plans.flows import aggregate_network_hours, station_hours
from docktide.storage.scratch import materialize


def _hourly_readings(weather: DataFrame) -> DataFrame:
    """Return readings taken exactly on the hour, since only those can match the ``demand_hour`` join key."""
    return weather.where(is_on_the_hour(F.col("datetime_local"))).withColumnRenamed(
        "datetime_local", "demand_hour"
    )


def weather_gaps(
    weather: DataFrame, delta: DataFrame, price: Decimal = RIDE_PRICE
) -> DataFrame:
    """Return each gap between weather readings, with the departures and revenue loss during the gap.

    Hours are grouped by the latest preceding reading, so each group holds one gap's traffic and the reading that
    ends it. This avoids both a range join and generating a row for every missing hour.
    """
    readings = _hourly_readings(weather).select(
        "demand_hour", F.col("demand_hour").alias("reading")
    )
    hours = readings.join(
        aggregate_network_hours(delta).dropna(subset="demand_hour"),
        "demand_hour",
        "full",
    )
    ordered_hours = OrderedGroups.overall(materialize(hours), ["demand_hour"])
    timeline = ordered_hours.look_back(last_reading=max_before(F.col("reading"))).rows()
    is_missing = F.col("reading").isNull()
    intervals = timeline.groupBy("last_reading").agg(
        shift_timestamp(F.col("last_reading"), hours=1).alias("gap_start"),
        shift_timestamp(F.max("reading"), hours=-1).alias("gap_end"),
        (hours_between(F.col("last_reading"), F.max("reading")) - 1).alias(
            "missing_hours"
        ),
        total("departures", where=is_missing).alias("departures"),
        revenue(total("deficit_bikes", where=is_missing), price).alias("revenue_loss"),
    )
    return intervals.where(F.col("missing_hours") > 0).drop("last_reading")


def weather_sensitivity(
    trips: DataFrame, weather: DataFrame, band_degrees: int = 10
) -> DataFrame:
    """Aggregate ridership and imbalance by weather condition and temperature band over the time range of ``trips``."""
    hour = F.col("demand_hour")
    first_start, last_start = get_time_bounds(trips, "start_time")
    readings = _hourly_readings(weather).where(
        (hour > shift_timestamp(first_start, hours=-1)) & (hour <= last_start)
    )
    condition = weather_condition(F.col("precipitation_mm"))
    band = (F.floor(F.col("temperature_celsius") / band_degrees) * band_degrees).cast(
        "int"
    )
    departures = total("departures")
    deficit_bikes = total("deficit_bikes")
    return (
        readings.join(
            aggregate_network_hours(station_hours(trips)), "demand_hour", "left"
        )
        .groupBy(condition.alias("weather_condition"), band.alias("temperature_band"))
        .agg(
            F.count("*").alias("observed_hours"),
            departures.alias("departures"),
            (departures / F.count("*")).alias("departures_per_hour"),
            deficit_bikes.alias("deficit_bikes"),
            F.try_divide(deficit_bikes, departures).alias("deficit_per_departure"),
        )
    )
