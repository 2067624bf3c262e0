"""Outage detection and reconciliation of observed station stock against recorded trips.

A station has one reading per timestamp, so window partitions over its readings are bounded by the time range.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.config import RIDE_PRICE
from docktide.functions.aggregates import total, totals
from docktide.functions.clock import is_on_the_hour, is_weekend, shift_timestamp
from docktide.operators.joins import union_by_name
from docktide.operators.runs import with_run_number
from docktide.operators.sequences import OrderedGroups, sum_before
from docktide.plans.calendar import get_time_bounds
from docktide.plans.flows import valid_trip_legs
from docktide.plans.station_behaviour import station_hourly_profile
from docktide.storage.scratch import materialize


def valid_stock_readings(status: DataFrame) -> DataFrame:
    """Return distinct ``station_id, observed_at, bikes`` readings with a non-negative bike count."""
    readings = status.where(F.col("bikes_available") >= 0)
    return readings.select(
        "station_id",
        "observed_at",
        F.col("bikes_available").cast("long").alias("bikes"),
    ).distinct()


def station_outages(
    status: DataFrame, trips: DataFrame, price: Decimal = RIDE_PRICE
) -> DataFrame:
    """Find runs of consecutive hours that start with a station empty or full, with the expected rides in each run.

    Only readings taken exactly on the hour are used. An empty station loses departures and their revenue; a full
    station only blocks arrivals, so no revenue is at risk.
    """
    hour, state = F.col("observed_at"), F.col("state")
    state_expr = F.when(F.col("bikes_available") == 0, "empty").when(
        F.col("docks_available") == 0, "full"
    )
    readings = (
        status.where(is_on_the_hour(hour))
        .select("station_id", "observed_at", state_expr.alias("state"))
        .dropna()
    )
    slots = readings.distinct().withColumns(
        {"is_weekend": is_weekend(hour), "hour_of_day": F.hour(hour)}
    )
    rides = F.when(state == "empty", F.col("departures")).otherwise(F.col("arrivals"))
    with_profile = slots.join(
        station_hourly_profile(trips),
        ["station_id", "is_weekend", "hour_of_day"],
        "left",
    )
    runs = with_run_number(
        with_profile,
        "station_id",
        "observed_at",
        lambda lag: (shift_timestamp(lag(hour), hours=1) == hour)
        & (lag(state) == state),
    )
    outages = runs.groupBy("station_id", "run_no", "state").agg(
        F.min(hour).alias("first_hour"),
        F.count("*").alias("outage_hours"),
        total(F.try_divide(rides, "service_days")).alias("usual_rides"),
    )
    at_risk = (
        F.when(state == "empty", float(price) * F.col("usual_rides"))
        .otherwise(0.0)
        .alias("revenue_at_risk")
    )
    return outages.select(
        "station_id", "first_hour", "state", "outage_hours", "usual_rides", at_risk
    )


def reconcile_station_stock(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Return intervals between consecutive station readings where the stock change differs from the net trip flow.

    Intervals are start-inclusive and end-exclusive. Readings and trips are unioned into one timeline per station so
    that running totals can replace a range join. Timelines of high-volume stations are split to limit skew.
    """
    readings = valid_stock_readings(status).withColumnRenamed(
        "observed_at", "event_time"
    )
    time_bounds = get_time_bounds(status, "observed_at")
    trips_in_range = trips.where(
        F.col("start_time").between(*time_bounds)
        | F.col("end_time").between(*time_bounds)
    )
    traffic = (
        valid_trip_legs(trips_in_range)
        .groupBy("station_id", "event_time")
        .agg(*totals("inbound", "outbound"))
    )
    readings_first = ["event_time", F.asc_nulls_last("bikes")]
    running_totals = (
        OrderedGroups.per_key(
            materialize(union_by_name(readings, traffic)), "station_id", readings_first
        )
        .look_back(
            arrived=sum_before(F.col("inbound")), departed=sum_before(F.col("outbound"))
        )
        .rows()
        .where(F.col("bikes").isNotNull())
    )
    station_window = Window.partitionBy("station_id").orderBy("event_time")
    delta_cols = {
        "stock_change": "bikes",
        "arrivals": "arrived",
        "departures": "departed",
    }
    intervals = running_totals.select(
        "station_id",
        F.lag("event_time").over(station_window).alias("from_time"),
        F.col("event_time").alias("to_time"),
        *[
            (F.col(source) - F.lag(source).over(station_window)).alias(name)
            for name, source in delta_cols.items()
        ],
    )
    discrepancy = F.col("stock_change") - F.col("arrivals") + F.col("departures")
    return intervals.withColumn("unexplained_bikes", discrepancy).where(
        discrepancy != 0
    )
