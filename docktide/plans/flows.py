"""Hourly arrivals and departures per station, the input to every report and to the model.

The series is sparse. An hour without traffic has no row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.aggregates import total
from docktide.functions.clock import hour_bucket
from docktide.functions.flow import deficit
from docktide.operators.partitions import spread


def explode_trip_legs(trips: DataFrame) -> DataFrame:
    """Explode each trip into a departure row and an arrival row: ``station_id, event_time, inbound, outbound``.

    Aggregating legs takes one scan and one shuffle, whereas aggregating each direction separately also needs a join.
    """

    def build_leg(prefix: str, inbound: int) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_time").alias("event_time"),
            F.lit(inbound).alias("inbound"),
            F.lit(1 - inbound).alias("outbound"),
        )

    return trips.select(F.inline(F.array(build_leg("start", 0), build_leg("end", 1))))


def valid_trip_legs(trips: DataFrame) -> DataFrame:
    """Return the trip legs with a non-null station and event time."""
    return explode_trip_legs(trips).where(
        F.col("station_id").isNotNull() & F.col("event_time").isNotNull()
    )


def net_flow() -> Column:
    """Return arrivals minus departures, aggregated over a group of legs."""
    return F.sum("inbound") - F.sum("outbound")


def _aggregate_hourly_flows(
    trips: DataFrame, legs: DataFrame, *extra_keys: str
) -> DataFrame:
    keys = ["station_id", "demand_hour", *extra_keys]
    hourly = legs.withColumn("demand_hour", hour_bucket(F.col("event_time")))
    if not trips.isStreaming:
        hourly = spread(hourly, keys, 2 * trips.count())
    return hourly.groupBy(*keys).agg(
        F.sum("inbound").alias("inbound_volume"),
        F.sum("outbound").alias("outbound_volume"),
        net_flow().alias("net_inventory_change"),
    )


def hourly_inventory_delta(trips: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net change per station and hour, including legs with null keys.

    Null keys may represent different stations or hours, so their arrivals and departures stay in separate rows
    and do not offset each other.
    """
    has_null_key = F.col("station_id").isNull() | F.col("event_time").isNull()
    legs = explode_trip_legs(trips).withColumn(
        "direction", F.when(has_null_key, F.col("inbound"))
    )
    return _aggregate_hourly_flows(trips, legs, "direction").drop("direction")


def station_hours(trips: DataFrame) -> DataFrame:
    """Return the rows of :func:`hourly_inventory_delta` with a non-null station and hour. Supports streaming input."""
    return _aggregate_hourly_flows(trips, valid_trip_legs(trips))


def aggregate_network_hours(hourly_flows: DataFrame) -> DataFrame:
    """Compute hourly ``departures`` over all stations and ``deficit_bikes`` over those with a net outflow."""
    return hourly_flows.groupBy("demand_hour").agg(
        total("outbound_volume").alias("departures"),
        total(deficit(F.col("net_inventory_change"))).alias("deficit_bikes"),
    )


def station_baseline(hourly_flows: DataFrame) -> DataFrame:
    """Compute each station's ``historical_avg``: its mean departures over the hours with traffic."""
    valid_flows = hourly_flows.where(F.col("station_id").isNotNull())
    return valid_flows.groupBy("station_id").agg(
        F.avg("outbound_volume").alias("historical_avg")
    )


def filter_trips_with_stations(trips: DataFrame) -> DataFrame:
    """Return the trips with non-null start and end station ids."""
    return trips.where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
