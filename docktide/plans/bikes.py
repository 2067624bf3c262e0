"""Per-bike trip histories and inferred rebalancing moves.

Truck moves are not recorded, so they are inferred when a bike starts a trip away from the station where it last docked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.aggregates import total, totals
from docktide.functions.clock import hour_bucket, seconds_between, week_start
from docktide.functions.flow import is_rebalancing_move
from docktide.operators.joins import union_by_name
from docktide.operators.sequences import OrderedGroups, previous_row, sum_before
from docktide.plans.flows import valid_trip_legs, net_flow, explode_trip_legs
from docktide.storage.scratch import materialize

RIDE_ORDER = ("start_time", "trip_id")


def has_bike_history_keys() -> Column:
    """Return whether a trip has the bike id and start time needed to order it in a bike's history."""
    return F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()


def bike_histories(trips: DataFrame, *columns: str) -> OrderedGroups:
    """Return each bike's trips in order with the extra ``columns``, excluding null bike ids and start times."""
    rides = trips.where(has_bike_history_keys()).select(
        "bike_id", *RIDE_ORDER, *columns
    )
    return OrderedGroups.per_key(rides, "bike_id", RIDE_ORDER)


def _follows_truck_move() -> Column:
    return is_rebalancing_move(
        F.col("start_station_id"), F.col("previous.end_station_id")
    )


def asset_trajectories(trips: DataFrame) -> DataFrame:
    """Return each trip with its bike's previous end station and time, flagged 1 if the bike was moved in between.

    Null start times sort last, and all trips with a null bike id are treated as one sequence.
    """
    columns = [
        "trip_id",
        "bike_id",
        "start_station_id",
        "start_time",
        "end_station_id",
        "end_time",
    ]
    histories = OrderedGroups.per_key(
        trips.select(*columns), "bike_id", [F.asc_nulls_last("start_time"), "trip_id"]
    )
    with_previous = histories.look_back(
        previous=previous_row("end_station_id", "end_time")
    ).rows()
    return with_previous.select(
        *columns,
        F.col("previous.end_station_id").alias("previous_end_station_id"),
        F.col("previous.end_time").alias("previous_end_time"),
        _follows_truck_move().cast("int").alias("was_system_rebalanced"),
    )


def idle_periods(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return where and when the bike last docked before each trip, and whether it was ``moved`` since.

    Trips with a null bike id or start time are excluded. Each of ``extra_columns`` is returned for the current
    trip and, prefixed with ``previous_``, for the previous trip.
    """
    histories = bike_histories(
        trips, "start_station_id", "end_station_id", "end_time", *extra_columns
    )
    with_previous = histories.look_back(
        previous=previous_row("trip_id", "end_station_id", "end_time", *extra_columns)
    ).rows()
    return with_previous.select(
        "trip_id",
        "bike_id",
        F.col("previous.trip_id").alias("previous_trip_id"),
        F.col("previous.end_station_id").alias("from_station_id"),
        F.col("previous.end_time").alias("last_docked_time"),
        F.col("start_station_id").alias("to_station_id"),
        F.col("start_time").alias("reappeared_time"),
        _follows_truck_move().alias("moved"),
        *extra_columns,
        *[
            F.col(f"previous.{name}").alias(f"previous_{name}")
            for name in extra_columns
        ],
    )


def truck_moves(trips: DataFrame) -> DataFrame:
    """Return one row per inferred truck move, keyed by the id of the trip that follows it."""
    return idle_periods(trips).where("moved").drop("moved")


def truck_move_routes(trips: DataFrame) -> DataFrame:
    """Aggregate truck moves by station pair, including the mean time that the bikes were offline."""
    offline_seconds = seconds_between(
        F.col("last_docked_time"), F.col("reappeared_time")
    ).cast("double")
    return (
        truck_moves(trips)
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("bike_id").alias("bikes"),
            F.min("reappeared_time").alias("first_seen"),
            F.max("reappeared_time").alias("last_seen"),
            F.avg(F.when(offline_seconds >= 0, offline_seconds)).alias(
                "mean_offline_seconds"
            ),
        )
    )


def station_rebalancing_balance(trips: DataFrame) -> DataFrame:
    """Compute the inventory change from riders and trucks per station and week, with a running total of both."""

    def build_truck_leg(station_column: str, inbound: int) -> Column:
        return F.struct(
            F.col(station_column).alias("station_id"),
            F.col("reappeared_time").alias("event_time"),
            F.lit(inbound).alias("trucked_in"),
            F.lit(1 - inbound).alias("trucked_out"),
        )

    leg_array = F.array(
        build_truck_leg("from_station_id", 0), build_truck_leg("to_station_id", 1)
    )
    truck_legs = truck_moves(trips).select(F.inline(leg_array))
    rider_legs = valid_trip_legs(trips).withColumn(
        "rider_net", F.col("inbound") - F.col("outbound")
    )
    return (
        union_by_name(rider_legs, truck_legs)
        .groupBy("station_id", week_start(F.col("event_time")).alias("week_start"))
        .agg(*totals("rider_net", "trucked_in", "trucked_out"))
        .withColumn(
            "balance", F.col("rider_net") + F.col("trucked_in") - F.col("trucked_out")
        )
        .withColumn(
            "running_balance",
            F.sum("balance").over(
                Window.partitionBy("station_id").orderBy("week_start")
            ),
        )
    )


def bike_ride_chains(trips: DataFrame) -> DataFrame:
    """Sessionize each bike's rides into chains separated by truck moves, to measure rides per move."""
    move_flag = _follows_truck_move().cast("int")
    rides = (
        bike_histories(
            trips,
            "start_station_id",
            "end_station_id",
            "end_time",
            "trip_duration_seconds",
        )
        .look_back(previous=previous_row("end_station_id"))
        .look_back(earlier_moves=sum_before(move_flag))
        .rows()
    )
    sort_key = F.struct(*RIDE_ORDER)
    return rides.groupBy(
        "bike_id", (F.col("earlier_moves") + move_flag + 1).alias("chain_no")
    ).agg(
        F.count("*").alias("rides"),
        F.min("start_time").alias("first_start_time"),
        F.min_by("start_station_id", sort_key).alias("first_station_id"),
        F.max_by("end_time", sort_key).alias("last_end_time"),
        F.max_by("end_station_id", sort_key).alias("last_station_id"),
        total("trip_duration_seconds").alias("ride_seconds"),
    )


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent rides per day and the time it was first reached.

    The running count is computed within each hour in parallel. A global prefix sum over just one summary row
    per hour then gives the number of rides already in progress at the start of each hour.
    """

    def peak_sort_key(ride_count: Column, timestamp: Column) -> Column:
        """Build a key that sorts by ride count descending, then by time ascending."""
        return F.struct((-ride_count).alias("negated"), timestamp.alias("time"))

    events = (
        explode_trip_legs(trips.where(F.col("end_time") > F.col("start_time")))
        .groupBy("event_time")
        .agg(F.sum("outbound").alias("rides_started"), (-net_flow()).alias("change"))
        .withColumn("hour", hour_bucket(F.col("event_time")))
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("hour").orderBy("event_time")),
        )
    )
    hourly = events.groupBy("hour").agg(
        *totals("rides_started", "change"),
        F.min("event_time").alias("first_event"),
        F.min(peak_sort_key(F.col("rise"), F.col("event_time"))).alias("top"),
    )
    cumulative = (
        OrderedGroups.overall(materialize(hourly), ["hour"])
        .look_back(under_way=sum_before(F.col("change")))
        .rows()
    )
    daily = cumulative.groupBy(F.col("hour").cast("date").alias("service_date")).agg(
        *totals("rides_started"),
        F.min("first_event").alias("first_event"),
        F.min_by("under_way", "hour").alias("overnight"),
        F.min(
            peak_sort_key(F.col("under_way") - F.col("top.negated"), F.col("top.time"))
        ).alias("top"),
    )
    midnight = F.col("service_date").cast("timestamp_ntz")
    peak = F.least(
        "top",
        F.when(
            F.col("first_event") > midnight, peak_sort_key(F.col("overnight"), midnight)
        ),
    )
    return daily.where(F.col("rides_started") > 0).select(
        "service_date",
        "rides_started",
        (-peak["negated"]).alias("peak_rides"),
        peak["time"].alias("peak_time"),
    )
