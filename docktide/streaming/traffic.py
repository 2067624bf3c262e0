"""Streaming aggregations of station traffic.

Trips can arrive arbitrarily late, so a watermark could never evict state. Simple counts are therefore stateless:
each micro-batch is aggregated independently and added to the output table. The state store is used only where
a batch depends on earlier batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from docktide import schemas
from docktide.config import CRITICAL_NET, MIN_DURATION_SECONDS
from docktide.functions.flow import is_critical, risk_category
from docktide.jobs.flows import station_hour_table
from docktide.operators.joins import fits_broadcast, skew_aware_join
from docktide.plans.flows import station_hours
from docktide.plans.gate import DURATION, has_required_keys
from docktide.storage.batches import CounterTable, KeyedTable, collect_partition_values
from docktide.storage.scratch import materialize
from docktide.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job

_STATION_HOUR_KEYS = ["station_id", "demand_hour"]
_WINDOW_COUNTS_SCHEMA = schemas.build_schema(
    station_id=LongType(), as_of_hour=TimestampNTZType(), departures=LongType()
)


def hourly_inventory_delta(trips_df: DataFrame, location: str) -> StreamJob:
    """Build a job that maintains arrivals, departures and net inventory change per station and hour."""
    table = station_hour_table(trips_df.sparkSession, f"{location}/table")
    endpoints_df = trips_df.select(
        "start_station_id", "start_time", "end_station_id", "end_time"
    )
    return build_foreach_batch_job(
        endpoints_df,
        location,
        lambda batch_df, batch_id: table.merge(station_hours(batch_df), batch_id),
        table.read,
    )


def build_critical_alerts_job(
    trips_df: DataFrame,
    stations_df: DataFrame,
    location: str,
    limit: int = CRITICAL_NET,
) -> StreamJob:
    """Build a job that upserts an alert per station-hour with a critical net change and deletes it once resolved.

    Alerts are partitioned by day, and each batch reads only the partitions and station-hours it affects.
    """
    net_change = F.col("net_inventory_change")
    day = F.col("demand_hour").cast("date")
    can_broadcast = fits_broadcast(stations_df)

    def add_alert_details(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, stations_df, "station_id", small=can_broadcast
        ).select(
            *_STATION_HOUR_KEYS,
            F.col("name").alias("station_name"),
            "capacity",
            net_change,
            risk_category(net_change, limit).alias("risk_category"),
        )

    station_hours_df = station_hours(trips_df).select(*_STATION_HOUR_KEYS, net_change)
    schema = schemas.extend_schema(
        add_alert_details(station_hours_df).schema, day=DateType()
    )
    keys = [*_STATION_HOUR_KEYS, "day"]
    alerts_table = KeyedTable(
        trips_df.sparkSession,
        f"{location}/table",
        schema,
        keys,
        partition_by="day",
        cluster_by=keys[:1],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(batch_df.withColumn("day", day))
        active_alerts_df = alerts_table.read(
            batch_id - 1,
            only=changed_df.select(*_STATION_HOUR_KEYS),
            partitions=collect_partition_values(changed_df, "day"),
        )
        active_keys_df = active_alerts_df.select(
            *_STATION_HOUR_KEYS, F.lit(True).alias("raised")
        )
        updates_df = changed_df.join(active_keys_df, _STATION_HOUR_KEYS, "left").where(
            is_critical(net_change, limit) | F.col("raised")
        )
        merge_cols = {"day": day, "withdrawn": ~is_critical(net_change, limit)}
        alerts_table.merge(
            add_alert_details(updates_df).withColumns(merge_cols), batch_id
        )

    return build_foreach_batch_job(
        station_hours_df,
        location,
        process_batch,
        lambda: alerts_table.read().drop("day"),
    )


def build_daily_ridership_job(
    staged_trips_df: DataFrame,
    location: str,
    min_duration_seconds: int = MIN_DURATION_SECONDS,
) -> StreamJob:
    """Build a job that maintains daily ride counts per station, deduplicating trips however late they arrive."""
    valid_trips_df = staged_trips_df.where(
        has_required_keys()
        & F.col("start_time").isNotNull()
        & (F.col(DURATION) >= min_duration_seconds)
    ).select(
        F.col("start_station_id").alias("station_id"),
        F.col("start_time").cast("date").alias("ride_date"),
        "trip_id",
    )
    keys = ["station_id", "ride_date"]
    return build_upsert_job(
        valid_trips_df.dropDuplicates().groupBy(*keys).agg(F.count("*").alias("rides")),
        keys,
        location,
    )


def build_rolling_departures_job(
    trips_df: DataFrame, location: str, window_hours: int = 2
) -> StreamJob:
    """Build a job that counts departures per station over a trailing window of ``window_hours``, sliding hourly."""
    keys = ["station_id", "as_of_hour"]
    table = CounterTable(
        trips_df.sparkSession, f"{location}/table", _WINDOW_COUNTS_SCHEMA, keys
    )
    windowed_df = trips_df.dropna(subset=["start_station_id", "start_time"]).select(
        F.col("start_station_id").alias("station_id"),
        F.window("start_time", f"{window_hours} hours", "1 hour")["end"].alias(
            "as_of_hour"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.groupBy(*keys).agg(F.count("*").alias("departures")), batch_id
        )

    def read_rolling_departures() -> DataFrame:
        return table.read().withColumn(
            "mean_hourly_outbound", F.col("departures") / window_hours
        )

    return build_foreach_batch_job(
        windowed_df, location, process_batch, read_rolling_departures
    )
