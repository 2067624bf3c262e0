"""Join a stream of trips with a stream of weather readings, regardless of arrival order.

Without a watermark, Spark's stream-stream join would keep every trip in state indefinitely. Each hour has only
one reading, so a matched trip needs no state. Only the readings and the trips that arrive before their reading
are stored. A small index maps each hour to the batches containing its pending trips. When a new reading arrives,
only those batches are scanned and the hour is removed from the index, so matched trips are never reprocessed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from docktide import schemas
from docktide.functions.clock import hour_bucket
from docktide.functions.flow import weather_condition
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.joins import (
    skew_aware_join,
    materialize_with_broadcast_check,
    restrict,
    union_by_name,
)
from docktide.plans.calendar import get_time_bounds
from docktide.storage.batches import AppendTable, KeyedTable, collect_partition_values
from docktide.storage.scratch import materialize
from docktide.streaming.job import StreamJob, build_foreach_batch_job

_PENDING_SCHEMA = schemas.build_schema(
    start_hour=TimestampNTZType(), parked_in=LongType()
)


def build_trip_weather_job(
    trips_df: DataFrame, weather_df: DataFrame, location: str
) -> StreamJob:
    """Build a job that appends each trip with the weather for its start hour, as soon as both have arrived."""
    spark = trips_df.sparkSession
    departures_df = trips_df.select(
        "trip_id",
        "start_station_id",
        hour_bucket(F.col("start_time")).alias("start_hour"),
    )
    readings_df = weather_df.select(
        F.col("datetime_local").alias("start_hour"),
        "temperature_celsius",
        "precipitation_mm",
        weather_condition(F.col("precipitation_mm")).alias("weather_condition"),
    )
    events_df = union_by_name(departures_df, readings_df).dropna(subset="start_hour")
    readings_table = KeyedTable(
        spark, f"{location}/readings", readings_df.schema, ["start_hour"]
    )
    pending_trips_table = AppendTable(
        spark,
        f"{location}/early_trips",
        departures_df.schema,
        cluster_by=["start_hour", "trip_id"],
    )
    pending_index = KeyedTable(
        spark, f"{location}/waiting", _PENDING_SCHEMA, _PENDING_SCHEMA.names
    )
    output_table = AppendTable(spark, f"{location}/table", events_df.schema)
    has_weather = F.col("weather_condition").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        existing_readings_df = readings_table.read(batch_id - 1).where(
            F.col("start_hour").between(*get_time_bounds(batch_df, "start_hour"))
        )
        combined_readings_df = union_by_name(
            existing_readings_df,
            batch_df.where(has_weather).withColumn("is_new", F.lit(True)),
        ).fillna({"is_new": False})
        deduplicated_df = deduplicate_by_key(
            combined_readings_df.select(*readings_df.columns, "is_new"),
            ["start_hour"],
            ["is_new", *readings_df.columns],
        )
        weather_lookup_df, can_broadcast = materialize_with_broadcast_check(
            deduplicated_df
        )
        new_readings_df = weather_lookup_df.where("is_new")
        readings_table.merge(new_readings_df, batch_id)

        matched_index_df = materialize(
            restrict(
                pending_index.read(batch_id - 1),
                new_readings_df.select("start_hour"),
                can_broadcast,
            )
        )
        pending_trips_df = pending_trips_table.read(
            collect_partition_values(matched_index_df, "parked_in")
        )
        pending_trips_df = pending_trips_df.where(
            F.col("start_hour").between(
                *get_time_bounds(matched_index_df, "start_hour")
            )
        )
        matched_pending_df = skew_aware_join(
            pending_trips_df, new_readings_df, "start_hour", "inner", can_broadcast
        )
        new_trips_df = skew_aware_join(
            batch_df.where(~has_weather).select(*departures_df.columns),
            weather_lookup_df,
            "start_hour",
            small=can_broadcast,
        )
        output_table.append(
            union_by_name(new_trips_df.where(has_weather), matched_pending_df), batch_id
        )

        pending_trips_table.append(new_trips_df.where(~has_weather), batch_id)
        pending_hours_df = (
            pending_trips_table.read([batch_id])
            .select("start_hour", F.col("batch_id").alias("parked_in"))
            .distinct()
        )
        pending_index.merge(
            union_by_name(
                pending_hours_df, matched_index_df.withColumn("withdrawn", F.lit(True))
            ),
            batch_id,
        )

    return build_foreach_batch_job(
        events_df, location, process_batch, lambda: output_table.read().drop("batch_id")
    )
