"""Infer truck moves from a stream of out-of-order trips.

A late trip can fall between any two existing trips, so the full history must stay available. It is stored in
Parquet, partitioned by month, because per-bike state would grow unbounded. Each batch rereads its bikes' rides
only for the affected months. For other months it needs just each bike's first and last ride, since no other
ride can be adjacent to a new one. Files are sorted by bike ID to enable data skipping.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from docktide import schemas
from docktide.functions.clock import month_start
from docktide.operators.joins import (
    materialize_with_broadcast_check,
    build_pruning_filter,
    restrict,
    union_by_name,
)
from docktide.plans.bikes import RIDE_ORDER, idle_periods, has_bike_history_keys
from docktide.storage.batches import AppendTable, KeyedTable, collect_partition_values
from docktide.storage.scratch import materialize
from docktide.streaming.job import StreamJob, build_foreach_batch_job

_BIKE_MONTH_KEYS = ["bike_id", "month"]

# The sort keys come first, so that min and max over the struct return the first and last ride.
_RIDE_SCHEMA = StructType(
    [
        schemas.TRIPS[name]
        for name in (*RIDE_ORDER, "start_station_id", "end_station_id", "end_time")
    ]
)
_HISTORY_SCHEMA = schemas.extend_schema(
    _RIDE_SCHEMA, bike_id=LongType(), month=DateType()
)
_MONTH_BOUNDARY_SCHEMA = schemas.build_schema(
    bike_id=LongType(), month=DateType(), first=_RIDE_SCHEMA, last=_RIDE_SCHEMA
)
_MOVES_SCHEMA = schemas.build_schema(
    trip_id=LongType(),
    bike_id=LongType(),
    previous_trip_id=LongType(),
    from_station_id=LongType(),
    last_docked_time=TimestampNTZType(),
    to_station_id=LongType(),
    reappeared_time=TimestampNTZType(),
)


class _MonthBoundaryStore(KeyedTable):
    """Stores the first and last ride per bike and month, keeping the earliest and latest across batches."""

    def _combine(self, versions_df: DataFrame) -> DataFrame:
        boundary_aggs = F.min("first").alias("first"), F.max("last").alias("last")
        return versions_df.groupBy(*_BIKE_MONTH_KEYS).agg(
            *boundary_aggs, F.lit(False).alias("withdrawn")
        )


def truck_moves(trips_df: DataFrame, location: str) -> StreamJob:
    """Build a job that maintains the truck moves table, upserting or deleting moves as late trips fill gaps."""
    spark = trips_df.sparkSession
    history_table = AppendTable(spark, f"{location}/history", _HISTORY_SCHEMA, "month")
    boundaries_table = _MonthBoundaryStore(
        spark, f"{location}/month_ends", _MONTH_BOUNDARY_SCHEMA, _BIKE_MONTH_KEYS
    )
    moves_table = KeyedTable(spark, f"{location}/table", _MOVES_SCHEMA, ["trip_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(
            batch_df.sortWithinPartitions("month", "bike_id", *RIDE_ORDER), batch_id
        )
        new_rides_df = history_table.read([batch_id])
        bike_ids_df, can_broadcast = materialize_with_broadcast_check(
            new_rides_df.select("bike_id").distinct()
        )
        affected_months = collect_partition_values(new_rides_df, "month")
        bike_filter = build_pruning_filter(bike_ids_df, "bike_id")
        history_df = history_table.read(partitions=affected_months).where(bike_filter)
        # Other bikes' rides do not affect the result, so filter them out only if it needs no extra shuffle.
        affected_rides_df = (
            restrict(history_df, bike_ids_df, can_broadcast)
            if can_broadcast
            else history_df
        ).withColumn("is_new", F.col("batch_id") == batch_id)
        boundary_rides_df = materialize(
            boundaries_table.read(as_of=batch_id - 1, only=bike_ids_df)
            .where(bike_filter & ~F.col("month").isin(affected_months))
            .select(
                "bike_id",
                F.inline(F.array_distinct(F.array("first", "last"))),
                F.lit(False).alias("is_new"),
            )
        )
        idle_periods_df = idle_periods(
            union_by_name(affected_rides_df, boundary_rides_df), "is_new"
        )
        was_moved = F.col("moved")
        needs_update = F.when(F.col("is_new"), was_moved).otherwise(
            F.col("previous_is_new")
        )
        move_cols = {
            name: F.when(was_moved, F.col(name))
            for name in _MOVES_SCHEMA.names
            if name != "trip_id"
        }
        moves_table.merge(
            idle_periods_df.where(needs_update).withColumns(
                {**move_cols, "withdrawn": ~was_moved}
            ),
            batch_id,
        )

        ride_struct = F.struct(*_RIDE_SCHEMA.names)
        new_boundaries_df = new_rides_df.groupBy(*_BIKE_MONTH_KEYS).agg(
            F.min(ride_struct).alias("first"), F.max(ride_struct).alias("last")
        )
        boundaries_table.merge(
            new_boundaries_df.sortWithinPartitions(*_BIKE_MONTH_KEYS), batch_id
        )

    rides_df = trips_df.where(has_bike_history_keys()).select(
        *_RIDE_SCHEMA.names, "bike_id", month_start(F.col("start_time")).alias("month")
    )
    return build_foreach_batch_job(rides_df, location, process_batch, moves_table.read)
