"""Data-quality checks. Parquet enforces no constraints, so keys are checked here as well.

A check returns a row with its ``invalid_count`` rather than raising, so that one failure does not mask others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.config import MIN_DURATION_SECONDS
from docktide.functions.aggregates import total
from docktide.operators.joins import fits_broadcast, skew_aware_join, union_by_name
from docktide.schemas import PRIMARY_KEYS


def is_missing_station() -> Column:
    """Return whether a trip's start or end station id is null."""
    return F.col("start_station_id").isNull() | F.col("end_station_id").isNull()


def _with_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("invalid_count") == 0)


def check_rules(df: DataFrame, **violations: Column) -> DataFrame:
    """Count the rows that violate each named rule in a single scan, returning one row per rule."""
    counts = df.agg(
        *[F.count_if(violation).alias(name) for name, violation in violations.items()]
    )
    return _with_passed_flag(
        counts.unpivot([], list(violations), "contract", "invalid_count")
    )


def check_data_contracts(
    trips: DataFrame, stations: DataFrame, min_duration: int = MIN_DURATION_SECONDS
) -> DataFrame:
    """Check trips for missing station ids and durations below ``min_duration``, and stations for negative capacity."""
    too_short = F.col("trip_duration_seconds") < min_duration
    return union_by_name(
        check_rules(
            trips, missing_station_ids=is_missing_station(), short_durations=too_short
        ),
        check_rules(stations, negative_capacity=F.col("capacity") < 0),
    )


def check_primary_key(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows that have a null in any key column or duplicate another row's key."""
    return _with_passed_flag(
        df.agg(
            F.lit(name).alias("contract"),
            F.count("*").alias("checked_rows"),
            (F.count("*") - F.count_distinct(*keys)).alias("invalid_count"),
        )
    )


def check_primary_keys(
    trips: DataFrame, stations: DataFrame, weather: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Check the primary keys of the four warehouse tables."""
    tables = {
        "fact_trips": trips,
        "dim_stations": stations,
        "dim_weather": weather,
        "fact_forecasts": forecasts,
    }
    return union_by_name(
        *[
            check_primary_key(name, df, PRIMARY_KEYS[name])
            for name, df in tables.items()
        ]
    )


def check_station_foreign_key(
    table: str, df: DataFrame, column: str, stations: DataFrame
) -> DataFrame:
    """Count the rows whose ``column`` references a station that does not exist. Nulls are allowed."""
    reference_counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("station_id"))
        .count()
    )
    return _with_passed_flag(
        reference_counts.join(stations, "station_id", "left_anti").agg(
            F.lit(f"{table}.{column}").alias("contract"),
            total("count").alias("invalid_count"),
            F.count("*").alias("missing_stations"),
        )
    )


def check_foreign_keys(
    trips: DataFrame, forecasts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Check that trip start, trip end and forecast station ids all reference known stations."""
    return union_by_name(
        check_station_foreign_key("fact_trips", trips, "start_station_id", stations),
        check_station_foreign_key("fact_trips", trips, "end_station_id", stations),
        check_station_foreign_key("fact_forecasts", forecasts, "station_id", stations),
    )


def delivery_quality(
    raw_trips: DataFrame, stations: DataFrame, min_duration: int = MIN_DURATION_SECONDS
) -> DataFrame:
    """Count the rows that violate each rule per source file. Supports streaming input."""
    can_broadcast = fits_broadcast(stations)
    has_unknown_station = F.lit(False)
    for column in ("start_station_id", "end_station_id"):
        station_lookup = stations.select(
            F.col("station_id").alias(column), F.lit(True).alias(f"{column}_known")
        )
        raw_trips = skew_aware_join(
            raw_trips, station_lookup, column, small=can_broadcast
        )
        has_unknown_station |= (
            F.col(column).isNotNull() & F.col(f"{column}_known").isNull()
        )
    violations = {
        "missing_trip_ids": F.col("trip_id").isNull(),
        "missing_station_ids": is_missing_station(),
        "short_durations": F.col("trip_duration_seconds") < min_duration,
        "unknown_stations": has_unknown_station,
    }
    counts = raw_trips.groupBy("source_file").agg(
        F.count("*").alias("received"),
        *[F.count_if(violation).alias(name) for name, violation in violations.items()],
    )
    return counts.withColumn("passed", F.greatest(*violations) == 0)
