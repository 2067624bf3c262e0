"""Data quality audits of loaded records, rejected records and post-load anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.config import MIN_DURATION_SECONDS, WEATHER_YEAR
from docktide.functions.aggregates import totals
from docktide.functions.clock import HOURS_PER_DAY, duration_hours, seconds_between
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.joins import restrict, union_by_name
from docktide.operators.sequences import (
    last_before,
    max_before,
    previous_row,
    sum_before,
)
from docktide.plans.bikes import bike_histories, has_bike_history_keys
from docktide.plans.gate import DURATION, apply_quality_gate, new_trips
from docktide.plans.station_dimension import unknown_stations
from docktide.sources.ledgers import parse_ledgers
from docktide.sources.station_feed import FAILED, MALFORMED, USABLE, parse_documents
from docktide.sources.weather import parse_readings, select_readings_for_year
from docktide.storage.scratch import materialize


def trip_load_audit(
    lines: DataFrame, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Dry-run the ledger load and count records by outcome, per file and in total."""
    required_cols = [
        *schemas.DELIVERY_ORDER,
        "trip_id",
        DURATION,
        "start_station_id",
        "end_station_id",
    ]
    records = materialize(parse_ledgers(lines).select(*required_cols))
    checked_records = apply_quality_gate(records)
    clean_records = checked_records.where("is_clean").select(
        *schemas.DELIVERY_ORDER, "trip_id"
    )
    is_clean = F.col("is_clean").cast("int")
    outcomes = union_by_name(
        lines.select("source_file"),
        records.select("source_file", F.lit(1).alias("records")),
        checked_records.select(
            "source_file", (1 - is_clean).alias("quarantined"), is_clean.alias("clean")
        ),
        new_trips(clean_records, trips)[0].select(
            "source_file", F.lit(1).alias("inserted")
        ),
        unknown_stations(checked_records, stations).select(
            "source_file", F.lit(1).alias("recovered_stations")
        ),
    )
    file_counts = materialize(
        outcomes.groupBy("source_file")
        .agg(
            *totals("records", "quarantined", "clean", "inserted", "recovered_stations")
        )
        .withColumn("dropped", F.col("records") - F.col("quarantined") - F.col("clean"))
    )
    metric_cols = [
        "records",
        "dropped",
        "quarantined",
        "clean",
        "inserted",
        "recovered_stations",
    ]
    return union_by_name(
        file_counts.select("source_file", *metric_cols),
        file_counts.agg(*totals(*metric_cols)),
    )


def weather_load_audit(downloads: DataFrame, year: int = WEATHER_YEAR) -> DataFrame:
    """Dry-run a reload of ``year``, counting each download's loaded lines and its rejected lines by reason."""
    reading_time = F.col("datetime_local")
    readings = materialize(
        parse_readings(downloads).select(*schemas.DELIVERY_ORDER, reading_time)
    )
    outcomes = union_by_name(
        downloads.select("source_file", "http_status"),
        readings.select(
            "source_file",
            F.lit(1).alias("lines"),
            reading_time.isNull().cast("int").alias("unreadable"),
            (F.year(reading_time) != year).cast("int").alias("other_year"),
        ),
        select_readings_for_year(readings, year).select(
            "source_file", F.lit(1).alias("loaded")
        ),
    )
    return (
        outcomes.groupBy("source_file")
        .agg(
            F.max("http_status").alias("http_status"),
            *totals("lines", "loaded", "unreadable", "other_year"),
        )
        .withColumn(
            "repeated",
            F.col("lines")
            - F.col("loaded")
            - F.col("unreadable")
            - F.col("other_year"),
        )
    )


def station_feed_health(fetches: DataFrame) -> DataFrame:
    """Count fetch outcomes per district and flag districts whose station data is stale."""
    status = F.col("status")
    by_district = parse_documents(fetches).groupBy("district_id")
    health = by_district.agg(
        F.count("*").alias("fetches"),
        *[
            F.count_if(status == outcome).alias(outcome)
            for outcome in (USABLE, FAILED, MALFORMED)
        ],
        F.max("fetched_at").alias("last_fetch"),
        F.max(F.when(status == USABLE, F.col("fetched_at"))).alias("last_usable_fetch"),
    )
    return health.withColumn(
        "is_stale", ~F.col("last_fetch").eqNullSafe(F.col("last_usable_fetch"))
    )


def conflicting_trip_ids(staged_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Find staged trip ids with conflicting versions, where a first-write-wins load would discard corrections."""
    value_cols = [name for name in schemas.TRIPS.names if name != "trip_id"]
    # Most ids are unique, so filter them out using only the id column before shuffling wide rows.
    staged_id_counts = materialize(
        staged_trips.where(F.col("trip_id").isNotNull()).groupBy("trip_id").count()
    )
    existing_trips = materialize(restrict(trips, staged_id_counts.select("trip_id")))
    duplicate_ids = union_by_name(
        staged_id_counts.where(F.col("count") > 1), existing_trips
    ).select("trip_id")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        union_by_name(restrict(staged_trips, duplicate_ids), existing_trips)
        .groupBy("trip_id")
        .agg(
            F.count_distinct(F.struct(*value_cols)).alias("versions"),
            F.count("source_file").alias("staged_rows"),
            F.count_distinct("source_file").alias("source_files"),
            F.bool_or(F.col("source_file").isNull()).alias("is_stored"),
            F.concat_ws(
                ",", *[F.when(has_conflict(name), name) for name in value_cols]
            ).alias("differing_columns"),
        )
        .where(F.col("versions") > 1)
    )


def trip_time_consistency(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Find trips with missing or reversed times, a duration mismatch, or an overlap with the bike's earlier trips."""
    start = F.col("start_time")
    end = F.col("end_time")
    histories = (
        bike_histories(trips, "end_time", DURATION)
        .look_back(busy_until=max_before(end))
        .rows()
    )
    flags = {
        "missing_time": start.isNull() | end.isNull(),
        "ends_before_start": end < start,
        "duration_mismatch": F.abs(seconds_between(start, end) - F.col(DURATION))
        > tolerance_seconds,
        "overlaps_earlier": start < F.col("busy_until"),
    }
    flagged_trips = union_by_name(
        histories, trips.where(~has_bike_history_keys())
    ).select(
        "trip_id",
        "bike_id",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
    )
    return flagged_trips.where(F.greatest(*flags))


def faulty_docks(
    staged_trips: DataFrame,
    stations: DataFrame,
    min_duration_seconds: int = MIN_DURATION_SECONDS,
) -> DataFrame:
    """Summarize false starts (trips below the minimum duration) by start station and overlong trips by end station."""
    endpoints = F.posexplode(F.array("start_station_id", "end_station_id")).alias(
        "end_no", "station_id"
    )
    duration = F.col(DURATION)
    is_departure = F.col("end_no") == 0
    is_arrival = F.col("end_no") == 1
    overlong_count = F.count_if(is_arrival & (duration > F.col("upper_fence")))
    fault_stats = (
        apply_quality_gate(staged_trips, min_duration_seconds)
        .select(endpoints, duration, "upper_fence")
        .groupBy("station_id")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(is_departure & (duration < min_duration_seconds)).alias(
                "false_starts"
            ),
            F.count_if(is_arrival).alias("arrivals"),
            overlong_count.alias("overlong"),
            F.count_if(is_arrival & (duration_hours(duration) > HOURS_PER_DAY)).alias(
                "over_one_day"
            ),
            F.try_divide(overlong_count, F.count_if(is_arrival)).alias(
                "overlong_share"
            ),
            duration_hours(F.max(F.when(is_arrival, duration))).alias("longest_hours"),
        )
    )
    return stations.select("station_id", F.col("name").alias("station_name")).join(
        fault_stats, "station_id", "right"
    )


def false_truck_moves(staged_trips: DataFrame) -> DataFrame:
    """Infer truck moves from clean trips only, and flag those explained by a quarantined trip."""
    columns = ["start_station_id", "end_station_id", "is_clean"]
    deduped_trips = deduplicate_by_key(
        apply_quality_gate(staged_trips),
        ["trip_id"],
        [F.desc("is_clean"), *schemas.DELIVERY_ORDER],
    )
    is_clean = F.col("is_clean")
    start_station = F.col("start_station_id")
    histories = (
        bike_histories(
            materialize(
                deduped_trips.select("trip_id", "bike_id", "start_time", *columns)
            ),
            *columns,
        )
        .look_back(
            rejected=sum_before((~is_clean).cast("int")),
            previous=previous_row("end_station_id"),
        )
        .look_back(
            last_clean=last_before(
                F.when(is_clean, F.struct("end_station_id", "rejected"))
            )
        )
        .rows()
    )
    return histories.where(
        is_clean & (start_station != F.col("last_clean.end_station_id"))
    ).select(
        "trip_id",
        "bike_id",
        F.col("last_clean.end_station_id").alias("from_station_id"),
        start_station.alias("to_station_id"),
        (F.col("rejected") - F.col("last_clean.rejected")).alias("rejected_between"),
        (F.col("previous.end_station_id") == start_station).alias("explained"),
    )
