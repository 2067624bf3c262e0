"""Trip enrichment and ridership metrics by route, user type and bike model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import geo
from docktide.functions.clock import hour_bucket, month_start
from docktide.operators.joins import fits_broadcast, skew_aware_join
from docktide.operators.quantiles import exact_quantiles, value_counts
from docktide.plans.flows import filter_trips_with_stations
from docktide.storage.scratch import materialize


def enrich_trips(
    trips: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Enrich each trip with start and end station attributes, straight-line distance and weather at departure."""
    point = F.when(geo.has_valid_location(), geo.point(F.col("lat"), F.col("lon")))
    can_broadcast = fits_broadcast(stations)
    enriched = trips.withColumn("start_hour", hour_bucket(F.col("start_time")))
    for prefix in ("start", "end"):
        station_lookup = stations.select(
            "station_id", "name", "capacity", point.alias("point")
        )
        station_lookup = station_lookup.toDF(
            *[f"{prefix}_{name}" for name in station_lookup.columns]
        )
        enriched = skew_aware_join(
            enriched, station_lookup, f"{prefix}_station_id", small=can_broadcast
        )
    return skew_aware_join(
        enriched,
        weather.withColumnRenamed("datetime_local", "start_hour"),
        "start_hour",
    ).select(
        "trip_id",
        "start_name",
        "start_capacity",
        "end_name",
        "end_capacity",
        geo.distance_m(F.col("start_point"), F.col("end_point")).alias("distance_m"),
        "start_hour",
        "temperature_celsius",
        "precipitation_mm",
    )


def route_flows(trips: DataFrame) -> DataFrame:
    """Return trips, reverse trips, net flow, share of origin departures and median duration per directed route."""
    start = F.col("start_station_id")
    end = F.col("end_station_id")
    valid_trips = filter_trips_with_stations(trips)
    # Partition by the unordered station pair so the median and the reverse-route window share one shuffle.
    duration_counts = (
        value_counts(
            valid_trips, "trip_duration_seconds", ["start_station_id", "end_station_id"]
        )
        .withColumns({"low": F.least(start, end), "high": F.greatest(start, end)})
        .repartition("low", "high")
    )
    routes = exact_quantiles(
        duration_counts,
        ["low", "high", "start_station_id", "end_station_id"],
        median=0.5,
    )
    bidirectional_trips = F.sum("rows").over(Window.partitionBy("low", "high"))
    routes = routes.withColumn(
        "reverse_trips",
        bidirectional_trips - F.when(start == end, 0).otherwise(F.col("rows")),
    )
    origin_totals = materialize(
        valid_trips.groupBy(start).agg(F.count("*").alias("departures"))
    )
    return skew_aware_join(routes, origin_totals, "start_station_id").select(
        start,
        end,
        F.col("rows").alias("trips"),
        "reverse_trips",
        (F.col("rows") - F.col("reverse_trips")).alias("net_flow"),
        (F.col("rows") / F.col("departures")).alias("origin_share"),
        F.col("median").alias("median_duration_seconds"),
    )


def _normalize_category(col_name: str) -> Column:
    label = F.lower(F.trim(col_name))
    return F.when(label != "", label).otherwise("unknown").alias(col_name)


def rider_mix(trips: DataFrame) -> DataFrame:
    """Roll up trips, distinct bikes and mean duration by month, user type and bike model. Null keys mark subtotals."""
    # Pre-aggregate by bike so that far fewer rows are normalized and then expanded by the rollup.
    per_bike = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(
            month_start(F.col("start_time")).alias("month_start"),
            "user_type",
            "bike_model",
            "bike_id",
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_duration_seconds").alias("seconds"),
            F.count("trip_duration_seconds").alias("timed_trips"),
        )
        .withColumns(
            {name: _normalize_category(name) for name in ("user_type", "bike_model")}
        )
    )
    return per_bike.rollup("month_start", "user_type", "bike_model").agg(
        F.sum("trips").alias("trips"),
        F.count_distinct("bike_id").alias("bikes"),
        F.try_divide(F.sum("seconds"), F.sum("timed_trips")).alias(
            "mean_duration_seconds"
        ),
    )
