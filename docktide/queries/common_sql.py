"""DuckDB CTEs and expressions shared by the SQL statements in this package."""

TRIP_COLUMNS = (
    "trip_id, trip_duration_seconds, start_station_id, start_time, end_station_id, end_time, bike_id, user_type, "
    "bike_model"
)

HOURLY_DELTA_CTES = """
departed AS (
    SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS demand_hour, count(*) AS departures
    FROM fact_trips GROUP BY ALL),
arrived AS (
    SELECT end_station_id AS station_id, date_trunc('hour', end_time) AS demand_hour, count(*) AS arrivals
    FROM fact_trips GROUP BY ALL),
delta AS (
    SELECT station_id, demand_hour, ifnull(arrivals, 0) AS inbound_volume, ifnull(departures, 0) AS outbound_volume,
        inbound_volume - outbound_volume AS net, greatest(-net, 0) AS deficit
    FROM departed FULL JOIN arrived USING (station_id, demand_hour)),
station_hours AS (FROM delta WHERE station_id IS NOT NULL AND demand_hour IS NOT NULL)"""

REVENUE_LOSS_EXPR = "(4.50 * sum(deficit))::DECIMAL(24, 2)"

LINKED_TRIPS_CTE = """
linked AS (
    SELECT *, lag(trip_id) OVER bike AS previous_trip_id, lag(end_station_id) OVER bike AS previous_end_station_id,
        lag(end_time) OVER bike AS previous_end_time,
        ifnull(start_station_id <> previous_end_station_id, false)::INT AS moved
    FROM fact_trips WINDOW bike AS (PARTITION BY bike_id ORDER BY start_time NULLS LAST, trip_id)),
traceable AS (FROM linked WHERE bike_id IS NOT NULL AND start_time IS NOT NULL)"""

WEATHER_CONDITION_EXPR = """
CASE WHEN precipitation_mm = 0 THEN 'Clear / Dry' WHEN precipitation_mm BETWEEN 0 AND 2.5 THEN 'Light Rain'
    ELSE 'Heavy Rain' END"""

LOCATED_STATIONS_CTE = """
located AS (
    SELECT station_id, radians(lat::DOUBLE) AS north, radians(lon::DOUBLE) AS east FROM dim_stations
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND name IS DISTINCT FROM 'Archived Historical Station')"""

# Haversine distance in metres between two rows of the `located` CTE, aliased a and b.
DISTANCE_M_EXPR = """
round(2 * 6371000 * asin(sqrt(
    sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2)))::BIGINT"""


def gated(source_table: str) -> str:
    """Return the CTEs that validate and deduplicate the trips in ``source_table``.

    ``gated`` holds the rows with non-null keys, plus their file's upper IQR fence and an ``is_clean`` flag.
    ``first_clean`` keeps the first valid row for each trip ID.
    """
    return f"""
gated AS (
    SELECT *, quantile_cont(trip_duration_seconds::DOUBLE, 0.25) OVER ledger AS q1,
        quantile_cont(trip_duration_seconds::DOUBLE, 0.75) OVER ledger AS q3, q3 + 1.5 * (q3 - q1) AS upper_fence,
        ifnull(trip_duration_seconds BETWEEN 60 AND upper_fence, false) AS is_clean
    FROM {source_table}
    WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    WINDOW ledger AS (PARTITION BY source_file)),
first_clean AS (
    FROM gated WHERE is_clean QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file, line_no) = 1)"""
