"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`docktide.queries.data_quality`."""

from docktide.queries.common_sql import (
    HOURLY_DELTA_CTES,
    REVENUE_LOSS_EXPR,
    TRIP_COLUMNS,
    gated,
)
from docktide.queries.loading_sql import DOWNLOADED_WEATHER_CTES, FEED_ENTRIES_CTES

CHECK_DATA_CONTRACTS = """
WITH checks (contract, invalid_count) AS (
    SELECT 'missing_station_ids', count(*) - count(start_station_id & end_station_id) FROM fact_trips
    UNION ALL SELECT 'short_durations', count(*) FILTER (trip_duration_seconds < 60) FROM fact_trips
    UNION ALL SELECT 'negative_capacity', count(*) FILTER (capacity < 0) FROM dim_stations)
SELECT *, invalid_count = 0 AS passed FROM checks"""

CHECK_PRIMARY_KEYS = """
WITH checks (contract, checked_rows, distinct_keys) AS (
    SELECT 'fact_trips', count(*), count(DISTINCT trip_id) FROM fact_trips
    UNION ALL SELECT 'staged_trips', count(*), count(DISTINCT trip_id) FROM staged_trips
    UNION ALL SELECT 'dim_stations', count(*), count(DISTINCT station_id) FROM dim_stations
    UNION ALL SELECT 'dim_weather', count(*), count(DISTINCT datetime_local) FROM dim_weather
    UNION ALL SELECT 'fact_forecasts', count(*), count(DISTINCT forecast_datetime || ' ' || station_id)
    FROM fact_forecasts)
SELECT contract, checked_rows, checked_rows - distinct_keys AS invalid_count, invalid_count = 0 AS passed FROM checks"""

CHECK_FOREIGN_KEYS = "\nUNION ALL".join(
    f"""
SELECT '{table}.{column}' AS contract, count({column}) AS invalid_count, count(DISTINCT {column}) AS missing_stations,
    invalid_count = 0 AS passed
FROM {table} WHERE {column} NOT IN (SELECT station_id FROM dim_stations)"""
    for table, column in [
        ("fact_trips", "start_station_id"),
        ("fact_trips", "end_station_id"),
        ("fact_forecasts", "station_id"),
    ]
)

DURATION_BOX_STATS = """
WITH boxed AS (
    SELECT trip_duration_seconds::DOUBLE AS seconds, quantile_cont(seconds, [0.25, 0.5, 0.75]) OVER () AS q,
        seconds BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM staged_trips WHERE trip_duration_seconds IS NOT NULL)
SELECT count(*) AS durations, max(q[1]) / 3600 AS q1_hours, max(q[2]) / 3600 AS median_hours,
    max(q[3]) / 3600 AS q3_hours, min(seconds) FILTER (inside) / 3600 AS lower_whisker_hours,
    max(seconds) FILTER (inside) / 3600 AS upper_whisker_hours, count(*) FILTER (NOT inside) AS outliers,
    max(seconds) / 3600 AS max_hours
FROM boxed"""

DURATION_FENCES = f"""
WITH {gated("staged_trips")}
SELECT source_file, q1, q3, upper_fence, count(*) - count(trip_duration_seconds) AS no_duration,
    count(*) FILTER (trip_duration_seconds < 60) AS too_short,
    count(*) FILTER (trip_duration_seconds >= 60 AND NOT is_clean) AS too_long, count(*) FILTER (is_clean) AS clean
FROM gated GROUP BY ALL"""

_VALUE_COLUMNS = TRIP_COLUMNS.split(", ")[1:]
_DIFFERING_COLUMNS_EXPR = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _VALUE_COLUMNS
)

CONFLICTING_TRIP_IDS = f"""
SELECT trip_id, count(DISTINCT ({", ".join(_VALUE_COLUMNS)})) AS versions, count(line_no) AS staged_rows,
    count(DISTINCT source_file) AS source_files, count(*) > staged_rows AS is_stored,
    concat_ws(',', {_DIFFERING_COLUMNS_EXPR}) AS differing_columns
FROM (FROM staged_trips UNION ALL BY NAME FROM fact_trips)
WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING versions > 1"""

TRIP_TIME_CONSISTENCY = """
SELECT trip_id, bike_id, start_time IS NULL OR end_time IS NULL AS missing_time,
    ifnull(end_time < start_time, false) AS ends_before_start,
    ifnull(abs(epoch(end_time - start_time) - trip_duration_seconds) > 60, false) AS duration_mismatch,
    ifnull(bike_id IS NOT NULL AND start_time < max(end_time) OVER earlier, false) AS overlaps_earlier
FROM fact_trips
WINDOW earlier AS (PARTITION BY bike_id ORDER BY start_time, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY missing_time OR ends_before_start OR duration_mismatch OR overlaps_earlier"""

FAULTY_DOCKS = f"""
WITH {gated("staged_trips")},
ends AS (
    SELECT start_station_id AS station_id, false AS arrives, trip_duration_seconds AS seconds, upper_fence FROM gated
    UNION ALL SELECT end_station_id, true, trip_duration_seconds, upper_fence FROM gated)
SELECT station_id, name AS station_name, count(*) FILTER (NOT arrives) AS departures,
    count(*) FILTER (NOT arrives AND seconds < 60) AS false_starts, count(*) FILTER (arrives) AS arrivals,
    count(*) FILTER (arrives AND seconds > upper_fence) AS overlong,
    count(*) FILTER (arrives AND seconds > 86400) AS over_one_day, overlong / nullif(arrivals, 0) AS overlong_share,
    max(seconds) FILTER (arrives) / 3600 AS longest_hours
FROM ends LEFT JOIN dim_stations USING (station_id) GROUP BY 1, 2"""

FALSE_TRUCK_MOVES = f"""
WITH {gated("staged_trips")},
rides AS (
    FROM gated QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY is_clean DESC, source_file, line_no) = 1),
numbered AS (
    SELECT *, row_number() OVER bike AS ride_no, lag(end_station_id) OVER bike AS last_docked
    FROM rides WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
    WINDOW bike AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT trip_id, bike_id, lag(end_station_id) OVER bike AS from_station_id, start_station_id AS to_station_id,
    ride_no - lag(ride_no) OVER bike - 1 AS rejected_between,
    rejected_between > 0 AND last_docked = start_station_id AS explained
FROM numbered WHERE is_clean WINDOW bike AS (PARTITION BY bike_id ORDER BY ride_no)
QUALIFY from_station_id <> to_station_id"""

STATION_FEED_HEALTH = f"""
WITH {FEED_ENTRIES_CTES}
SELECT f.district_id, count(*) AS fetches, count(d.feed_id) AS usable, count(*) FILTER (http_status <> 200) AS failed,
    fetches - usable - failed AS malformed, max(f.fetched_at) AS last_fetch, max(d.fetched_at) AS last_usable_fetch,
    last_fetch IS DISTINCT FROM last_usable_fetch AS is_stale
FROM station_feed f LEFT JOIN documents d ON d.feed_id = f.feed_id GROUP BY 1"""

WEATHER_LOAD_AUDIT = f"""
WITH {DOWNLOADED_WEATHER_CTES}
SELECT source_file, http_status, count(line_no) AS lines,
    count(*) FILTER (year(datetime_local) = 2025 AND is_first) AS loaded,
    count(line_no) - count(datetime_local) AS unreadable, count(*) FILTER (year(datetime_local) <> 2025) AS other_year,
    count(*) FILTER (year(datetime_local) = 2025 AND NOT is_first) AS repeated
FROM weather_files LEFT JOIN timed_lines USING (source_file) GROUP BY 1, 2"""

WEATHER_GAPS = f"""
WITH {HOURLY_DELTA_CTES},
gaps AS (
    SELECT datetime_local + INTERVAL 1 HOUR AS gap_start,
        lead(datetime_local) OVER (ORDER BY datetime_local) - INTERVAL 1 HOUR AS gap_end
    FROM dim_weather WHERE datetime_local = date_trunc('hour', datetime_local) QUALIFY gap_start <= gap_end)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
    ifnull(sum(outbound_volume), 0)::BIGINT AS departures, ifnull({REVENUE_LOSS_EXPR}, 0) AS revenue_loss
FROM gaps LEFT JOIN delta ON demand_hour BETWEEN gap_start AND gap_end GROUP BY gap_start, gap_end"""
