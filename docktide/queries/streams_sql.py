"""DuckDB reference SQL for the output of the :mod:`docktide.queries.streams` jobs after all input is processed."""

from docktide.queries.common_sql import (
    HOURLY_DELTA_CTES,
    LINKED_TRIPS_CTE,
    TRIP_COLUMNS,
    WEATHER_CONDITION_EXPR,
)
from docktide.queries.loading_sql import FEED_ENTRIES_CTES, LEDGER_TRIPS_CTES

STREAM_TRIP_LOAD = f"""
WITH {LEDGER_TRIPS_CTES} SELECT {TRIP_COLUMNS}, source_file FROM ledger_trips ANTI JOIN fact_trips USING (trip_id)"""

STREAM_STATION_STATE = f"""
WITH {FEED_ENTRIES_CTES}
SELECT station_id, name, lat, lon, capacity, min(fetched_at) OVER (PARTITION BY station_id) AS first_seen,
    fetched_at AS last_seen
FROM entries WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, feed_id DESC, entry_no) = 1"""

STREAM_QUALITY_MONITOR = """
SELECT source_file, count(*) AS received, count(*) - count(trip_id) AS missing_trip_ids,
    count(*) - count(start_station_id & end_station_id) AS missing_station_ids,
    count(*) FILTER (trip_duration_seconds < 60) AS short_durations,
    count(*) FILTER (start_station_id IS DISTINCT FROM a.station_id OR end_station_id IS DISTINCT FROM b.station_id)
        AS unknown_stations,
    missing_trip_ids + missing_station_ids + short_durations + unknown_stations = 0 AS passed
FROM staged_trips
LEFT JOIN dim_stations a ON a.station_id = start_station_id LEFT JOIN dim_stations b ON b.station_id = end_station_id
GROUP BY source_file"""

STREAM_HOURLY_INVENTORY_DELTA = f"""
WITH {HOURLY_DELTA_CTES}
SELECT station_id, demand_hour, inbound_volume, outbound_volume, net AS net_inventory_change FROM station_hours"""

STREAM_CRITICAL_ALERTS = f"""
WITH {HOURLY_DELTA_CTES}
SELECT station_id, demand_hour, name AS station_name, capacity, net AS net_inventory_change,
    if(net < 0, 'Critical Drain', 'Critical Overflow') AS risk_category
FROM station_hours LEFT JOIN dim_stations USING (station_id) WHERE abs(net) >= 10"""

STREAM_DAILY_RIDERSHIP = """
SELECT start_station_id AS station_id, start_time::DATE AS ride_date, count(DISTINCT trip_id) AS rides
FROM staged_trips
WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_time IS NOT NULL
    AND trip_duration_seconds >= 60
GROUP BY ALL"""

STREAM_OUTBOUND_MOMENTUM = """
SELECT start_station_id AS station_id, date_trunc('hour', start_time) + to_hours(later) AS as_of_hour,
    count(*) AS departures, count(*) / 2 AS mean_hourly_outbound
FROM (SELECT *, unnest([1, 2]) AS later FROM fact_trips)
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL"""

STREAM_TRUCK_MOVES = f"""
WITH {LINKED_TRIPS_CTE}
SELECT trip_id, bike_id, previous_trip_id, previous_end_station_id AS from_station_id,
    previous_end_time AS last_docked_time, start_station_id AS to_station_id, start_time AS reappeared_time
FROM traceable WHERE moved = 1"""

STREAM_TRIP_WEATHER = f"""
SELECT trip_id, start_station_id, datetime_local AS start_hour, temperature_celsius, precipitation_mm,
    {WEATHER_CONDITION_EXPR} AS weather_condition
FROM fact_trips JOIN dim_weather ON datetime_local = date_trunc('hour', start_time)"""
