"""DuckDB reference SQL for :mod:`docktide.queries.publishing`."""

from docktide.queries import reports_sql
from docktide.queries.common_sql import (
    HOURLY_DELTA_CTES,
    LINKED_TRIPS_CTE,
    REVENUE_LOSS_EXPR,
)
from docktide.queries.loading_sql import (
    DOWNLOADED_WEATHER_CTES,
    FEED_ENTRIES_CTES,
    INSERT_NEW_TRIPS,
    LEDGER_TRIPS_CTES,
)
from docktide.queries.operations_sql import FORECAST_RISK_MAP

BUILD_WAREHOUSE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for name, kind, query in [
        ("fact_trips", "table", "FROM fact_trips"),
        ("dim_stations", "table", "FROM dim_stations"),
        ("dim_weather", "table", "FROM dim_weather"),
        ("fact_forecasts", "table", "FROM fact_forecasts"),
        ("hourly_inventory_delta", "view", reports_sql.HOURLY_INVENTORY_DELTA),
        ("asset_trajectories", "view", reports_sql.ASSET_TRAJECTORIES),
        ("network_scorecard", "view", reports_sql.NETWORK_SCORECARD),
        ("loss_by_hour", "view", reports_sql.LOSS_BY_HOUR),
        ("station_archetypes", "view", reports_sql.STATION_ARCHETYPES),
        ("loss_by_weather", "view", reports_sql.LOSS_BY_WEATHER),
    ]
)

EXPORT_DASHBOARD_FEEDS = "\nUNION ALL".join(
    f"""
SELECT '{feed}' AS feed, 'exported' AS status, count(*) AS row_count, sum({column})::DECIMAL(24, 2) AS control_total
FROM ({query})"""
    for feed, column, query in [
        ("scorecard", "total_gross_revenue_loss", reports_sql.NETWORK_SCORECARD),
        ("temporal", "total_hourly_revenue_loss", reports_sql.LOSS_BY_HOUR),
        ("archetypes", "total_bikes_lost", reports_sql.STATION_ARCHETYPES),
        ("weather", "total_weather_revenue_loss", reports_sql.LOSS_BY_WEATHER),
        ("forecast_map", "net_inventory_change", FORECAST_RISK_MAP),
    ]
)

SYNC_RELATIONAL_WAREHOUSE = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, sum({column})::DECIMAL(24, 2) AS control_total FROM {table}"""
    for table, column in [
        ("fact_trips", "trip_duration_seconds"),
        ("dim_stations", "capacity"),
        ("dim_weather", "precipitation_mm"),
        ("fact_forecasts", "predicted_net_inventory_change"),
    ]
)

# The refresh starts from an empty warehouse, so the fact_trips CTE shadows the table with only the ledger trips.
REFRESH_END_TO_END = f"""
WITH {FEED_ENTRIES_CTES}, {DOWNLOADED_WEATHER_CTES}, {LEDGER_TRIPS_CTES},
fact_trips AS MATERIALIZED (FROM ledger_trips), {HOURLY_DELTA_CTES}, {LINKED_TRIPS_CTE},
stations AS (
    SELECT station_id FROM entries WHERE is_latest UNION SELECT unnest([start_station_id, end_station_id]) FROM gated)
SELECT (SELECT count(station_id) FROM stations) AS total_network_stations,
    (SELECT count(*) FROM linked) AS total_monthly_ridership,
    (SELECT sum(moved)::BIGINT FROM linked) AS manual_truck_moves_detected, {REVENUE_LOSS_EXPR} AS total_gross_revenue_loss,
    (SELECT {REVENUE_LOSS_EXPR} FROM delta JOIN downloaded_weather ON datetime_local = demand_hour) AS weather_revenue_loss,
    count(DISTINCT station_id) AS archetype_rows, 72 * archetype_rows AS forecast_rows
FROM delta"""

_FILE_LINES_SQL = f"""
SELECT 'scorecard.csv' AS file_name, 'network' AS label, total_gross_revenue_loss AS revenue_loss,
    total_monthly_ridership AS ridership, manual_truck_moves_detected AS truck_moves
FROM ({reports_sql.NETWORK_SCORECARD})
UNION ALL
SELECT 'temporal.csv', ifnull(hour_of_day::VARCHAR, 'unknown'), total_hourly_revenue_loss, NULL, NULL
FROM ({reports_sql.LOSS_BY_HOUR})
UNION ALL
SELECT 'weather.csv', weather_condition, total_weather_revenue_loss, NULL, NULL FROM ({reports_sql.LOSS_BY_WEATHER})"""

PUBLISH_SQL_BACKFILL = f"""
WITH backfilled AS MATERIALIZED (FROM fact_trips UNION ALL ({INSERT_NEW_TRIPS}))
SELECT 1 AS edition, * FROM ({_FILE_LINES_SQL})
UNION ALL
SELECT 2, * FROM (WITH fact_trips AS (FROM backfilled) {_FILE_LINES_SQL})"""

REPAIR_WAREHOUSE = """
WITH named AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id FROM fact_trips
    UNION SELECT station_id FROM fact_forecasts)
SELECT 'dim_stations' AS table_name, station_id, NULL::BIGINT AS trip_id, 'UNKNOWN_STATION' AS reason,
    NULL::INT AS old_value
FROM named ANTI JOIN dim_stations USING (station_id) WHERE station_id IS NOT NULL
UNION ALL
SELECT 'dim_stations', station_id, NULL, 'NEGATIVE_CAPACITY', capacity FROM dim_stations WHERE capacity < 0
UNION ALL
SELECT 'fact_trips', NULL, trip_id, if(has_stations, 'ERR_DURATION_OUT_OF_BOUNDS', 'ERR_MISSING_STATION'),
    trip_duration_seconds
FROM (SELECT *, start_station_id IS NOT NULL AND end_station_id IS NOT NULL AS has_stations FROM fact_trips)
WHERE NOT has_stations OR trip_duration_seconds < 60"""
