"""DuckDB SQL equivalents of the queries in :mod:`docktide.queries.forecasting` that do not need a fitted model."""

from docktide.queries.common_sql import HOURLY_DELTA_CTES

FLOW_FEATURE_MATRIX = f"""
WITH {HOURLY_DELTA_CTES}
SELECT station_id, demand_hour, hour(demand_hour)::INT AS hour_of_day, (isodow(demand_hour) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::INT AS is_weekend,
    (demand_hour::DATE IN (SELECT holiday_date FROM holiday_calendar))::INT AS is_holiday,
    ifnull(avg(outbound_volume) OVER previous_two, 0) AS rolling_2hr_outbound,
    coalesce(temperature_celsius::DOUBLE, median(temperature_celsius::DOUBLE) OVER (), 0) AS temperature_celsius,
    ifnull(precipitation_mm::DOUBLE, 0) AS precipitation_mm,
    coalesce(wind_speed_kmh::DOUBLE, median(wind_speed_kmh::DOUBLE) OVER (), 0) AS wind_speed_kmh,
    net AS net_inventory_change
FROM station_hours LEFT JOIN dim_weather ON datetime_local = demand_hour
WINDOW previous_two AS (PARTITION BY station_id ORDER BY demand_hour ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)"""

EXPANDING_FOLDS = f"""
WITH {HOURLY_DELTA_CTES},
placed AS (
    SELECT station_id, demand_hour, count(*) OVER () AS n, n // 4 AS t,
        row_number() OVER (ORDER BY station_id, demand_hour) - 1 AS station_position,
        row_number() OVER (ORDER BY demand_hour, station_id) - 1 AS time_position
    FROM station_hours)
SELECT station_id, demand_hour,
    station_position, if(station_position < n - 3 * t, 0, 3 - (n - 1 - station_position) // t)::INT AS station_fold,
    time_position, if(time_position < n - 3 * t, 0, 3 - (n - 1 - time_position) // t)::INT AS time_fold
FROM placed"""

SCENARIO_GRID = f"""
WITH {HOURLY_DELTA_CTES},
grid AS (
    SELECT *, unnest(range(TIMESTAMP '2026-08-07', TIMESTAMP '2026-08-10', INTERVAL 1 HOUR)) AS forecast_datetime
    FROM (SELECT station_id, avg(outbound_volume) AS usual FROM delta WHERE station_id IS NOT NULL GROUP BY ALL))
SELECT forecast_datetime, station_id, hour(forecast_datetime)::INT AS hour_of_day,
    (isodow(forecast_datetime) - 1)::INT AS day_of_week, (day_of_week >= 5)::INT AS is_weekend, 0 AS is_holiday,
    usual AS rolling_2hr_outbound, 32::DOUBLE AS temperature_celsius, 0::DOUBLE AS precipitation_mm,
    5::DOUBLE AS wind_speed_kmh
FROM grid"""
