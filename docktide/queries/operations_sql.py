"""DuckDB reference SQL for the exact results of :mod:`docktide.queries.operations`, favouring readability over speed."""

from docktide.queries.common_sql import (
    HOURLY_DELTA_CTES,
    LOCATED_STATIONS_CTE,
    DISTANCE_M_EXPR,
)

_FORECASTS_CTE = """
forecasts AS (
    SELECT forecast_datetime, station_id, predicted_net_inventory_change AS predicted,
        if(abs(predicted) >= 10, if(predicted < 0, 'Critical Drain', 'Critical Overflow'), 'Stable') AS risk_category
    FROM fact_forecasts)"""

FORECAST_RISK_MAP = f"""
WITH {_FORECASTS_CTE}
SELECT forecast_datetime AS demand_hour, station_id, name AS station_name, lat AS latitude, lon AS longitude,
    predicted AS net_inventory_change, risk_category
FROM forecasts JOIN dim_stations USING (station_id)"""

FORECAST_ERROR_BY_STATION = f"""
WITH {HOURLY_DELTA_CTES}, {_FORECASTS_CTE},
compared AS (
    SELECT f.station_id, predicted, ifnull(net, 0) AS actual
    FROM forecasts f
    LEFT JOIN station_hours h ON h.station_id = f.station_id AND demand_hour = date_trunc('hour', forecast_datetime)
    WHERE predicted IS NOT NULL)
SELECT station_id, count(*) AS scored_hours, avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias,
    count(*) FILTER (abs(predicted) >= 10) AS predicted_critical,
    count(*) FILTER (abs(actual) >= 10) AS actual_critical,
    count(*) FILTER (least(predicted, actual) >= 10 OR greatest(predicted, actual) <= -10) AS caught_critical
FROM compared GROUP BY ALL"""

FORECAST_REVENUE_AT_RISK = f"""
WITH {_FORECASTS_CTE},
horizons AS (
    SELECT *, forecast_datetime < (SELECT min(forecast_datetime) FROM forecasts) + to_hours(horizon_hours) AS inside
    FROM (SELECT *, unnest([24, 48, 72]) AS horizon_hours FROM forecasts))
SELECT station_id, horizon_hours, name AS station_name,
    ifnull(sum(-predicted) FILTER (inside AND predicted < 0), 0)::DECIMAL(18, 2) AS deficit_bikes,
    round(4.50 * deficit_bikes, 2)::DECIMAL(24, 2) AS revenue_at_risk,
    min(forecast_datetime) FILTER (inside AND predicted <= -10) AS first_drain_time
FROM horizons JOIN dim_stations USING (station_id) GROUP BY 1, 2, 3"""

FORECAST_DISPATCH_WINDOWS = f"""
WITH {_FORECASTS_CTE},
critical AS (
    SELECT *, (forecast_datetime - INTERVAL 1 HOUR, risk_category) IS DISTINCT FROM
        lag((forecast_datetime, risk_category)) OVER (PARTITION BY station_id ORDER BY forecast_datetime) AS opens
    FROM forecasts SEMI JOIN dim_stations USING (station_id) WHERE risk_category <> 'Stable'),
surges AS (SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY forecast_datetime) AS surge FROM critical)
SELECT station_id, min(forecast_datetime) AS first_hour, max(forecast_datetime) AS last_hour, risk_category,
    abs(sum(predicted))::DECIMAL(18, 2) AS bikes_to_move, first_hour - INTERVAL 90 MINUTE AS arrive_from,
    first_hour - INTERVAL 60 MINUTE AS arrive_by
FROM surges GROUP BY station_id, surge, risk_category"""

PAIR_DRAINS_WITH_OVERFLOWS = f"""
WITH RECURSIVE {_FORECASTS_CTE}, {LOCATED_STATIONS_CTE},
critical AS (FROM forecasts JOIN located USING (station_id) WHERE risk_category <> 'Stable'),
candidates AS MATERIALIZED (
    SELECT forecast_datetime, a.station_id AS drain, b.station_id AS overflow, {DISTANCE_M_EXPR} AS distance_m,
        least(-a.predicted, b.predicted) AS bikes_to_move,
        row_number() OVER (PARTITION BY forecast_datetime ORDER BY distance_m, drain, overflow) AS turn
    FROM critical a JOIN critical b USING (forecast_datetime)
    WHERE a.predicted < 0 AND b.predicted > 0 AND distance_m <= 2000),
accepted (forecast_datetime, turn, taken) AS (
    SELECT forecast_datetime, turn, [drain, overflow] FROM candidates WHERE turn = 1
    UNION ALL
    SELECT forecast_datetime, min(c.turn), taken || arg_min([drain, overflow], c.turn)
    FROM accepted JOIN candidates c USING (forecast_datetime)
    WHERE NOT list_has_any(taken, [drain, overflow]) GROUP BY forecast_datetime, taken),
pairs AS (FROM candidates SEMI JOIN accepted USING (forecast_datetime, turn))
SELECT d.forecast_datetime, station_id AS drain_station_id, overflow AS overflow_station_id, distance_m, bikes_to_move
FROM critical d LEFT JOIN pairs p ON p.forecast_datetime = d.forecast_datetime AND drain = station_id
WHERE predicted < 0"""

REBALANCING_ZONES = f"""
WITH RECURSIVE {LOCATED_STATIONS_CTE},
walks AS MATERIALIZED (
    SELECT a.station_id AS here, b.station_id AS there FROM located a JOIN located b ON {DISTANCE_M_EXPR} <= 300),
reached (station_id, origin) AS (
    SELECT station_id, station_id FROM located
    UNION SELECT there, origin FROM reached JOIN walks ON here = station_id WHERE origin < there),
members AS (
    SELECT station_id, min(origin) AS zone_id,
        (SELECT count(*) FROM fact_trips WHERE end_station_id = station_id)
            - (SELECT count(*) FROM fact_trips WHERE start_station_id = station_id) AS station_net
    FROM reached GROUP BY station_id)
SELECT station_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_stations, station_net,
    (sum(station_net) OVER (PARTITION BY zone_id))::BIGINT AS zone_net
FROM members"""

DEPOT_WORKLOAD = f"""
WITH {_FORECASTS_CTE}, {LOCATED_STATIONS_CTE},
shifts AS (
    SELECT time_bucket(INTERVAL 8 HOUR, forecast_datetime, INTERVAL 6 HOUR) AS shift_start, station_id,
        sum(predicted) AS net
    FROM forecasts WHERE risk_category <> 'Stable' GROUP BY ALL),
needs AS (
    SELECT shift_start, station_id, sign(net) * least(floor(abs(net)), if(capacity > 0, capacity, NULL)) AS surplus
    FROM shifts JOIN located USING (station_id) JOIN dim_stations USING (station_id)),
nearest AS (
    SELECT station_id, depot_id, trucks::BIGINT * truck_capacity AS fleet_bikes, {DISTANCE_M_EXPR} AS distance_m
    FROM located a, (SELECT *, radians(lat::DOUBLE) AS north, radians(lon::DOUBLE) AS east FROM truck_depots) b
    WHERE trucks > 0 AND truck_capacity > 0 AND 2 * distance_m <= range_m
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, depot_id) = 1)
SELECT shift_start, depot_id, fleet_bikes, count(*) AS stations, sum(greatest(surplus, 0))::BIGINT AS bikes_to_collect,
    sum(greatest(-surplus, 0))::BIGINT AS bikes_to_bring, max(distance_m) AS farthest_m,
    greatest(bikes_to_collect, bikes_to_bring) / fleet_bikes AS loads_per_truck
FROM needs LEFT JOIN nearest USING (station_id) WHERE surplus <> 0 GROUP BY shift_start, depot_id, fleet_bikes"""
