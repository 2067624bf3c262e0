"""DuckDB reference SQL for :mod:`docktide.queries.reports`."""

from docktide.queries.common_sql import (
    HOURLY_DELTA_CTES,
    LINKED_TRIPS_CTE,
    LOCATED_STATIONS_CTE,
    REVENUE_LOSS_EXPR,
    DISTANCE_M_EXPR,
    WEATHER_CONDITION_EXPR,
)

HOURLY_INVENTORY_DELTA = f"""
WITH {HOURLY_DELTA_CTES} SELECT station_id, demand_hour, inbound_volume, outbound_volume, net AS net_inventory_change FROM delta"""

STATION_BASELINE = f"""
WITH {HOURLY_DELTA_CTES}
SELECT station_id, avg(outbound_volume) AS historical_avg FROM delta WHERE station_id IS NOT NULL GROUP BY ALL"""

NETWORK_SCORECARD = f"""
WITH {HOURLY_DELTA_CTES}, {LINKED_TRIPS_CTE}
SELECT (SELECT count(*) FROM dim_stations) AS total_network_stations, count(*) AS total_monthly_ridership,
    sum(moved)::BIGINT AS manual_truck_moves_detected, (SELECT {REVENUE_LOSS_EXPR} FROM delta) AS total_gross_revenue_loss
FROM linked"""

MONTHLY_SCORECARD = f"""
WITH {HOURLY_DELTA_CTES}, {LINKED_TRIPS_CTE},
flows AS (
    SELECT date_trunc('month', demand_hour)::DATE AS month_start, count(DISTINCT station_id) AS active_stations,
        {REVENUE_LOSS_EXPR} AS revenue_loss
    FROM delta WHERE demand_hour IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, count(*) AS rides, sum(moved)::BIGINT AS moves
    FROM linked GROUP BY ALL)
SELECT month_start, ifnull(rides, 0) AS ridership, active_stations, ifnull(moves, 0) AS truck_moves, revenue_loss
FROM flows LEFT JOIN starts USING (month_start)"""

LOSS_BY_HOUR = f"""
WITH {HOURLY_DELTA_CTES}
SELECT hour(demand_hour)::INT AS hour_of_day, {REVENUE_LOSS_EXPR} AS total_hourly_revenue_loss
FROM delta GROUP BY ALL ORDER BY 2 DESC, 1"""

LOSS_BY_WEATHER = f"""
WITH {HOURLY_DELTA_CTES}
SELECT {WEATHER_CONDITION_EXPR} AS weather_condition, {REVENUE_LOSS_EXPR} AS total_weather_revenue_loss
FROM delta JOIN dim_weather ON demand_hour = datetime_local GROUP BY ALL ORDER BY 2 DESC, 1"""

LOSS_BY_DAY_TYPE_HOUR = f"""
WITH {HOURLY_DELTA_CTES},
typed AS (
    SELECT *, CASE WHEN demand_hour::DATE IN (SELECT holiday_date FROM holiday_calendar) THEN 'holiday'
        WHEN isodow(demand_hour) > 5 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM station_hours),
losses AS (SELECT day_type, hour(demand_hour)::INT AS hour_of_day, {REVENUE_LOSS_EXPR} AS revenue_loss FROM typed GROUP BY ALL),
dates AS (SELECT day_type, count(DISTINCT demand_hour::DATE) AS active_days FROM typed GROUP BY ALL)
SELECT *, revenue_loss::DOUBLE / active_days AS loss_per_day,
    (rank() OVER (PARTITION BY day_type ORDER BY revenue_loss DESC))::INT AS loss_rank
FROM losses JOIN dates USING (day_type)"""

TOP_RUSH_HOUR_LOSSES = f"""
WITH {HOURLY_DELTA_CTES},
losses AS (
    SELECT date_trunc('month', demand_hour)::DATE AS month_start, station_id, {REVENUE_LOSS_EXPR} AS revenue_loss
    FROM station_hours WHERE hour(demand_hour) IN (16, 17) AND isodow(demand_hour) <= 5 AND net < 0 GROUP BY ALL)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY revenue_loss DESC, station_id))::INT AS loss_rank,
    station_id, name AS station_name, revenue_loss,
    revenue_loss::DOUBLE / sum(revenue_loss) OVER (PARTITION BY month_start) AS loss_share
FROM losses LEFT JOIN dim_stations USING (station_id) QUALIFY loss_rank <= 10"""

WEATHER_SENSITIVITY = f"""
WITH {HOURLY_DELTA_CTES}
SELECT {WEATHER_CONDITION_EXPR} AS weather_condition, (floor(temperature_celsius / 10) * 10)::INT AS temperature_band,
    count(DISTINCT datetime_local) AS observed_hours, ifnull(sum(outbound_volume), 0)::BIGINT AS departures,
    departures / observed_hours AS departures_per_hour, ifnull(sum(deficit), 0)::BIGINT AS deficit_bikes,
    deficit_bikes / nullif(departures, 0) AS deficit_per_departure
FROM dim_weather LEFT JOIN station_hours ON demand_hour = datetime_local
WHERE datetime_local = date_trunc('hour', datetime_local)
    AND datetime_local BETWEEN (SELECT min(demand_hour) FROM departed) AND (SELECT max(demand_hour) FROM departed)
GROUP BY 1, 2"""

STATION_ARCHETYPES = f"""
WITH {HOURLY_DELTA_CTES}
SELECT station_id, name AS station_name, lat AS latitude, lon AS longitude,
    -sum(deficit)::BIGINT AS total_bikes_lost, sum(net + deficit)::BIGINT AS total_bikes_gained,
    CASE WHEN abs(sum(net)) < 50 THEN 'Self-Balancing (Stable)' WHEN sum(net) < 0 THEN 'High-Risk Source (Drains)'
        ELSE 'High-Risk Sink (Overflows)' END AS operational_archetype
FROM dim_stations JOIN delta USING (station_id) GROUP BY ALL"""

ARCHETYPE_PERSISTENCE = f"""
WITH {HOURLY_DELTA_CTES},
monthly AS (
    SELECT station_id, date_trunc('month', demand_hour) AS month_start, sum(net) AS net
    FROM station_hours GROUP BY ALL),
flips AS (
    FROM monthly WHERE net <> 0 QUALIFY net * lag(net) OVER (PARTITION BY station_id ORDER BY month_start) < 0)
SELECT station_id, count(*) AS active_months, count(*) FILTER (net < 0) AS draining_months,
    count(*) FILTER (net > 0) AS filling_months,
    (SELECT count(*) FROM flips WHERE flips.station_id = monthly.station_id) AS sign_changes,
    sum(net)::BIGINT AS total_net,
    CASE WHEN count(*) > 1 AND max(net) < 0 THEN 'permanent source'
        WHEN count(*) > 1 AND min(net) > 0 THEN 'permanent sink' ELSE 'variable' END AS persistence
FROM monthly GROUP BY station_id"""

CALENDAR_VARIANCE_SHARE = f"""
WITH {HOURLY_DELTA_CTES},
cells AS (
    SELECT station_id, count(*) * var_pop(net) AS squares
    FROM station_hours GROUP BY station_id, isodow(demand_hour), hour(demand_hour)),
overall AS (SELECT station_id, count(*) AS active_hours, var_pop(net) AS net_variance FROM station_hours GROUP BY ALL)
SELECT station_id, active_hours, net_variance, sum(squares) / active_hours AS residual_variance,
    1 - residual_variance / nullif(net_variance, 0) AS explained_share
FROM overall JOIN cells USING (station_id) GROUP BY 1, 2, 3"""

STATION_HOURLY_PROFILE = f"""
WITH {HOURLY_DELTA_CTES},
periods AS (
    SELECT station_id, generate_series(min(demand_hour)::DATE, max(demand_hour)::DATE, INTERVAL 1 DAY) AS dates
    FROM station_hours GROUP BY ALL),
slots AS (
    SELECT station_id, is_weekend, unnest(range(24))::INT AS hour_of_day,
        len([d FOR d IN dates IF (isodow(d) > 5)::INT = is_weekend]) AS service_days
    FROM (SELECT *, unnest([0, 1]) AS is_weekend FROM periods)),
traffic AS (
    SELECT station_id, (isodow(demand_hour) > 5)::INT AS is_weekend, hour(demand_hour) AS hour_of_day,
        sum(outbound_volume)::BIGINT AS leaving, sum(inbound_volume)::BIGINT AS coming
    FROM station_hours GROUP BY ALL)
SELECT slots.*, ifnull(leaving, 0) AS departures, ifnull(coming, 0) AS arrivals,
    (arrivals - departures) / nullif(service_days, 0) AS mean_net
FROM slots LEFT JOIN traffic USING (station_id, is_weekend, hour_of_day)"""

DRAIN_EPISODES = f"""
WITH {HOURLY_DELTA_CTES},
draining AS (
    SELECT *, demand_hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY demand_hour)) AS episode
    FROM station_hours WHERE net < 0)
SELECT station_id, min(demand_hour) AS first_hour, max(demand_hour) AS last_hour, count(*) AS episode_hours,
    sum(deficit)::BIGINT AS bikes_lost, min(net) AS worst_net, {REVENUE_LOSS_EXPR} AS revenue_loss
FROM draining GROUP BY station_id, episode HAVING count(*) > 1"""

_BALANCES = f"""{HOURLY_DELTA_CTES},
balances AS (
    SELECT station_id, demand_hour, demand_hour::DATE AS service_date, net,
        if(capacity > 0, capacity, NULL) AS capacity,
        (sum(net) OVER (PARTITION BY station_id, demand_hour::DATE ORDER BY demand_hour))::BIGINT AS balance
    FROM station_hours LEFT JOIN dim_stations USING (station_id))"""

STATION_CAPACITY_STRESS = f"""
WITH {_BALANCES},
swings AS (
    SELECT *, max(greatest(balance, 0)) OVER so_far - min(least(balance, 0)) OVER so_far AS swing_so_far
    FROM balances WINDOW so_far AS (PARTITION BY station_id, service_date ORDER BY demand_hour))
SELECT station_id, service_date, least(min(balance), 0) AS lowest_balance, greatest(max(balance), 0) AS highest_balance,
    highest_balance - lowest_balance AS swing, capacity, swing / capacity AS stress,
    (min(hour(demand_hour)) FILTER (swing_so_far > capacity))::INT AS first_breach_hour
FROM swings GROUP BY station_id, service_date, capacity"""

DOCK_EXPANSION_CANDIDATES = f"""
WITH {_BALANCES},
peaks AS (
    SELECT station_id, capacity, sum(net) AS net, greatest(max(balance), 0) AS peak
    FROM balances WHERE capacity > 0 GROUP BY station_id, capacity, service_date)
SELECT station_id, capacity, sum(net)::BIGINT AS total_net, count(*) AS active_days,
    count(*) FILTER (peak > capacity) AS overflow_days,
    list(peak ORDER BY peak)[ceil(0.95 * count(*))::BIGINT] AS docks_needed,
    greatest(docks_needed - capacity, 0) AS extra_docks, max(peak) AS worst_peak
FROM peaks GROUP BY station_id, capacity HAVING total_net >= 50"""

ASSET_TRAJECTORIES = f"""
WITH {LINKED_TRIPS_CTE}
SELECT trip_id, bike_id, start_station_id, start_time, end_station_id, end_time, previous_end_station_id,
    previous_end_time, moved AS was_system_rebalanced
FROM linked"""

TRUCK_MOVE_ROUTES = f"""
WITH {LINKED_TRIPS_CTE}
SELECT previous_end_station_id AS from_station_id, start_station_id AS to_station_id, count(*) AS moves,
    count(DISTINCT bike_id) AS bikes, min(start_time) AS first_seen, max(start_time) AS last_seen,
    avg(epoch(start_time - previous_end_time)) FILTER (start_time >= previous_end_time) AS mean_offline_seconds
FROM traceable WHERE moved = 1 GROUP BY ALL"""

STATION_REBALANCING_BALANCE = f"""
WITH {HOURLY_DELTA_CTES}, {LINKED_TRIPS_CTE},
changes (station_id, moment, ridden, brought, taken) AS (
    SELECT station_id, demand_hour, net, 0, 0 FROM station_hours
    UNION ALL SELECT start_station_id, start_time, 0, 1, 0 FROM traceable WHERE moved = 1
    UNION ALL SELECT previous_end_station_id, start_time, 0, 0, 1 FROM traceable WHERE moved = 1),
weekly AS (
    SELECT station_id, date_trunc('week', moment)::DATE AS week_start, sum(ridden)::BIGINT AS rider_net,
        sum(brought)::BIGINT AS trucked_in, sum(taken)::BIGINT AS trucked_out,
        rider_net + trucked_in - trucked_out AS balance
    FROM changes GROUP BY 1, 2)
SELECT *, (sum(balance) OVER (PARTITION BY station_id ORDER BY week_start))::BIGINT AS running_balance FROM weekly"""

BIKE_RIDE_CHAINS = f"""
WITH {LINKED_TRIPS_CTE},
chained AS (
    SELECT *, (1 + sum(moved) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id))::BIGINT AS chain_no
    FROM traceable)
SELECT bike_id, chain_no, count(*) AS rides, min(start_time) AS first_start_time,
    first(start_station_id ORDER BY start_time, trip_id) AS first_station_id,
    last(end_time ORDER BY start_time, trip_id) AS last_end_time,
    last(end_station_id ORDER BY start_time, trip_id) AS last_station_id,
    ifnull(sum(trip_duration_seconds), 0)::BIGINT AS ride_seconds
FROM chained GROUP BY ALL"""

FLEET_IN_USE = """
WITH rides AS (FROM fact_trips WHERE end_time > start_time),
steps (moment, change) AS (
    SELECT start_time, 1 FROM rides UNION ALL SELECT end_time, -1 FROM rides
    UNION ALL SELECT DISTINCT start_time::DATE::TIMESTAMP, 0 FROM rides),
levels AS (SELECT *, (sum(change) OVER (ORDER BY moment))::BIGINT AS under_way FROM steps)
SELECT moment::DATE AS service_date, count(*) FILTER (change = 1) AS rides_started, max(under_way) AS peak_rides,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels GROUP BY 1 HAVING rides_started > 0"""

ENRICH_TRIPS = f"""
WITH {LOCATED_STATIONS_CTE}
SELECT trip_id, s.name AS start_name, s.capacity AS start_capacity, e.name AS end_name, e.capacity AS end_capacity,
    {DISTANCE_M_EXPR} AS distance_m, date_trunc('hour', start_time) AS start_hour, temperature_celsius, precipitation_mm
FROM fact_trips
LEFT JOIN dim_stations s ON s.station_id = start_station_id LEFT JOIN dim_stations e ON e.station_id = end_station_id
LEFT JOIN located a ON a.station_id = start_station_id LEFT JOIN located b ON b.station_id = end_station_id
LEFT JOIN dim_weather ON datetime_local = date_trunc('hour', start_time)"""

ROUTE_FLOWS = """
WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS trips, median(trip_duration_seconds::DOUBLE) AS seconds
    FROM fact_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT r.start_station_id, r.end_station_id, r.trips, ifnull(back.trips, 0) AS reverse_trips,
    r.trips - reverse_trips AS net_flow,
    r.trips / sum(r.trips) OVER (PARTITION BY r.start_station_id) AS origin_share,
    r.seconds AS median_duration_seconds
FROM routes r
LEFT JOIN routes back ON back.start_station_id = r.end_station_id AND back.end_station_id = r.start_station_id"""

RIDER_MIX = """
WITH rides AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, bike_id, trip_duration_seconds,
        ifnull(nullif(lower(trim(user_type, ' ')), ''), 'unknown') AS user_type,
        ifnull(nullif(lower(trim(bike_model, ' ')), ''), 'unknown') AS bike_model
    FROM fact_trips WHERE start_time IS NOT NULL)
SELECT month_start, user_type, bike_model, count(*) AS trips, count(DISTINCT bike_id) AS bikes,
    avg(trip_duration_seconds) AS mean_duration_seconds
FROM rides GROUP BY ROLLUP (month_start, user_type, bike_model) HAVING count(*) > 0"""

DEMAND_SURGE_DAYS = """
WITH days AS (
    SELECT start_station_id AS station_id, start_time::DATE AS service_date, count(*) AS departures
    FROM fact_trips WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
judged AS (FROM days QUALIFY service_date - min(service_date) OVER (PARTITION BY station_id) >= 56),
compared AS (
    SELECT j.station_id, j.service_date, j.departures, median(ifnull(d.departures, 0)::DOUBLE) AS usual_departures
    FROM (SELECT *, unnest(range(7, 57, 7))::INT AS back FROM judged) j
    LEFT JOIN days d ON d.station_id = j.station_id AND d.service_date = j.service_date - back
    GROUP BY ALL)
SELECT compared.*, count(*) OVER (PARTITION BY service_date) AS surging_stations, holiday_name
FROM compared LEFT JOIN holiday_calendar ON holiday_date = service_date
WHERE departures >= greatest(2 * usual_departures, usual_departures + 10)"""

STATION_OUTAGES = f"""
WITH states AS (
    SELECT DISTINCT station_id, observed_at,
        CASE WHEN bikes_available = 0 THEN 'empty' WHEN docks_available = 0 THEN 'full' END AS state
    FROM station_status WHERE observed_at = date_trunc('hour', observed_at) AND state IS NOT NULL),
hours AS (
    SELECT *, hour(observed_at) AS hour_of_day, (isodow(observed_at) > 5)::INT AS is_weekend,
        observed_at - to_hours(row_number() OVER (PARTITION BY station_id, state ORDER BY observed_at)) AS island
    FROM states)
SELECT station_id, min(observed_at) AS first_hour, state, count(*) AS outage_hours,
    sum(ifnull(if(state = 'empty', departures, arrivals) / nullif(service_days, 0), 0)) AS usual_rides,
    if(state = 'empty', 4.5 * usual_rides, 0) AS revenue_at_risk
FROM hours LEFT JOIN ({STATION_HOURLY_PROFILE}) USING (station_id, is_weekend, hour_of_day)
GROUP BY station_id, state, island"""

RECONCILE_STATION_STOCK = """
WITH intervals AS (
    SELECT station_id, observed_at AS from_time, lead(observed_at) OVER station AS to_time,
        lead(bikes_available) OVER station - bikes_available::BIGINT AS stock_change
    FROM (SELECT DISTINCT station_id, observed_at, bikes_available FROM station_status WHERE bikes_available >= 0)
    WINDOW station AS (PARTITION BY station_id ORDER BY observed_at)),
counted AS (
    SELECT *,
        (SELECT count(*) FROM fact_trips
            WHERE end_station_id = station_id AND end_time >= from_time AND end_time < to_time) AS arrivals,
        (SELECT count(*) FROM fact_trips
            WHERE start_station_id = station_id AND start_time >= from_time AND start_time < to_time) AS departures
    FROM intervals)
SELECT *, stock_change - arrivals + departures AS unexplained_bikes FROM counted WHERE unexplained_bikes <> 0"""
