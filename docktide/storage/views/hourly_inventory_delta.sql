-- Bikes in, bikes out and net change per station and clock hour with traffic.
-- Where the station or the hour is unknown, arrivals and departures stay separate rows.
WITH legs AS (
    SELECT inline(array(
        struct(start_station_id AS station_id, start_time AS event_time, 0 AS inbound, 1 AS outbound),
        struct(end_station_id AS station_id, end_time AS event_time, 1 AS inbound, 0 AS outbound)
    ))
    FROM {database}.fact_trips
)
SELECT
    station_id,
    CAST(CAST(event_time AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(event_time)) AS demand_hour,
    sum(inbound) AS inbound_volume,
    sum(outbound) AS outbound_volume,
    sum(inbound) - sum(outbound) AS net_inventory_change
FROM legs
GROUP BY station_id, demand_hour, if(station_id IS NULL OR event_time IS NULL, inbound, NULL)
