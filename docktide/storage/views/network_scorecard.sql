-- The whole network in one row. Ridership covers all stored trips, whatever their month.
WITH measures (stations, rides, moves, bikes_short) AS (
    SELECT count(station_id), NULL, NULL, NULL FROM {database}.dim_stations
    UNION ALL
    SELECT NULL, count(*), sum(was_system_rebalanced), NULL FROM {database}.asset_trajectories
    UNION ALL
    SELECT NULL, NULL, NULL, sum(greatest(-net_inventory_change, 0)) FROM {database}.hourly_inventory_delta
)
SELECT
    max(stations) AS total_network_stations,
    max(rides) AS total_monthly_ridership,
    max(moves) AS manual_truck_moves_detected,
    CAST(max(bikes_short) * {config.RIDE_PRICE} AS DECIMAL(24, 2)) AS total_gross_revenue_loss
FROM measures
