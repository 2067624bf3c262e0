-- Known stations with traffic, classified by their net change over the whole history.
WITH balances AS (
    SELECT
        station_id,
        sum(least(net_inventory_change, 0)) AS total_bikes_lost,
        sum(greatest(net_inventory_change, 0)) AS total_bikes_gained
    FROM {database}.hourly_inventory_delta
    GROUP BY station_id
)
SELECT
    station_id,
    name AS station_name,
    lat AS latitude,
    lon AS longitude,
    total_bikes_lost,
    total_bikes_gained,
    CASE
        WHEN total_bikes_lost + total_bikes_gained <= -{config.ARCHETYPE_NET} THEN '{labels.SOURCE}'
        WHEN total_bikes_lost + total_bikes_gained >= {config.ARCHETYPE_NET} THEN '{labels.SINK}'
        ELSE '{labels.SELF_BALANCING}'
    END AS operational_archetype
FROM balances
JOIN {database}.dim_stations USING (station_id)
