-- Estimated revenue loss by kind of weather, worst first. Hours without a reading are left out.
WITH shortfalls AS (
    SELECT demand_hour AS datetime_local, sum(greatest(-net_inventory_change, 0)) AS bikes_short
    FROM {database}.hourly_inventory_delta
    GROUP BY demand_hour
)
SELECT
    CASE
        WHEN precipitation_mm = 0 THEN '{labels.DRY}'
        WHEN precipitation_mm BETWEEN 0 AND {config.LIGHT_RAIN_MAX_MM} THEN '{labels.LIGHT_RAIN}'
        ELSE '{labels.HEAVY_RAIN}'
    END AS weather_condition,
    CAST(sum(bikes_short) * {config.RIDE_PRICE} AS DECIMAL(24, 2)) AS total_weather_revenue_loss
FROM shortfalls
JOIN {database}.dim_weather USING (datetime_local)
GROUP BY weather_condition
ORDER BY total_weather_revenue_loss DESC
