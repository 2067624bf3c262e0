-- Estimated revenue loss by hour of day, worst first.
SELECT
    hour(demand_hour) AS hour_of_day,
    CAST(sum(greatest(-net_inventory_change, 0)) * {config.RIDE_PRICE} AS DECIMAL(24, 2)) AS total_hourly_revenue_loss
FROM {database}.hourly_inventory_delta
GROUP BY hour_of_day
ORDER BY total_hourly_revenue_loss DESC
