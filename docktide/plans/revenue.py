"""Revenue loss caused by station imbalance.

Each bike in a station's hourly net outflow counts as one lost ride. Net inflows in other hours or at other
stations do not offset the loss, and actual stock levels are not considered.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.config import RIDE_PRICE
from docktide.functions.aggregates import total, totals
from docktide.functions.clock import is_weekend, month_start
from docktide.functions.flow import deficit, revenue, weather_condition
from docktide.operators.joins import union_by_name
from docktide.plans.bikes import asset_trajectories
from docktide.plans.calendar import with_holiday_flag
from docktide.plans.flows import hourly_inventory_delta, aggregate_network_hours


def revenue_loss(price: Decimal = RIDE_PRICE) -> Column:
    """Return an aggregate expression for the revenue loss of a group of station-hours."""
    return revenue(F.sum(deficit(F.col("net_inventory_change"))), price)


def network_scorecard(
    trips: DataFrame,
    stations: DataFrame,
    delta: DataFrame | None = None,
    price: Decimal = RIDE_PRICE,
) -> DataFrame:
    """Return a single-row summary of station count, ridership, truck moves and revenue loss.

    Pass ``delta`` to reuse a precomputed hourly inventory delta. ``total_monthly_ridership`` covers all trips,
    despite its name. Truck moves and revenue loss are null when there are no trips.
    """
    delta = hourly_inventory_delta(trips) if delta is None else delta
    metrics = union_by_name(
        stations.agg(F.count_distinct("station_id").alias("total_network_stations")),
        asset_trajectories(trips).agg(
            F.count("*").alias("total_monthly_ridership"),
            F.sum("was_system_rebalanced").alias("manual_truck_moves_detected"),
        ),
        delta.agg(revenue_loss(price).alias("total_gross_revenue_loss")),
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def monthly_scorecard(trips: DataFrame, price: Decimal = RIDE_PRICE) -> DataFrame:
    """Return ridership, active stations, truck moves and revenue loss for each month with traffic."""
    monthly_flows = (
        hourly_inventory_delta(trips)
        .where(F.col("demand_hour").isNotNull())
        .groupBy(month_start(F.col("demand_hour")).alias("month_start"))
        .agg(
            F.sum("outbound_volume").alias("ridership"),
            F.count_distinct("station_id").alias("active_stations"),
            F.sum(deficit(F.col("net_inventory_change"))).alias("deficit_bikes"),
        )
    )
    moves = asset_trajectories(trips.where(F.col("start_time").isNotNull())).select(
        month_start(F.col("start_time")).alias("month_start"),
        F.col("was_system_rebalanced").alias("truck_moves"),
    )
    loss = revenue(total("deficit_bikes"), price).alias("revenue_loss")
    return (
        union_by_name(monthly_flows, moves)
        .groupBy("month_start")
        .agg(*totals("ridership", "active_stations", "truck_moves"), loss)
    )


def loss_by_hour(delta: DataFrame, price: Decimal = RIDE_PRICE) -> DataFrame:
    """Aggregate revenue loss by hour of day, sorted by descending loss."""
    return (
        delta.groupBy(F.hour("demand_hour").alias("hour_of_day"))
        .agg(revenue_loss(price).alias("total_hourly_revenue_loss"))
        .orderBy(F.desc("total_hourly_revenue_loss"), "hour_of_day")
    )


def loss_by_weather(
    delta: DataFrame, weather: DataFrame, price: Decimal = RIDE_PRICE
) -> DataFrame:
    """Aggregate revenue loss by weather condition (dry, light rain, heavy rain), sorted by descending loss.

    Hours without a weather reading are excluded.
    """
    return (
        aggregate_network_hours(delta)
        .join(weather, F.col("demand_hour") == F.col("datetime_local"))
        .groupBy(
            weather_condition(F.col("precipitation_mm")).alias("weather_condition")
        )
        .agg(revenue(F.sum("deficit_bikes"), price).alias("total_weather_revenue_loss"))
        .orderBy(F.desc("total_weather_revenue_loss"), "weather_condition")
    )


def loss_by_day_type_hour(
    hourly_flows: DataFrame, holidays: DataFrame, price: Decimal = RIDE_PRICE
) -> DataFrame:
    """Aggregate revenue loss by day type (workday, weekend, holiday) and hour of day.

    Each row has the total loss, the mean loss per active day and the hour's rank within its day type.
    """
    hour = F.col("demand_hour")
    day_type = (
        F.when(F.col("is_holiday") == 1, "holiday")
        .when(is_weekend(hour) == 1, "weekend")
        .otherwise("workday")
    )
    losses = (
        with_holiday_flag(aggregate_network_hours(hourly_flows), holidays, hour)
        .withColumn(
            "opens_day", hour == F.min(hour).over(Window.partitionBy(hour.cast("date")))
        )
        .groupBy(day_type.alias("day_type"), F.hour(hour).alias("hour_of_day"))
        .agg(
            revenue(F.sum("deficit_bikes"), price).alias("revenue_loss"),
            F.count_if("opens_day").alias("days"),
        )
    )
    day_type_window = Window.partitionBy("day_type")
    active_days = F.sum("days").over(day_type_window)
    return losses.select(
        "day_type",
        "hour_of_day",
        "revenue_loss",
        active_days.alias("active_days"),
        (F.col("revenue_loss").cast("double") / active_days).alias("loss_per_day"),
        F.rank()
        .over(day_type_window.orderBy(F.desc("revenue_loss")))
        .alias("loss_rank"),
    )


def top_rush_hour_losses(
    hourly_flows: DataFrame,
    stations: DataFrame,
    top: int = 10,
    rush_hours: Sequence[int] = (16, 17),
    price: Decimal = RIDE_PRICE,
) -> DataFrame:
    """Return each month's ``top`` stations by weekday rush-hour loss, with their share of the network total."""
    hour = F.col("demand_hour")
    losses = (
        hourly_flows.where(
            F.hour(hour).isin(*rush_hours)
            & (is_weekend(hour) == 0)
            & (F.col("net_inventory_change") < 0)
        )
        .groupBy(month_start(hour).alias("month_start"), "station_id")
        .agg(revenue_loss(price).alias("revenue_loss"))
    )
    month_totals = losses.groupBy("month_start").agg(
        F.sum("revenue_loss").cast("double").alias("month_loss")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("revenue_loss"), "station_id"
    )
    return (
        losses.withColumn("loss_rank", F.row_number().over(rank_window))
        .where(F.col("loss_rank") <= top)
        .join(month_totals, "month_start")
        .join(stations, "station_id", "left")
        .select(
            "month_start",
            "loss_rank",
            "station_id",
            F.col("name").alias("station_name"),
            "revenue_loss",
            (F.col("revenue_loss") / F.col("month_loss")).alias("loss_share"),
        )
    )
