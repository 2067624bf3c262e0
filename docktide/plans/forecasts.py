"""Reports on a stored forecast."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.config import CRITICAL_NET, RIDE_PRICE
from docktide.functions.aggregates import total
from docktide.functions.clock import hour_bucket, shift_timestamp
from docktide.functions.flow import deficit, is_critical, revenue, risk_category
from docktide.operators.joins import skew_aware_join
from docktide.operators.runs import with_run_number
from docktide.plans.calendar import get_time_bounds
from docktide.plans.flows import station_hours
from docktide.plans.station_dimension import select_map_columns

PREDICTED = "predicted_net_inventory_change"

# Earliest and latest truck arrival at a station, in minutes before a surge starts.
DISPATCH_LEAD_MINUTES = (90, 60)


def forecast_risk_map(
    forecasts: DataFrame, stations: DataFrame, threshold: int = CRITICAL_NET
) -> DataFrame:
    """Return hourly forecasts for known stations, enriched with coordinates and a risk category."""
    return skew_aware_join(
        forecasts, select_map_columns(stations), "station_id", "inner"
    ).select(
        F.col("forecast_datetime").alias("demand_hour"),
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        F.col(PREDICTED).alias("net_inventory_change"),
        risk_category(F.col(PREDICTED), threshold).alias("risk_category"),
    )


def forecast_error_by_station(
    forecasts: DataFrame, trips: DataFrame, threshold: int = CRITICAL_NET
) -> DataFrame:
    """Compute each station's forecast MAE and bias, and count its predicted, actual and detected critical hours."""
    forecast_time = F.col("forecast_datetime")
    predicted = F.col(PREDICTED)
    # A forecast spans days while the trip history spans years, so only aggregate trips near the forecast period.
    min_time, max_time = get_time_bounds(forecasts, "forecast_datetime")
    period = shift_timestamp(min_time, hours=-1), shift_timestamp(max_time, hours=1)
    actuals = station_hours(
        trips.where(
            F.col("start_time").between(*period) | F.col("end_time").between(*period)
        )
    )
    actual = F.zeroifnull("net_inventory_change")
    same_risk = risk_category(predicted, threshold) == risk_category(actual, threshold)
    return (
        forecasts.where(predicted.isNotNull())
        .withColumn("demand_hour", hour_bucket(forecast_time))
        .join(actuals, ["station_id", "demand_hour"], "left")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("scored_hours"),
            (F.sum(F.abs(predicted - actual)).cast("double") / F.count("*")).alias(
                "mae"
            ),
            (F.sum(predicted - actual).cast("double") / F.count("*")).alias("bias"),
            F.count_if(is_critical(predicted, threshold)).alias("predicted_critical"),
            F.count_if(is_critical(actual, threshold)).alias("actual_critical"),
            F.count_if(is_critical(actual, threshold) & same_risk).alias(
                "caught_critical"
            ),
        )
    )


def forecast_revenue_at_risk(
    forecasts: DataFrame,
    stations: DataFrame,
    horizons: Sequence[int] = (24, 48, 72),
    threshold: int = CRITICAL_NET,
    price: Decimal = RIDE_PRICE,
) -> DataFrame:
    """Estimate the revenue lost without rebalancing per station and horizon (hours from the forecast start)."""
    forecast_time = F.col("forecast_datetime")
    predicted = F.col(PREDICTED)
    forecast_start, _ = get_time_bounds(forecasts, "forecast_datetime")
    in_horizon = forecast_time < shift_timestamp(
        forecast_start, hours=F.col("horizon_hours")
    )
    risks = (
        forecasts.withColumn("horizon_hours", F.explode(F.lit(list(horizons))))
        .groupBy("station_id", "horizon_hours")
        .agg(
            total(deficit(predicted), where=in_horizon)
            .cast("decimal(18,2)")
            .alias("deficit_bikes"),
            F.min(F.when(in_horizon & (predicted <= -threshold), forecast_time)).alias(
                "first_drain_time"
            ),
        )
    )
    return risks.join(stations, "station_id").select(
        "station_id",
        "horizon_hours",
        F.col("name").alias("station_name"),
        "deficit_bikes",
        revenue(F.col("deficit_bikes"), price).alias("revenue_at_risk"),
        "first_drain_time",
    )


def forecast_dispatch_windows(
    forecasts: DataFrame, stations: DataFrame, threshold: int = CRITICAL_NET
) -> DataFrame:
    """Return one truck task per surge: consecutive critical hours in the same risk category at a known station."""
    forecast_time = F.col("forecast_datetime")
    predicted = F.col(PREDICTED)
    category = F.col("risk_category")
    critical_hours = (
        forecasts.where(is_critical(predicted, threshold))
        .join(stations, "station_id", "left_semi")
        .withColumn("risk_category", risk_category(predicted, threshold))
    )
    surges = with_run_number(
        critical_hours,
        "station_id",
        "forecast_datetime",
        lambda lag: (lag(category) == category)
        & (shift_timestamp(lag(forecast_time), hours=1) == forecast_time),
    )
    max_lead_minutes, min_lead_minutes = DISPATCH_LEAD_MINUTES
    tasks = surges.groupBy("station_id", "run_no").agg(
        F.min(forecast_time).alias("first_hour"),
        F.max(forecast_time).alias("last_hour"),
        risk_category(F.max(predicted), threshold).alias("risk_category"),
        F.abs(F.sum(predicted)).alias("bikes_to_move"),
        shift_timestamp(F.min(forecast_time), minutes=-max_lead_minutes).alias(
            "arrive_from"
        ),
        shift_timestamp(F.min(forecast_time), minutes=-min_lead_minutes).alias(
            "arrive_by"
        ),
    )
    return tasks.drop("run_no")
