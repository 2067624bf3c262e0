"""Hourly what-if forecasts for every station under fixed weather conditions."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.config import CRITICAL_NET
from docktide.functions.clock import HOURS_PER_DAY, shift_timestamp, timestamp_ntz_lit
from docktide.functions.flow import deficit, revenue
from docktide.modeling.features import FEATURES, MOMENTUM, Weather
from docktide.modeling.model import predict
from docktide.operators.joins import union_by_name
from docktide.plans.calendar import time_of_week_columns
from docktide.plans.forecasts import PREDICTED
from docktide.storage.scratch import materialize

# The standard stress test: a peak-summer Friday to Sunday.
DEFAULT_START = date(2026, 8, 7)
DEFAULT_DAYS = 3
HEATWAVE = Weather(temperature_celsius=32, precipitation_mm=0, wind_speed_kmh=5)
SCENARIOS = {
    "heatwave": HEATWAVE,
    "rain": Weather(15, 6, 25),
    "cold": Weather(-5, 0, 15),
}


def expand_hourly_steps(stations: DataFrame, start: date, hours: int) -> DataFrame:
    """Explode each row into one row per hour from ``start``, adding a 1-based ``step`` and ``forecast_datetime``."""
    if hours < 1:
        raise ValueError("a forecast needs at least one hour")
    steps = stations.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(hours))))
    return steps.withColumn(
        "forecast_datetime",
        shift_timestamp(timestamp_ntz_lit(start), hours=F.col("step") - 1),
    )


def build_scenario_grid(
    baseline: DataFrame,
    start: date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    weather: Weather = HEATWAVE,
) -> DataFrame:
    """Build a scenario's feature rows, assuming no holidays and momentum fixed at each station's baseline."""
    fixed_features = {
        **weather.columns(),
        "is_holiday": F.lit(0),
        MOMENTUM: F.col("historical_avg"),
    }
    return (
        expand_hourly_steps(baseline, start, days * HOURS_PER_DAY)
        .withColumns(
            {**time_of_week_columns(F.col("forecast_datetime")), **fixed_features}
        )
        .select("forecast_datetime", *FEATURES)
    )


def with_forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the prediction, rounded half to even and cast to the forecast table's type. Supports streaming DataFrames."""
    rounded_prediction = F.bround(PREDICTED).cast(schemas.FORECASTS[PREDICTED].dataType)
    return predict(model, rows, PREDICTED).withColumn(PREDICTED, rounded_prediction)


def compare_scenarios(
    model: PipelineModel,
    baseline: DataFrame,
    scenarios: Mapping[str, Weather] = SCENARIOS,
    start: date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    limit: int = CRITICAL_NET,
) -> DataFrame:
    """Aggregate critical hours and revenue at risk by weather scenario and station."""
    baseline = materialize(baseline)
    grids = [
        build_scenario_grid(baseline, start, days, weather).withColumn(
            "scenario", F.lit(name)
        )
        for name, weather in scenarios.items()
    ]
    predicted = F.col(PREDICTED).cast("bigint")
    return (
        with_forecast(model, union_by_name(*grids))
        .groupBy("scenario", "station_id")
        .agg(
            F.count("*").alias("scored_hours"),
            F.count_if(predicted <= -limit).alias("drain_hours"),
            F.count_if(predicted >= limit).alias("overflow_hours"),
            F.sum(deficit(predicted)).alias("deficit_bikes"),
            revenue(F.sum(deficit(predicted))).alias("revenue_at_risk"),
        )
    )
