"""Recursive multi-step forecasting from the end of the historical data."""

import math
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.clock import HOURS_PER_DAY
from docktide.functions.flow import surplus
from docktide.modeling.cells import bin_index, bin_rows
from docktide.modeling.features import FEATURES, LABEL, MOMENTUM, FeatureMatrix
from docktide.modeling.model import ModelSettings, fit_flow_model, predict
from docktide.modeling.scenarios import expand_hourly_steps
from docktide.operators.joins import skew_aware_join, materialize_with_broadcast_check
from docktide.operators.partitions import spread
from docktide.parallel import run_concurrently
from docktide.storage.scratch import materialize


def _first_future_hour(matrix: FeatureMatrix) -> datetime:
    latest_hour = matrix.rows.agg(F.max("demand_hour")).first()[0]
    return (latest_hour or datetime(1970, 1, 1)) + timedelta(hours=1)


def _predict_departures_by_bin(
    model: PipelineModel,
    thresholds: dict[str, list[float]],
    steps: DataFrame,
    hours: int,
) -> DataFrame:
    """Build a lookup table of predicted ``departures`` per ``station_bin``, ordered by step and momentum bin.

    Trees predict the same value throughout a bin, so scoring only its upper bound is exact.
    """
    station_bounds, momentum_bounds = (
        [*thresholds[name], math.inf] for name in ("station_id", MOMENTUM)
    )
    grid = steps.select(
        "*", F.posexplode(F.lit(station_bounds)).alias("station_bin", "station_id")
    )
    grid = spread(
        grid, ["station_bin"], hours * len(station_bounds) * len(momentum_bounds)
    )
    scored = predict(
        model, grid.withColumn(MOMENTUM, F.explode(F.lit(momentum_bounds)))
    )
    predictions = F.collect_list(
        F.struct("step", MOMENTUM, surplus(F.col("prediction")).alias("bikes"))
    )
    return scored.groupBy("station_bin").agg(
        F.sort_array(predictions)["bikes"].alias("departures")
    )


def _recursive_forecast(thresholds: list[float], hours: int) -> Column:
    """Compute momentum and ``predicted_outbound`` per step from a station's momentum, ``latest`` and ``departures``."""

    def forecast_step(state: Column, step: Column) -> Column:
        outbound = F.get(
            "departures",
            step * (len(thresholds) + 1) + bin_index(state[MOMENTUM], thresholds),
        )
        forecast = F.struct(
            state[MOMENTUM].alias(MOMENTUM), outbound.alias("predicted_outbound")
        )
        return F.struct(
            F.array_append(state["path"], forecast).alias("path"),
            ((state["latest"] + outbound) / 2).alias(MOMENTUM),
            outbound.alias("latest"),
        )

    empty_path = (
        F.array()
        .cast(f"array<struct<{MOMENTUM}: double, predicted_outbound: double>>")
        .alias("path")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(hours - 1)),
        F.struct(empty_path, MOMENTUM, "latest"),
        forecast_step,
    )["path"]


def forecast_next_day(
    matrix: FeatureMatrix,
    settings: ModelSettings = ModelSettings(),
    hours: int = HOURS_PER_DAY,
) -> DataFrame:
    """Forecast hourly departures and net flow, using each hour's departures to update the next hour's momentum.

    Each station's recursion runs within a single row, which avoids a shuffle between steps. Steps look up precomputed
    predictions, so the model is sent to the executors once instead of once per step.
    """
    spark = matrix.rows.sparkSession
    labels = ("outbound_volume", LABEL)
    binned = bin_rows(matrix.rows, FEATURES, labels, settings.bins)
    fit_jobs = [
        partial(fit_flow_model, binned, settings, FEATURES, label) for label in labels
    ]
    outbound_model, net_model = run_concurrently(spark, fit_jobs)
    start = _first_future_hour(matrix)
    steps = matrix.conditions.describe(
        expand_hourly_steps(spark.range(1), start, hours), "forecast_datetime"
    )
    departure_lookup, can_broadcast = materialize_with_broadcast_check(
        _predict_departures_by_bin(outbound_model, binned.thresholds, steps, hours)
    )

    recency_window = Window.partitionBy("station_id").orderBy(F.desc("demand_hour"))
    departures = F.col("outbound_volume").cast("double")
    stations = materialize(
        matrix.rows.withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") <= 2)
        .groupBy("station_id")
        .agg(
            F.min_by(departures, "age").alias("latest"),
            F.avg(departures).alias(MOMENTUM),
        )
        .withColumn(
            "station_bin",
            bin_index(
                F.col("station_id").cast("double"), binned.thresholds["station_id"]
            ),
        )
    )
    joined = skew_aware_join(
        spread(stations, ["station_id"], stations.count() * hours),
        departure_lookup,
        "station_bin",
        small=can_broadcast,
    )
    paths = joined.select(
        "station_id",
        _recursive_forecast(binned.thresholds[MOMENTUM], hours).alias("path"),
    )

    hourly_forecasts = (
        expand_hourly_steps(paths, start, hours)
        .withColumn("outlook", F.element_at("path", F.col("step")))
        .select("station_id", "step", "forecast_datetime", "outlook.*")
    )
    feature_rows = matrix.conditions.describe(hourly_forecasts, "forecast_datetime")
    return predict(net_model, feature_rows, "predicted_net").select(
        *hourly_forecasts.columns, "predicted_net"
    )
