"""Dock capacity compared with the daily inventory swing caused by riders. Truck moves are ignored."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.config import ARCHETYPE_NET
from docktide.functions.flow import deficit, surplus
from docktide.operators.joins import skew_aware_join
from docktide.plans.station_dimension import usable_capacities


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station_id", "service_date").orderBy("demand_hour")


def _with_daily_balance(hourly_flows: DataFrame) -> DataFrame:
    """Add ``service_date`` and ``balance``, the net change since midnight at the end of each hour."""
    with_date = hourly_flows.withColumn(
        "service_date", F.col("demand_hour").cast("date")
    )
    return with_date.withColumn(
        "balance", F.sum("net_inventory_change").over(_station_day_window())
    )


def station_capacity_stress(hourly_flows: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the inventory swing per station and day, and the first hour in which it exceeds dock capacity."""
    running_bounds = {
        "lowest": -deficit(F.min("balance").over(_station_day_window())),
        "highest": surplus(F.max("balance").over(_station_day_window())),
    }
    swing = F.col("highest") - F.col("lowest")
    return (
        _with_daily_balance(
            skew_aware_join(hourly_flows, usable_capacities(stations), "station_id")
        )
        .withColumns(running_bounds)
        .groupBy("station_id", "service_date")
        .agg(
            F.min("lowest").alias("lowest_balance"),
            F.max("highest").alias("highest_balance"),
            F.max(swing).alias("swing"),
            F.max("capacity").alias("capacity"),
            (F.max(swing) / F.max("capacity")).alias("stress"),
            F.min(F.when(swing > F.col("capacity"), F.hour("demand_hour"))).alias(
                "first_breach_hour"
            ),
        )
    )


def dock_expansion_candidates(
    hourly_flows: DataFrame,
    stations: DataFrame,
    percent_of_days: int = 95,
    min_net: int = ARCHETYPE_NET,
) -> DataFrame:
    """Compute the docks each overflowing station needs to hold its daily peak on ``percent_of_days`` of days."""
    daily = (
        _with_daily_balance(hourly_flows)
        .groupBy("station_id", "service_date")
        .agg(
            F.sum("net_inventory_change").alias("net"),
            surplus(F.max("balance")).alias("peak"),
        )
        .join(usable_capacities(stations), "station_id")
    )
    station_window = Window.partitionBy("station_id")
    rank = F.row_number().over(station_window.orderBy("peak"))
    docks_needed = F.min(F.when(F.col("suffices"), F.col("peak")))
    return (
        daily.withColumn(
            "suffices",
            rank * 100 >= F.count("*").over(station_window) * percent_of_days,
        )
        .groupBy("station_id", "capacity")
        .agg(
            F.sum("net").alias("total_net"),
            F.count("*").alias("active_days"),
            F.count_if(F.col("peak") > F.col("capacity")).alias("overflow_days"),
            docks_needed.alias("docks_needed"),
            surplus(docks_needed - F.col("capacity")).alias("extra_docks"),
            F.max("peak").alias("worst_peak"),
        )
        .where(F.col("total_net") >= min_net)
    )
