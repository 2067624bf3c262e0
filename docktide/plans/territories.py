"""Distributed truck tour planning that partitions areas of any size into territories that fit in a single task."""

from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import geo
from docktide.functions.aggregates import total
from docktide.functions.flow import deficit, surplus
from docktide.operators.joins import skew_aware_join, union_by_name
from docktide.operators.sequences import OrderedGroups, sum_before
from docktide.plans import tours
from docktide.plans.tours import TruckLimits, distance_matrix_m, plan_tours
from docktide.storage.scratch import IterationStore, materialize, scratch_scope

# Pickle the tour heuristic by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tours)

_TERRITORY_KEYS = ("shift_start", "area", "crew")


def plan_area_tours(
    imbalances: DataFrame, limits: TruckLimits, max_stations: int
) -> tuple[DataFrame, DataFrame]:
    """Plan tours and return their stops, identified by ``tour`` and ``stop_no``, and the remaining imbalances.

    ``imbalances`` has ``shift_start``, ``area``, ``station_id``, ``point`` and ``surplus``; the station's distance
    ``home_m`` from the depot; and the ``truck_capacity`` and ``range_m`` of the area's trucks.

    Areas with more than ``max_stations`` stations are first partitioned spatially to keep neighbours together. This
    can leave a territory with only deficits (e.g. residential) or only surpluses (e.g. offices). The remaining
    imbalances are therefore repartitioned with both spread evenly across crews, until they fit in one territory or
    no tour can reduce them further.
    """
    if max_stations < 2:
        raise ValueError("a territory must hold two stations or more")
    stops, is_stop = [], F.col("stop_no") > 0
    for iteration in count():
        with scratch_scope(imbalances.sparkSession) as scope:
            plan = scope.keep(
                _plan_territories(
                    _assign_crews(imbalances, max_stations, iteration > 0), limits
                )
            )
        tour_key = F.struct(
            "area", F.lit(iteration).alias("sweep"), "crew", "tour_no"
        ).alias("tour")
        stops.append(
            plan.where(is_stop).select(*imbalances.columns, tour_key, "stop_no")
        )
        imbalances = plan.where(~is_stop).select(*imbalances.columns)
        split_areas = plan.where(F.col("crew") != "")
        if (split_areas.where(is_stop) if iteration else split_areas).isEmpty():
            return union_by_name(*stops), imbalances


def _assign_crews(
    imbalances: DataFrame, max_stations: int, balanced: bool
) -> DataFrame:
    """Add a ``crew`` column by bisecting oversized territories on their longest axis until all fit ``max_stations``.

    Splits are made at the mean coordinate, so dense regions get small territories. If ``balanced``, surplus and
    deficit stations are each split at their own weighted median instead. Co-located stations are split by ID.
    """
    coordinates = [
        *[F.floor(F.col("point")[axis]) for axis in geo.AXES],
        F.col("station_id"),
    ]
    extents = [*[F.max(value) - F.min(value) for value in coordinates[:-1]], F.lit(0.5)]
    split_candidates = [
        F.struct(
            extent.cast("double").alias("extent"),
            F.lit(axis).alias("axis"),
            F.avg(value.cast("decimal(26,6)")).alias("middle"),
        )
        for axis, (value, extent) in enumerate(zip(coordinates, extents, strict=True))
    ]
    territories = imbalances.withColumn("crew", F.lit(""))
    checkpoints = IterationStore()
    while True:
        territory_stats = territories.groupBy(*_TERRITORY_KEYS).agg(
            F.count("*").alias("stations"),
            F.greatest(*split_candidates).alias("cut"),
            total(surplus(F.col("surplus"))).alias("spare"),
            total(deficit(F.col("surplus"))).alias("missing"),
        )
        splits = materialize(territory_stats.where(F.col("stations") > max_stations))
        if splits.isEmpty():
            return territories
        projected = skew_aware_join(territories, splits, _TERRITORY_KEYS).withColumn(
            "along", F.array(*coordinates)[F.col("cut.axis")]
        )
        bisected = (
            _bisect_by_surplus(projected)
            if balanced
            else projected.withColumn("is_beyond", F.expr("along > cut.middle"))
        )
        crew = F.concat_ws("", "crew", F.col("is_beyond").cast("int"))
        territories = checkpoints.store(
            bisected.withColumn("crew", crew).select(*territories.columns)
        )


def _bisect_by_surplus(projected: DataFrame) -> DataFrame:
    """Flag stations past their territory's bike-weighted median, computed separately for surpluses and deficits."""
    has_surplus = F.col("surplus") > 0
    bikes = F.abs("surplus")
    keyed = projected.withColumn(
        "side", F.struct(*_TERRITORY_KEYS, has_surplus.alias("is_over"))
    )
    running_totals = (
        OrderedGroups.per_key(keyed, "side", ["along", "station_id"])
        .look_back(before=sum_before(bikes))
        .rows()
    )
    group_total = F.when(has_surplus, F.col("spare")).otherwise(F.col("missing"))
    return running_totals.withColumn(
        "is_beyond", 2 * F.col("before") + bikes > group_total
    )


def _plan_territories(territories: DataFrame, limits: TruckLimits) -> DataFrame:
    """Return each territory's tour stops, plus rows with ``stop_no`` 0 for the remaining imbalances."""
    # This stage is CPU-heavy on little data, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = int(
        territories.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    territories = (
        territories.select("*", "point.*")
        .drop("point")
        .repartition(num_partitions, *_TERRITORY_KEYS)
    )
    axes = list(geo.AXES)

    def plan_territory(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("station_id")
        area_limits = replace(
            limits, bikes=pdf["truck_capacity"].iloc[0], range_m=pdf["range_m"].iloc[0]
        )
        distances_m = distance_matrix_m(pdf[axes].to_numpy())
        home_m = pdf["home_m"].to_numpy()
        planned, remaining = plan_tours(
            pdf["surplus"].to_numpy(), distances_m, area_limits, home_m
        )
        rows = [
            (*stop, tour_idx, stop_idx)
            for tour_idx, tour in enumerate(planned)
            for stop_idx, stop in enumerate(tour, 1)
        ]
        rows += [
            (station, remaining[station], 0, 0) for station in np.flatnonzero(remaining)
        ]
        station, bikes, tour_no, stop_no = (
            np.array(rows, dtype=np.int64).reshape(-1, 4).T
        )
        return pdf.iloc[station].assign(surplus=bikes, tour_no=tour_no, stop_no=stop_no)

    schema = f"{territories.schema.toDDL()}, tour_no int, stop_no int"
    planned = territories.groupBy(*_TERRITORY_KEYS).applyInPandas(
        plan_territory, schema
    )
    return planned.withColumn("point", F.struct(*axes)).drop(*axes)
