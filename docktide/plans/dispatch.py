"""Truck dispatch and route planning from forecast station imbalances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.config import CRITICAL_NET
from docktide.functions import geo
from docktide.functions.aggregates import total
from docktide.functions.flow import deficit, is_critical, surplus
from docktide.operators.joins import skew_aware_join, union_by_name
from docktide.operators.matching import match_nearest_pairs
from docktide.operators.proximity import cube, find_nearby_pairs
from docktide.operators.sequences import OrderedGroups, sum_before, with_position
from docktide.plans.forecasts import PREDICTED
from docktide.plans.station_dimension import (
    stations_with_coordinates,
    usable_capacities,
)
from docktide.plans.territories import plan_area_tours
from docktide.plans.tours import TruckLimits
from docktide.storage.scratch import materialize

_TOUR_KEYS = ["shift_start", "tour"]


def pair_drains_with_overflows(
    forecasts: DataFrame,
    stations: DataFrame,
    max_distance_m: int = 2000,
    threshold: int = CRITICAL_NET,
) -> DataFrame:
    """Match each station forecast to drain with the nearest unmatched one that overflows in the same hour, if any."""
    critical_hours = forecasts.where(is_critical(F.col(PREDICTED), threshold))
    candidates = materialize(
        skew_aware_join(
            critical_hours, stations_with_coordinates(stations), "station_id", "inner"
        ).select(
            "forecast_datetime",
            F.col("station_id").alias("id"),
            "point",
            (F.col(PREDICTED) < 0).alias("is_left"),
            F.abs(PREDICTED).alias("bikes"),
        )
    )
    drains = candidates.where("is_left").select(
        "forecast_datetime", F.col("id").alias("left_id"), "bikes"
    )
    overflows = candidates.select(
        "forecast_datetime",
        F.col("id").alias("right_id"),
        F.col("bikes").alias("spare"),
    )
    pairs = match_nearest_pairs(candidates, "forecast_datetime", max_distance_m)
    pairs = pairs.join(overflows, ["forecast_datetime", "right_id"])
    return drains.join(pairs, ["forecast_datetime", "left_id"], "left").select(
        "forecast_datetime",
        F.col("left_id").alias("drain_station_id"),
        F.col("right_id").alias("overflow_station_id"),
        "distance_m",
        F.when(F.col("spare").isNotNull(), F.least("bikes", "spare")).alias(
            "bikes_to_move"
        ),
    )


def shift_imbalances(
    forecasts: DataFrame,
    stations: DataFrame,
    shift_hours: int = 8,
    first_shift_hour: int = 6,
    threshold: int = CRITICAL_NET,
) -> DataFrame:
    """Compute the bikes to pick up (positive ``surplus``) or drop off per shift and station with coordinates.

    ``surplus`` is the net forecast over the station's critical hours in the shift, truncated to whole bikes and
    capped at dock capacity. The excess cannot be resolved before the shift and is reported as ``beyond_docks``
    with the same sign.
    """
    shift_window = F.window(
        "forecast_datetime",
        f"{shift_hours} hours",
        startTime=f"{first_shift_hour % shift_hours} hours",
    )
    sign = F.signum("net").cast("bigint")
    bikes = F.floor(F.abs("net")).cast("bigint")
    capped_surplus = sign * F.least(bikes, "capacity")
    return (
        forecasts.where(is_critical(F.col(PREDICTED), threshold))
        .withColumn("shift_start", shift_window["start"])
        .groupBy("shift_start", "station_id")
        .agg(F.sum(PREDICTED).alias("net"))
        .join(stations_with_coordinates(stations), "station_id")
        .join(usable_capacities(stations), "station_id", "left")
        .withColumns(
            {"surplus": capped_surplus, "beyond_docks": sign * bikes - capped_surplus}
        )
        .select("shift_start", "station_id", "point", "surplus", "beyond_docks")
        .where(F.col("surplus") != 0)
    )


def depot_workload(imbalances: DataFrame, depots: DataFrame) -> DataFrame:
    """Aggregate :func:`shift_imbalances` by shift and depot, and compare the totals with fleet capacity.

    Each station is assigned to the nearest depot whose trucks can make the round trip, with ties broken by smallest
    id. Unreachable stations are grouped under a null depot. ``loads_per_truck`` is the number of full loads each
    truck must carry to cover the larger of the pickup and drop-off totals.
    """
    imbalances = materialize(imbalances)
    workload = (
        _with_depots(imbalances, depots)
        .withColumn(
            "fleet_bikes", F.col("trucks").cast("long") * F.col("truck_capacity")
        )
        .groupBy("shift_start", "depot_id", "fleet_bikes")
        .agg(
            F.count("*").alias("stations"),
            total(surplus(F.col("surplus"))).alias("bikes_to_collect"),
            total(deficit(F.col("surplus"))).alias("bikes_to_bring"),
            F.max("home_m").alias("farthest_m"),
        )
    )
    bikes_to_move = F.greatest("bikes_to_collect", "bikes_to_bring")
    return workload.withColumn("loads_per_truck", bikes_to_move / F.col("fleet_bikes"))


def plan_truck_routes(
    imbalances: DataFrame,
    truck_limits: TruckLimits = TruckLimits(),
    area_sides_m: Sequence[int] = (8000, 30_000, 60_000),
    territory_stations: int = 250,
) -> DataFrame:
    """Plan tours that resolve :func:`shift_imbalances` before each shift, returning one row per stop.

    Stations are partitioned into areas that are planned in parallel, and dense areas are split into territories of
    at most ``territory_stations`` stations. Unresolved imbalances are retried in larger areas with offset boundaries.
    Any that remain are listed without a tour as ``still over`` or ``still short``. Amounts above dock capacity are
    likewise listed as ``over beyond docks`` or ``short beyond docks``. A tour begins at its first stop.
    """
    plans, demand = [], materialize(imbalances)
    fleet_columns = {
        "home_m": F.lit(0),
        "truck_capacity": F.lit(truck_limits.bikes),
        "range_m": F.lit(truck_limits.range_m),
    }
    unresolved = demand.drop("beyond_docks").withColumns(fleet_columns)
    for attempt, side_m in enumerate(area_sides_m):
        area_id = F.xxhash64(
            F.lit(attempt),
            cube(F.col("point"), side_m, shift=attempt / len(area_sides_m)),
        )
        stops, unresolved = plan_area_tours(
            unresolved.withColumn("area", area_id), truck_limits, territory_stations
        )
        plans.append(stops)

    stops = union_by_name(*plans)
    numbered_tours = with_position(
        stops.where(F.col("stop_no") == 1).select(*_TOUR_KEYS), _TOUR_KEYS
    )
    visits = stops.join(numbered_tours, _TOUR_KEYS).select(
        "shift_start", (F.col("position") + 1).alias("tour_id"), *_stop_columns()
    )
    return union_by_name(visits, _unresolved_imbalances(demand, unresolved))


def plan_depot_tours(
    imbalances: DataFrame,
    depots: DataFrame,
    truck_limits: TruckLimits = TruckLimits(),
    territory_stations: int = 250,
) -> DataFrame:
    """Plan round trips from each depot that resolve its :func:`shift_imbalances`, returning one row per stop.

    Stations are assigned to depots as in :func:`depot_workload`. Each tour respects its depot's truck capacity and
    range, including the return leg, and the remaining ``truck_limits``; ``tour_m`` is its total length. Tours are
    assigned round-robin to trucks (``truck_no``) in descending order of bikes moved, and ``turn`` numbers each
    truck's tours within the shift. Unresolved imbalances are listed as in :func:`plan_truck_routes`, or as
    ``over out of range`` or ``short out of range`` if no depot can reach the station.
    """
    demand = materialize(_with_depots(materialize(imbalances), depots))
    served = demand.where("depot_id IS NOT NULL")
    unserved = demand.where("depot_id IS NULL")
    stops, unresolved = plan_area_tours(
        served.withColumn("area", F.col("depot_id")), truck_limits, territory_stations
    )
    visits = materialize(
        stops.select(*_TOUR_KEYS, "depot_id", "trucks", "home_m", *_stop_columns())
    )
    tours = visits.groupBy(
        *_TOUR_KEYS, F.struct("shift_start", "depot_id").alias("fleet")
    ).agg(
        F.sum("bikes").alias("handled"),
        (F.sum("leg_m") + F.max_by("home_m", "stop_no")).alias("tour_m"),
    )
    ordered_tours = OrderedGroups.per_key(
        tours, "fleet", [F.desc("handled"), "tour_m", "tour"]
    )
    assigned_stops = visits.join(
        ordered_tours.look_back(rank=sum_before(F.lit(1))).rows(), _TOUR_KEYS
    ).selectExpr(
        "shift_start",
        "depot_id",
        "rank % trucks + 1 AS truck_no",
        "rank DIV trucks + 1 AS turn",
        "tour_m",
        "stop_no",
        "station_id",
        "action",
        "bikes",
        "load_after",
        "leg_m",
    )
    out_of_range = _unassigned_stops(
        unserved, F.col("surplus"), "over out of range", "short out of range"
    )
    return union_by_name(
        assigned_stops, _unresolved_imbalances(demand, unresolved), out_of_range
    )


def _with_depots(imbalances: DataFrame, depots: DataFrame) -> DataFrame:
    """Add the id, fleet columns and distance ``home_m`` of each station's nearest in-range depot, or nulls if none."""
    fleet_columns = ["depot_id", "trucks", "truck_capacity", "range_m"]
    active_depots = depots.where(
        (F.col("trucks") > 0) & (F.col("truck_capacity") > 0)
    ).select(*fleet_columns, geo.point(F.col("lat"), F.col("lon")).alias("point"))
    max_range_m = active_depots.agg(F.greatest(F.max("range_m"), F.lit(0))).first()[0]
    distance = geo.distance_m(F.col("a.point"), F.col("b.point"))
    nearest_depots = (
        find_nearby_pairs(
            imbalances.select("station_id", "point").distinct(),
            active_depots,
            max_range_m / 2 + 1,
        )
        .where(2 * distance <= F.col("b.range_m"))
        .groupBy("a.station_id")
        .agg(
            F.min(
                F.struct(
                    distance.alias("home_m"), *[f"b.{name}" for name in fleet_columns]
                )
            ).alias("depot")
        )
        .select("station_id", "depot.*")
    )
    return imbalances.join(nearest_depots, "station_id", "left")


def _stop_columns() -> list[Column | str]:
    """Return the output columns for a tour stop."""
    tour_window = Window.partitionBy(*_TOUR_KEYS).orderBy("stop_no")
    return [
        "stop_no",
        "station_id",
        F.when(F.col("surplus") > 0, "pick up").otherwise("drop off").alias("action"),
        F.abs("surplus").alias("bikes"),
        F.sum("surplus").over(tour_window).alias("load_after"),
        F.coalesce(
            geo.distance_m(F.lag("point").over(tour_window), F.col("point")), "home_m"
        ).alias("leg_m"),
    ]


def _unresolved_imbalances(demand: DataFrame, unresolved: DataFrame) -> DataFrame:
    return union_by_name(
        _unassigned_stops(unresolved, F.col("surplus"), "still over", "still short"),
        _unassigned_stops(
            demand, F.col("beyond_docks"), "over beyond docks", "short beyond docks"
        ),
    )


def _unassigned_stops(
    imbalances: DataFrame, bikes: Column, surplus_label: str, deficit_label: str
) -> DataFrame:
    action = F.when(bikes > 0, surplus_label).otherwise(deficit_label)
    return imbalances.where(bikes != 0).select(
        "shift_start", "station_id", action.alias("action"), F.abs(bikes).alias("bikes")
    )
