"""Vehicle routing heuristic that runs in a single task on a territory of a few hundred stations.

A tour is a list of ``(station index, bikes)`` stops, where ``bikes`` is positive for pickups and negative for
drop-offs. Every tour starts and ends with an empty truck.
"""

from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np

from docktide.functions.geo import EARTH_RADIUS_M

Tour = list[tuple[int, int]]


@dataclass(frozen=True)
class TruckLimits:
    """Capacity, stop count and distance constraints for one crew's tour before a shift."""

    bikes: int = 40
    max_stops: int = 12
    max_leg_m: int = 8000
    range_m: float = np.inf


def distance_matrix_m(points: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances of ``x, y, z`` rows, rounded up to never underestimate tour length."""
    chords = np.linalg.norm(points[:, None] - points[None, :], axis=2)
    return np.ceil(
        2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_M), 1))
    )


def plan_tours(
    surplus: np.ndarray,
    distances_m: np.ndarray,
    limits: TruckLimits,
    home_m: np.ndarray | int = 0,
) -> tuple[list[Tour], np.ndarray]:
    """Return tours that move bikes from positive to negative ``surplus``, and the remaining surplus per station.

    ``home_m`` is each station's distance from the depot. The legs from and to the depot count towards the range.
    """
    surplus, home_m = surplus.copy(), np.broadcast_to(home_m, len(surplus))
    distances_m = np.where(distances_m <= limits.max_leg_m, distances_m, np.inf)
    in_range = home_m[:, None] + distances_m + home_m <= limits.range_m
    tours = []
    while True:
        nearest_dropoff_m = np.where(
            np.outer(surplus > 0, surplus < 0) & in_range, distances_m, np.inf
        ).min(axis=1)
        if np.isinf(nearest_dropoff_m.min()):
            return tours, surplus
        initial_tour = _nearest_neighbour_tour(
            int(nearest_dropoff_m.argmin()), surplus.copy(), distances_m, home_m, limits
        )
        tour = _drop_undelivered_pickups(initial_tour)
        for station, bikes in tour:
            surplus[station] -= bikes
        tours.append(_apply_two_opt(tour, distances_m, home_m, limits))


def _nearest_neighbour_tour(
    station: int,
    surplus: np.ndarray,
    distances_m: np.ndarray,
    home_m: np.ndarray,
    limits: TruckLimits,
) -> Tour:
    tour, load, driven_m = [], 0, home_m[station]
    while True:
        bikes = int(np.clip(surplus[station], -load, limits.bikes - load))
        tour.append((station, bikes))
        surplus[station] -= bikes
        load += bikes
        # The second stop must be a drop-off so that every tour delivers bikes. The last allowed stop must be one too.
        can_load = load < limits.bikes and 1 < len(tour) < limits.max_stops - 1
        is_candidate = ((surplus < 0) & (load > 0)) | ((surplus > 0) & can_load)
        next_leg_m = np.where(
            is_candidate & (driven_m + distances_m[station] + home_m <= limits.range_m),
            distances_m[station],
            np.inf,
        )
        if len(tour) >= max(limits.max_stops, 2) or np.isinf(next_leg_m.min()):
            return tour
        station = int(next_leg_m.argmin())
        driven_m = driven_m + next_leg_m.min()


def _drop_undelivered_pickups(tour: Tour) -> Tour:
    """Remove undelivered bikes from the tour's pickups, latest first, so the truck ends empty."""
    undelivered = sum(bikes for _, bikes in tour)
    stops = []
    for station, bikes in reversed(tour):
        reduction = min(undelivered, max(bikes, 0))
        undelivered -= reduction
        if bikes != reduction:
            stops.append((station, bikes - reduction))
    return stops[::-1]


def _apply_two_opt(
    tour: Tour, distances_m: np.ndarray, home_m: np.ndarray, limits: TruckLimits
) -> Tour:
    """Apply 2-opt: reverse segments while doing so shortens the tour and keeps the load between zero and capacity."""

    def tour_length(stops: Tour) -> float:
        legs_m = sum(distances_m[src, dst] for (src, _), (dst, _) in pairwise(stops))
        return home_m[stops[0][0]] + legs_m + home_m[stops[-1][0]]

    def is_feasible(stops: Tour) -> bool:
        return all(
            0 <= load <= limits.bikes
            for load in accumulate(bikes for _, bikes in stops)
        )

    while True:
        candidates = (
            tour[:i] + tour[i : j + 1][::-1] + tour[j + 1 :]
            for i, j in combinations(range(len(tour)), 2)
        )
        best = min(filter(is_feasible, candidates), key=tour_length, default=tour)
        if tour_length(best) >= tour_length(tour) or tour_length(best) > limits.range_m:
            return tour
        tour = best
