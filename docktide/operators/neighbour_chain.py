"""Exact greedy nearest-first matching of one region in a single task, without materializing candidate pairs."""

import numpy as np

from docktide.functions.geo import EARTH_RADIUS_M


def match_by_neighbour_chain(
    left: np.ndarray, right: np.ndarray, max_distance_m: int
) -> list[tuple[int, int, int]]:
    """Return ``(left index, right index, distance in whole metres)`` for each matched pair.

    Both arrays must hold ``x, y, z`` rows sorted by id. The nearest-neighbour chain starts at any point and repeatedly
    moves to the nearest unmatched point on the other side. Each step is a better candidate than the last, so the
    chain ends at mutual nearest neighbours, which are guaranteed to match.
    """
    coords = (left.T.copy(), right.T.copy())
    pairs = []
    for start_idx in range(len(left)):
        chain = [start_idx] if np.isfinite(coords[0][0, start_idx]) else []
        while chain:
            side = (len(chain) - 1) % 2
            nearest_idx, distance_m = _find_nearest(
                coords[side][:, chain[-1]], coords[1 - side], max_distance_m
            )
            if nearest_idx is None:
                chain.pop()
            elif chain[-2:-1] == [nearest_idx]:
                matched = (chain.pop(), chain.pop())
                pairs.append((matched[side], matched[1 - side], distance_m))
                # Set x to infinity to exclude matched points from later searches.
                coords[0][0, matched[side]] = coords[1][0, matched[1 - side]] = np.inf
            else:
                chain.append(nearest_idx)
    return pairs


def _find_nearest(
    point: np.ndarray, candidates: np.ndarray, max_distance_m: int
) -> tuple[int, int] | tuple[None, None]:
    squared_distances = np.square(candidates - point[:, None]).sum(axis=0)
    nearby_idx = np.flatnonzero(squared_distances <= (max_distance_m + 1) ** 2)
    distances_m = np.floor(
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(squared_distances[nearby_idx]) / (2 * EARTH_RADIUS_M))
        + 0.5
    )
    if distances_m.min(initial=np.inf) > max_distance_m:
        return None, None
    return int(nearby_idx[distances_m.argmin()]), int(distances_m.min())
