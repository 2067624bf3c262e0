"""Proximity joins and clustering that use a 3D grid index to avoid all-pairs comparisons."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import geo
from docktide.operators.components import connected_components
from docktide.operators.joins import skew_aware_join, union_by_name
from docktide.storage.scratch import materialize

# Boxes with at most this many points are split directly into individual points.
_SMALL_BOX_POINTS = 16


def cube(point: Column, side_m: float, shift: float = 0.0) -> Column:
    """Return the index of the cube containing ``point``, in a grid offset by ``shift`` side lengths on each axis."""
    return F.array(*[F.floor(point[axis] / side_m + shift) for axis in geo.AXES])


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    max_distance_m: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Return row pairs, as structs ``a`` and ``b``, whose ``point`` columns are at most ``max_distance_m`` apart.

    Cubes are twice as wide as the maximum distance, so all of a point's neighbours lie in the eight cubes around
    its nearest grid corner. Rows must also match on ``join_keys``.
    """
    side_m = 2.0 * max_distance_m
    corner = [F.floor(F.col("a.point")[axis] / side_m + 0.5) for axis in geo.AXES]
    neighbour_cubes = [
        F.array(corner[0] - x, corner[1] - y, corner[2] - z)
        for x in (0, 1)
        for y in (0, 1)
        for z in (0, 1)
    ]
    exploded_left = left.select(*join_keys, F.struct("*").alias("a")).withColumn(
        "cube", F.explode(F.array(*neighbour_cubes))
    )
    binned_right = right.select(
        *join_keys, F.struct("*").alias("b"), cube(F.col("point"), side_m).alias("cube")
    )
    pairs = skew_aware_join(
        exploded_left, binned_right, [*join_keys, "cube"], "inner"
    ).drop("cube")
    return pairs.where(
        geo.great_circle_distance(F.col("a.point"), F.col("b.point")) <= max_distance_m
    )


def single_linkage_clusters(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign a ``cluster`` to each ``id, point`` row by transitively linking points closer than ``radius_m``.

    Cubes are small enough that all points in a cube are neighbours, so a dense location becomes a single node and
    its points are never compared with each other. Only connectivity between nearby cubes needs to be checked.
    """
    side_m = 0.999 * radius_m / math.sqrt(3)
    binned_points = materialize(points.withColumn("box", cube(F.col("point"), side_m)))
    cubes = materialize(_summarize_boxes(binned_points, "box"))
    edges = _find_connected_cubes(binned_points, cubes, radius_m, side_m)
    clusters = connected_components(
        cubes.select("box", F.col("id").alias("node")), edges
    )
    return skew_aware_join(binned_points, materialize(clusters), "box").select(
        "id", F.col("component").alias("cluster")
    )


def _summarize_boxes(binned_points: DataFrame, *keys: str) -> DataFrame:
    """Return each box's point count, a representative point, and a ``spread`` bounding its distance to the others."""
    extent = [F.max(f"point.{axis}") - F.min(f"point.{axis}") for axis in geo.AXES]
    return binned_points.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.min("id").alias("id"),
        F.min_by("point", "id").alias("point"),
        (1.001 * geo.length(*extent)).alias("spread"),
    )


def _find_connected_cubes(
    binned_points: DataFrame, cubes: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Return ``src, dst`` edges between cubes that have a pair of points closer than ``radius_m``.

    Representative points resolve most pairs: they are either within the radius, or too far apart even allowing for
    each box's ``spread``. Unresolved boxes are subdivided and checked again. Boxes with zero spread always resolve,
    so the loop terminates.
    """
    pairs = (
        find_nearby_pairs(cubes, cubes, 3 * radius_m)
        .withColumns({"src": F.col("a.id"), "dst": F.col("b.id")})
        .where(F.col("src") < F.col("dst"))
    )
    distance = geo.great_circle_distance(F.col("a.point"), F.col("b.point"))
    boxes, edges = cubes, []
    while True:
        candidates = materialize(
            pairs.where(
                distance - F.col("a.spread") - F.col("b.spread") < radius_m
            ).select(
                "src",
                "dst",
                F.col("a.box").alias("a_box"),
                F.col("b.box").alias("b_box"),
                distance.alias("apart"),
            )
        )
        edges.append(
            candidates.where(F.col("apart") < radius_m).select("src", "dst").distinct()
        )
        pairs = candidates.join(edges[-1], ["src", "dst"], "left_anti")
        if pairs.isEmpty():
            return union_by_name(*edges)

        side_m /= 2
        unresolved_boxes = pairs.select(
            F.explode(F.array("a_box", "b_box")).alias("box")
        ).distinct()
        boxes_to_split = materialize(
            boxes.join(unresolved_boxes, "box", "left_semi").select("box", "size")
        )
        child_box_key = F.when(
            F.col("size") <= _SMALL_BOX_POINTS, F.array("id")
        ).otherwise(cube(F.col("point"), side_m))
        binned_points = materialize(
            skew_aware_join(binned_points, boxes_to_split, "box", "inner").select(
                "id", "point", F.col("box").alias("of"), child_box_key.alias("box")
            )
        )
        boxes = materialize(_summarize_boxes(binned_points, "of", "box"))
        for endpoint in ("a", "b"):
            child_boxes = boxes.select(
                F.col("of").alias(f"{endpoint}_box"),
                F.struct("box", "point", "spread").alias(endpoint),
            )
            pairs = pairs.join(child_boxes, f"{endpoint}_box")
