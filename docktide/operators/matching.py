"""Greedy nearest-first bipartite matching of two sets of points.

The result is equivalent to sorting all candidate pairs by distance, left id and right id, and accepting each pair
whose members are both still unmatched. No candidate pair crosses a *region* boundary, so each region is matched
independently by one task, using memory linear in its size.

A region too large for one task is first reduced by distributed matching. Mutual nearest neighbours are always
accepted, so all such pairs are matched at once, repeating until the remainder splits into smaller regions. In this
phase, members with identical coordinates form a *site*: a queue ordered by id. Candidates are generated between
sites, so co-located members add no extra pairs, and two queues are zipped together in one step.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from docktide import schemas
from docktide.functions import geo
from docktide.operators import neighbour_chain
from docktide.operators.components import connected_components
from docktide.operators.joins import skew_aware_join, materialize_with_broadcast_check
from docktide.operators.neighbour_chain import match_by_neighbour_chain
from docktide.operators.proximity import cube, find_nearby_pairs
from docktide.operators.sequences import with_position
from docktide.storage.batches import AppendTable
from docktide.storage.scratch import (
    IterationStore,
    materialize,
    create_scratch_dir,
    scratch_scope,
)

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(neighbour_chain)

_OTHER_SIDE = {"left": "right", "right": "left"}

# Number of mutual nearest-neighbour iterations to run before recomputing the regions.
_STEPS_PER_SPLIT = 4


def match_nearest_pairs(
    members: DataFrame,
    group_col: str,
    max_distance_m: int,
    crowd_pairs: int = 100_000,
    task_members: int = 20_000,
) -> DataFrame:
    """Match ``members`` within each group that are at most ``max_distance_m`` apart, rounded to whole metres.

    ``members`` has ``id``, ``point`` and ``is_left``; the result has ``left_id``, ``right_id`` and ``distance_m``.
    The last two parameters only affect performance. ``task_members`` is the maximum region size for a single task.
    If a neighbourhood in a larger region would exceed ``crowd_pairs`` candidates, shorter distances are matched first.
    """
    spark = members.sparkSession
    columns = [group_col, "id", "point", "is_left"]
    pair_fields = dict.fromkeys(("left_id", "right_id", "distance_m"), LongType())
    pairs = AppendTable(
        spark,
        create_scratch_dir(spark),
        schemas.extend_schema(StructType([members.schema[group_col]]), **pair_fields),
    )
    with scratch_scope(spark):
        unmatched_store = IterationStore()
        unmatched = unmatched_store.store(
            _match_small_regions(
                members.select(*columns),
                [group_col],
                pairs,
                max_distance_m,
                task_members,
            )
        )
        while not unmatched.isEmpty():
            with scratch_scope(spark):
                regions = _with_regions(unmatched, group_col, max_distance_m)
                remaining = _match_small_regions(
                    regions, [group_col, "region"], pairs, max_distance_m, task_members
                ).select(*columns)
                if not remaining.isEmpty():
                    remaining = _run_mutual_matching(
                        remaining, group_col, pairs, max_distance_m, crowd_pairs
                    )
                unmatched = unmatched_store.store(remaining)
    return pairs.read().drop("batch_id")


def _match_small_regions(
    members: DataFrame,
    region_keys: list[str],
    pairs: AppendTable,
    max_distance_m: int,
    max_members: int,
) -> DataFrame:
    """Append matches for regions of up to ``max_members`` to ``pairs``, and return the members of larger regions."""
    axes = geo.AXES

    def match_region(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("id")
        ids = sorted_table["id"].to_numpy()
        is_left = sorted_table["is_left"].to_numpy()
        points = np.column_stack([sorted_table[axis].to_numpy() for axis in axes])
        left_idx, right_idx, distances_m = (
            np.array(
                match_by_neighbour_chain(
                    points[is_left], points[~is_left], max_distance_m
                ),
                int,
            )
            .reshape(-1, 3)
            .T
        )
        matches = {
            "left_id": ids[is_left][left_idx],
            "right_id": ids[~is_left][right_idx],
            "distance_m": distances_m,
        }
        return pa.table(
            {region_keys[0]: table[region_keys[0]][: len(left_idx)], **matches}
        )

    counted_members = skew_aware_join(
        members, materialize(members.groupBy(*region_keys).count()), region_keys
    )
    small_regions = counted_members.where(F.col("count") <= max_members).select(
        *region_keys, F.col("id").cast("long"), "is_left", "point.*"
    )
    # This stage is compute-heavy despite its small input, so partitions must not be coalesced by size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs.append(
        small_regions.repartition(num_partitions, *region_keys)
        .groupBy(*region_keys)
        .applyInArrow(match_region, pairs.schema)
    )
    return counted_members.where(F.col("count") > max_members).drop("count")


def _with_regions(members: DataFrame, group_col: str, max_distance_m: int) -> DataFrame:
    """Add ``region``, the connected component formed by linking left and right members in the same or adjacent cubes."""
    node_keys = [group_col, "cube", "is_left"]
    binned_members = members.withColumn(
        "cube", cube(F.col("point"), max_distance_m + 1)
    )
    nodes = materialize(
        binned_members.select(*node_keys)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    neighbour_cubes = [
        F.array(*[F.col("cube")[i] + offset[i] for i in range(3)])
        for offset in product((-1, 0, 1), repeat=3)
    ]
    left_nodes = nodes.where("is_left").select(
        group_col,
        F.explode(F.array(*neighbour_cubes)).alias("cube"),
        F.col("node").alias("src"),
    )
    edges = left_nodes.join(
        nodes.where(~F.col("is_left")).withColumnRenamed("node", "dst"),
        [group_col, "cube"],
    )
    regions = connected_components(nodes, edges).select(
        *node_keys, F.col("component").alias("region")
    )
    return materialize(skew_aware_join(binned_members, materialize(regions), node_keys))


def _run_mutual_matching(
    members: DataFrame,
    group_col: str,
    pairs: AppendTable,
    max_distance_m: int,
    crowd_pairs: int,
) -> DataFrame:
    """Append mutual nearest neighbours to ``pairs`` for a few iterations, and return members that may still match."""
    site_keys = [group_col, "is_left", "point"]
    indexed_members = with_position(members, [*site_keys, "id"], "ticket")
    sites, broadcast_sites = materialize_with_broadcast_check(
        indexed_members.groupBy(*site_keys).agg(F.min("ticket").alias("site"))
    )
    unmatched_store = IterationStore()
    candidate_store = IterationStore()
    iteration = 0
    unmatched = unmatched_store.store(
        skew_aware_join(indexed_members, sites, site_keys, small=broadcast_sites)
    )
    for radius_m in _compute_search_radii(
        sites, group_col, max_distance_m, crowd_pairs
    ):
        candidates = _find_candidate_pairs(
            sites.join(unmatched.select("site").distinct(), "site", "left_semi"),
            group_col,
            radius_m,
        )
        while not (
            candidates := candidate_store.store(
                _with_queue_heads(candidates, unmatched, broadcast_sites)
            )
        ).isEmpty():
            if (iteration := iteration + 1) > _STEPS_PER_SPLIT:
                return unmatched.select(*members.columns)
            matches = materialize(
                _zip_queues(
                    _find_mutual_nearest(candidates),
                    unmatched,
                    group_col,
                    broadcast_sites,
                )
            )
            pairs.append(matches)
            matched_positions = matches.select(
                F.explode(F.array("left_ticket", "right_ticket")).alias("ticket")
            )
            unmatched = unmatched_store.store(
                unmatched.join(matched_positions, "ticket", "left_anti")
            )
    return members.limit(0)


def _compute_search_radii(
    sites: DataFrame, group_col: str, max_distance_m: int, crowd_pairs: int
) -> list[int]:
    """Return increasing radii up to ``max_distance_m``, starting where no neighbourhood exceeds ``crowd_pairs``."""
    pair_count = F.count_if("is_left") * F.count_if(~F.col("is_left"))
    radii = [max_distance_m]
    while radii[0] > 0:
        pairs_per_cube = sites.groupBy(
            group_col, cube(F.col("point"), 2.0 * radii[0])
        ).agg(pair_count.alias("pairs"))
        if pairs_per_cube.where(F.col("pairs") > crowd_pairs).isEmpty():
            break
        radii.insert(0, radii[0] // 4)
    return radii


def _find_candidate_pairs(sites: DataFrame, group_col: str, radius_m: int) -> DataFrame:
    nearby_pairs = find_nearby_pairs(
        sites.where("is_left"),
        sites.where(~F.col("is_left")),
        radius_m + 1,
        [group_col],
    )
    return nearby_pairs.select(
        F.col("a.site").alias("left_site"),
        F.col("b.site").alias("right_site"),
        geo.distance_m(F.col("a.point"), F.col("b.point")).alias("distance_m"),
    ).where(F.col("distance_m") <= radius_m)


def _with_queue_heads(
    candidates: DataFrame, unmatched: DataFrame, broadcast_sites: bool
) -> DataFrame:
    """Add the id and position of each site's first unmatched member, dropping candidates where a site has none."""
    heads = unmatched.groupBy("site").agg(F.min("id"), F.min("ticket"))
    candidates = candidates.select("left_site", "right_site", "distance_m")
    for side in _OTHER_SIDE:
        side_heads = heads.toDF(f"{side}_site", f"{side}_head", f"{side}_head_ticket")
        candidates = skew_aware_join(
            candidates, side_heads, f"{side}_site", "inner", broadcast_sites
        )
    return candidates


def _find_mutual_nearest(candidates: DataFrame) -> DataFrame:
    """Return the pairs of sites that are mutual nearest neighbours.

    Each side's ``rival`` column holds the lowest unmatched id of another equidistant site on that side. Members
    from that id onwards are deferred, because ties are broken by lowest id.
    """
    nearest_by_side = []
    for side, other_side in _OTHER_SIDE.items():
        window = Window.partitionBy(f"{side}_site").orderBy(
            "distance_m", f"{other_side}_head"
        )
        # Spark also applies this rank limit before the shuffle, so no task sorts all of a site's candidates.
        top_two = candidates.withColumn("choice", F.row_number().over(window)).where(
            F.col("choice") <= 2
        )
        is_tied = F.lead("distance_m").over(window) == F.col("distance_m")
        with_tiebreaker = top_two.withColumn(
            f"{other_side}_rival",
            F.when(is_tied, F.lead(f"{other_side}_head").over(window)),
        )
        nearest_by_side.append(
            with_tiebreaker.where(F.col("choice") == 1).drop("choice")
        )
    return nearest_by_side[0].join(nearest_by_side[1], candidates.columns)


def _zip_queues(
    mutual_pairs: DataFrame, unmatched: DataFrame, group_col: str, broadcast_sites: bool
) -> DataFrame:
    """Pair the unmatched members of each site pair by queue position, stopping at either side's ``rival`` id."""
    left_members = unmatched.select(group_col, "site", "id", "ticket").toDF(
        group_col, "left_site", "left_id", "left_ticket"
    )
    right_members = unmatched.select("site", "id", "ticket").toDF(
        "right_site", "right_id", "right_ticket"
    )
    matches = (
        skew_aware_join(
            left_members, mutual_pairs, "left_site", "inner", broadcast_sites
        )
        .withColumn(
            "right_ticket",
            F.col("right_head_ticket")
            + F.col("left_ticket")
            - F.col("left_head_ticket"),
        )
        .join(right_members, ["right_site", "right_ticket"])
    )
    for side in _OTHER_SIDE:
        matches = matches.where(
            F.coalesce(F.col(f"{side}_id") < F.col(f"{side}_rival"), F.lit(True))
        )
    return matches
