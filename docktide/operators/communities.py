"""Louvain community detection on weighted graphs by multi-level modularity optimization (Blondel et al., 2008)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.aggregates import total
from docktide.operators.components import symmetrize_edges, relabel_edges
from docktide.operators.joins import (
    skew_aware_join,
    materialize_with_broadcast_check,
    union_by_name,
)
from docktide.storage.scratch import IterationStore, materialize, scratch_scope

# Synchronous updates can make two nodes swap communities forever, so only a fraction of nodes move per iteration.
_MOVE_FRACTION = 0.7


def detect_communities(
    nodes: DataFrame,
    edges: DataFrame,
    resolution: float = 1.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign a ``community`` to each ``node``, given undirected ``src, dst, weight`` edges.

    Nodes iteratively move to the neighbouring community with the highest modularity gain until the total gain of the
    remaining moves is at most ``tolerance``. Communities are then contracted to nodes and the process repeats. A final
    refinement on the original graph corrects early assignments, so the tolerance also holds for the original nodes. A
    higher ``resolution`` gives smaller communities. The result is deterministic.
    """
    with scratch_scope(nodes.sparkSession) as scope:
        # Zero-weight self-loops ensure that each node's current community is a candidate.
        self_loops = nodes.select(
            F.col("node").alias("src"),
            F.col("node").alias("dst"),
            F.lit(0).alias("weight"),
        )
        original_edges = level_edges = materialize(
            _merge_parallel_edges(union_by_name(symmetrize_edges(edges), self_loops))
        )
        optimizer = _ModularityOptimizer(
            original_edges.agg(F.sum("weight")).first()[0] or 1,
            resolution,
            tolerance,
            count(),
        )
        membership, membership_store, edge_store = (
            nodes.select("node", F.col("node").alias("community")),
            IterationStore(),
            IterationStore(),
        )
        while (level_membership := optimizer.local_moves(level_edges)) is not None:
            joined = skew_aware_join(
                membership, level_membership.toDF("community", "joined"), "community"
            )
            membership = membership_store.store(
                joined.select("node", F.col("joined").alias("community"))
            )
            level_edges = edge_store.store(
                _merge_parallel_edges(relabel_edges(level_edges, level_membership))
            )
        refined_membership = optimizer.local_moves(original_edges, membership)
        return scope.keep(
            membership if refined_membership is None else refined_membership
        )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


@dataclass(frozen=True)
class _ModularityOptimizer:
    total_weight: float
    resolution: float
    tolerance: float
    seeds: Iterator[int]

    def local_moves(
        self, edges: DataFrame, initial_membership: DataFrame | None = None
    ) -> DataFrame | None:
        """Move nodes until convergence and return ``node, community``, or None if already converged.

        Starts from ``initial_membership`` or from singleton communities. An iteration that does not improve modularity
        is rolled back and retried with half the move fraction. At least one node moves, and a single move always
        improves modularity, so every level terminates.
        """
        with scratch_scope(edges.sparkSession) as scope:
            state = edges.groupBy(F.col("src").alias("node")).agg(
                F.sum("weight").alias("degree")
            )
            state = (
                state.withColumn("community", F.col("node"))
                if initial_membership is None
                else state.join(initial_membership, "node")
            )
            state, can_broadcast = materialize_with_broadcast_check(state)
            trial_store, accepted_store = IterationStore(), IterationStore()
            accepted_choices, best_metrics, move_fraction, iterations = (
                None,
                {"modularity": -math.inf},
                _MOVE_FRACTION,
                0,
            )
            while True:
                choices, metrics = trial_store.store_observing(
                    self._choices(edges, state, can_broadcast),
                    modularity=total("modularity"),
                    possible=total("gain"),
                    keenest=F.max_by("node", F.struct("gain", "node")),
                )
                if metrics["modularity"] > best_metrics["modularity"] + 1e-12:
                    if metrics["possible"] <= self.tolerance:
                        return (
                            scope.keep(choices.select("node", "community"))
                            if iterations
                            else None
                        )
                    accepted_choices, best_metrics, trial_store, accepted_store = (
                        choices,
                        metrics,
                        accepted_store,
                        trial_store,
                    )
                else:
                    move_fraction /= 2
                state, iterations = (
                    self._moved(
                        accepted_choices, move_fraction, best_metrics["keenest"]
                    ),
                    iterations + 1,
                )

    def _moved(
        self, choices: DataFrame, move_fraction: float, max_gain_node: int
    ) -> DataFrame:
        is_sampled = F.pmod(
            F.xxhash64("node", F.lit(next(self.seeds))), 1 << 32
        ) < move_fraction * (1 << 32)
        return choices.withColumn(
            "community",
            F.when(
                is_sampled | (F.col("node") == max_gain_node), F.col("best")
            ).otherwise(F.col("community")),
        )

    def _choices(
        self, edges: DataFrame, state: DataFrame, can_broadcast: bool
    ) -> DataFrame:
        """Compute each node's ``modularity`` contribution, ``best`` community and ``gain`` if only that node moves."""
        neighbours = state.select(
            F.col("node").alias("dst"), F.col("community").alias("option")
        )
        community_degrees = state.groupBy(F.col("community").alias("option")).agg(
            F.sum("degree").alias("option_degree")
        )
        is_self_loop = F.col("src") == F.col("dst")
        candidates = (
            skew_aware_join(edges, neighbours, "dst", small=can_broadcast)
            .groupBy(F.col("src").alias("node"), "option")
            .agg(
                total("weight", where=~is_self_loop).alias("pull"),
                total("weight", where=is_self_loop).alias("loop"),
            )
        )
        candidates = skew_aware_join(
            candidates, community_degrees, "option", small=can_broadcast
        )
        candidates = skew_aware_join(
            candidates,
            state.select("node", "degree", "community"),
            "node",
            small=can_broadcast,
        )
        is_current = F.col("option") == F.col("community")
        degree = F.col("degree")
        penalty = self.resolution / self.total_weight * degree
        score = F.col("pull") - penalty * (
            F.col("option_degree") - F.when(is_current, degree).otherwise(0)
        )
        contribution = F.col("pull") + F.col("loop") - penalty * F.col("option_degree")
        return candidates.groupBy("node", "degree", "community").agg(
            F.max_by("option", F.struct(score, is_current, "option")).alias("best"),
            (
                2 * (F.max(score) - total(score, where=is_current)) / self.total_weight
            ).alias("gain"),
            (total(contribution, where=is_current) / self.total_weight).alias(
                "modularity"
            ),
        )
