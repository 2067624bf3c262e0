"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    materialize_with_broadcast_check,
)
from docktide.storage.scratch import IterationStore


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``src, dst`` edge in both directions, preserving its other columns."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


def relabel_edges(
    edges: DataFrame, labels: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Replace both endpoints of each edge with their labels. ``labels`` has two columns: the node and its label."""
    can_broadcast = fits_broadcast(labels) if can_broadcast is None else can_broadcast
    for endpoint in ("src", "dst"):
        edges = (
            skew_aware_join(
                edges, labels.toDF(endpoint, "label"), endpoint, small=can_broadcast
            )
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID to ``nodes`` (keyed by ``node``). Nodes share an ID if and only if they are connected.

    In each iteration, every node merges into the neighbour (including itself) with the smallest reseeded hash. This
    removes a constant fraction of the nodes regardless of topology, so even a long chain needs only a
    logarithmic number of iterations.
    """
    mappings, edge_store = [], IterationStore()
    edges = edge_store.store(
        edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    )
    while not edges.isEmpty():
        candidates = symmetrize_edges(edges).select(
            "src", F.explode(F.array("src", "dst")).alias("choice")
        )
        representative = F.min_by("choice", F.xxhash64("choice", F.lit(len(mappings))))
        mappings.append(
            materialize_with_broadcast_check(
                candidates.groupBy(F.col("src").alias("node")).agg(
                    representative.alias("component")
                )
            )
        )
        contracted_edges = relabel_edges(edges, *mappings[-1]).where(
            F.col("src") != F.col("dst")
        )
        canonical_edges = contracted_edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges = edge_store.store(canonical_edges.distinct())

    labelled = nodes.withColumn("component", F.col("node"))
    for mapping, can_broadcast in mappings:
        labelled = skew_aware_join(
            labelled,
            mapping.toDF("component", "merged_into"),
            "component",
            small=can_broadcast,
        )
        labelled = labelled.withColumn(
            "component", F.coalesce("merged_into", "component")
        ).drop("merged_into")
    return labelled
