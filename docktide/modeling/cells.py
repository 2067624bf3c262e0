"""Bin training rows and aggregate them into weighted cells for tree training.

Trees only compare values against thresholds, so rows with the same bin for every feature are aggregated into one cell.
Its weight is the row count and its label is the mean label, which preserves the squared-error gain of every split.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.storage.scratch import materialize


@dataclass(frozen=True)
class BinnedRows:
    """Materialized cells that can be reused across fits. ``totals`` holds each label's sum and count per cell."""

    thresholds: dict[str, list[float]]
    totals: DataFrame

    def cells(self, features: Sequence[str], label: str) -> DataFrame:
        """Return cells as in :func:`aggregate_weighted_cells`, merging those that differ only in omitted features."""
        bin_cols = [f"{name}_bin" for name in features]
        totals = self.totals
        sum_col = f"{label}_sum"
        count_col = f"{label}_count"
        if set(features) != set(self.thresholds):
            sums = [F.sum(name).alias(name) for name in (sum_col, count_col, "weight")]
            totals = materialize(totals.groupBy(*bin_cols).agg(*sums))
        return totals.select(
            *bin_cols, F.try_divide(sum_col, count_col).alias("label"), "weight"
        )


def bin_rows(
    df: DataFrame, features: Sequence[str], labels: Sequence[str], max_bins: int
) -> BinnedRows:
    """Bin ``df`` using :func:`find_split_thresholds` and materialize its cells. Empty input becomes a row of zeros."""
    df = zero_row_if_empty(df, *features, *labels)
    thresholds = find_split_thresholds(df, features, max_bins)
    sums = [
        F.sum(F.col(label).cast("double")).alias(f"{label}_sum") for label in labels
    ]
    counts = [F.count(label).alias(f"{label}_count") for label in labels]
    bucketizer = build_bucketizer(thresholds)
    cells = bucketizer.transform(df).groupBy(*bucketizer.getOutputCols())
    return BinnedRows(
        thresholds, materialize(cells.agg(*sums, *counts, F.count("*").alias("weight")))
    )


def zero_row_if_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``df``, or a single row of zeros if it is empty."""
    return (
        df.sparkSession.range(1).select(*[F.lit(0.0).alias(name) for name in columns])
        if df.isEmpty()
        else df
    )


def find_split_thresholds(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Find the midpoints that split each feature into at most ``max_bins`` bins of roughly equal frequency.

    A feature with at most ``max_bins`` distinct values gets one bin per value. When a frequent value spans several
    quantiles, the unused bins are reallocated to the values after it.
    """
    values = F.array(*[F.col(name).cast("double") for name in features])
    counts = (
        df.select(F.posexplode(values).alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    window = Window.partitionBy("feature").orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mid_rank = F.sum("count").over(window) - F.col("count") / 2
    target_bin = F.ceil(mid_rank * max_bins / F.sum("count").over(full_window)) - 1
    candidates = counts.withColumns(
        {
            "threshold": (F.lag("value").over(window) + F.col("value")) / 2,
            "backlog": target_bin - (F.row_number().over(window) - 1),
            "few": F.count("*").over(full_window) <= max_bins,
        }
    ).where(F.col("threshold").isNotNull())
    min_backlog = F.least(
        F.min("backlog").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    splits = (
        candidates.withColumn(
            "is_cut", F.col("few") | (F.col("backlog") >= min_backlog)
        )
        .where("is_cut")
        .collect()
    )
    return {
        name: sorted(
            split.threshold for split in splits if features[split.feature] == name
        )
        for name in features
    }


def build_bucketizer(thresholds: dict[str, list[float]]) -> Bucketizer:
    """Build a Bucketizer that adds ``<feature>_bin``, the number of thresholds below the value.

    A value equal to a threshold falls in the lower bin.
    """
    inner_edges = [
        [math.nextafter(split, math.inf) for split in splits]
        for splits in thresholds.values()
    ]
    # Bucketizer requires at least two bins, so a constant feature gets an empty second bin.
    return Bucketizer(
        splitsArray=[
            [-math.inf, *(edges or [sys.float_info.max]), math.inf]
            for edges in inner_edges
        ],
        inputCols=list(thresholds),
        outputCols=[f"{name}_bin" for name in thresholds],
    )


def bin_index(value: Column, thresholds: Sequence[float]) -> Column:
    """Return a binary search expression for the bin that :func:`build_bucketizer` would assign to ``value``."""
    edges = F.lit([*thresholds, math.inf])
    strides = F.lit([2**power for power in range(len(thresholds).bit_length(), -1, -1)])

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(edges, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)


def aggregate_weighted_cells(
    df: DataFrame, bucketizer: Bucketizer, label: str
) -> DataFrame:
    """Return one row per observed combination of bins, with the mean ``label`` and the row count as ``weight``."""
    cells = bucketizer.transform(df).groupBy(*bucketizer.getOutputCols())
    return cells.agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
