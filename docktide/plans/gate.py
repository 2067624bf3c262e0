"""Trip duration quality gate, which keeps false starts and unclosed rides out of the warehouse.

Outliers are detected per source file: a ride is clean if its duration is between a fixed minimum and that file's
upper IQR fence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.config import FENCE_MULTIPLIER, MIN_DURATION_SECONDS
from docktide.functions.aggregates import total
from docktide.functions.clock import duration_hours
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.joins import (
    find_new_rows,
    skew_aware_join,
    materialize_with_broadcast_check,
)
from docktide.operators.quantiles import exact_quantiles, value_counts
from docktide.schemas import DELIVERY_ORDER
from docktide.storage.scratch import materialize

DURATION = "trip_duration_seconds"


def has_required_keys() -> Column:
    """Return whether the trip id and both station ids are non-null. Other records are dropped before the gate."""
    return (
        F.col("trip_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
    )


def upper_fence(multiplier: float = FENCE_MULTIPLIER) -> Column:
    """Compute the upper IQR fence from the ``q1`` and ``q3`` columns."""
    return F.col("q3") + multiplier * (F.col("q3") - F.col("q1"))


def _duration_counts(raw_trips: DataFrame) -> DataFrame:
    return value_counts(raw_trips.where(has_required_keys()), DURATION, ["source_file"])


def _compute_fences(counts: DataFrame, multiplier: float) -> DataFrame:
    quartiles = exact_quantiles(counts, ["source_file"], q1=0.25, q3=0.75)
    return quartiles.select(
        "source_file", "q1", "q3", upper_fence(multiplier).alias("upper_fence")
    )


def duration_fences(
    raw_trips: DataFrame,
    min_duration: int = MIN_DURATION_SECONDS,
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return each file's exact quartiles, upper fence and row counts by validation outcome."""
    counts = _duration_counts(raw_trips)
    duration = F.col("value")
    fence = F.col("upper_fence")
    return (
        counts.join(_compute_fences(counts, multiplier), "source_file")
        .groupBy("source_file", "q1", "q3", "upper_fence")
        .agg(
            total("rows", where=duration.isNull()).alias("no_duration"),
            total("rows", where=duration < min_duration).alias("too_short"),
            total("rows", where=(duration >= min_duration) & (duration > fence)).alias(
                "too_long"
            ),
            total("rows", where=duration.between(min_duration, fence)).alias("clean"),
        )
    )


def apply_quality_gate(
    raw_trips: DataFrame,
    min_duration: int = MIN_DURATION_SECONDS,
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Drop records missing a required key and add ``upper_fence`` and ``is_clean`` (false for null durations)."""
    fences, can_broadcast = materialize_with_broadcast_check(
        _compute_fences(_duration_counts(raw_trips), multiplier).drop("q1", "q3")
    )
    is_clean = F.coalesce(
        F.col(DURATION).between(min_duration, F.col("upper_fence")), F.lit(False)
    )
    return skew_aware_join(
        raw_trips.where(has_required_keys()), fences, "source_file", small=can_broadcast
    ).withColumn("is_clean", is_clean)


def new_trips(
    incoming_trips: DataFrame, existing_trips: DataFrame
) -> tuple[DataFrame, int]:
    """Return the rows for a first-write-wins insert and their count: each new id's first row by file and line."""
    deduplicated = deduplicate_by_key(
        incoming_trips.where(F.col("trip_id").isNotNull()), ["trip_id"], DELIVERY_ORDER
    )
    return find_new_rows(deduplicated, existing_trips, "trip_id")


def duration_box_stats(
    raw_trips: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute box plot statistics for all unfiltered durations, in hours."""
    counts = materialize(
        value_counts(raw_trips.where(F.col(DURATION).isNotNull()), DURATION)
    )
    quartiles = exact_quantiles(counts, q1=0.25, median=0.5, q3=0.75).first()
    q1, median, q3 = (
        F.lit(quartiles[name]).cast("double") for name in ("q1", "median", "q3")
    )
    duration = F.col("value")
    within_fences = duration.between(
        q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
    )
    return counts.agg(
        total("rows").alias("durations"),
        duration_hours(q1).alias("q1_hours"),
        duration_hours(median).alias("median_hours"),
        duration_hours(q3).alias("q3_hours"),
        duration_hours(F.min(F.when(within_fences, duration))).alias(
            "lower_whisker_hours"
        ),
        duration_hours(F.max(F.when(within_fences, duration))).alias(
            "upper_whisker_hours"
        ),
        total("rows", where=~within_fences).alias("outliers"),
        duration_hours(F.max(duration)).alias("max_hours"),
    )
