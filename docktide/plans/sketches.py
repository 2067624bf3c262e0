"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.config import FENCE_MULTIPLIER
from docktide.functions.aggregates import total
from docktide.functions.clock import month_start
from docktide.operators.joins import skew_aware_join, restrict, union_by_name
from docktide.plans.flows import filter_trips_with_stations
from docktide.plans.gate import DURATION, has_required_keys, upper_fence
from docktide.storage.scratch import materialize

_ROUTE = ("start_station_id", "end_station_id")


def approx_duration_fences(
    raw_trips: DataFrame, accuracy: int = 4000, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return each file's approximate duration quartiles, upper outlier fence and exact count above the fence.

    The quartiles have a relative rank error of at most ``1 / accuracy``.
    """
    durations = raw_trips.where(
        has_required_keys() & F.col(DURATION).isNotNull()
    ).select("source_file", DURATION)
    quartiles = F.percentile_approx(DURATION, [0.25, 0.75], accuracy)
    fences = materialize(
        durations.groupBy("source_file")
        .agg(
            quartiles[0].cast("double").alias("q1"),
            quartiles[1].cast("double").alias("q3"),
        )
        .withColumn("upper_fence", upper_fence(multiplier))
    )
    return (
        skew_aware_join(durations, fences, "source_file")
        .groupBy(*fences.columns)
        .agg(
            F.count("*").alias("durations"),
            F.count_if(F.col(DURATION) > F.col("upper_fence")).alias("above_fence"),
        )
        .select("source_file", "durations", "q1", "q3", "upper_fence", "above_fence")
    )


def bike_sketches(trips: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of bike IDs per start station and month."""
    return (
        trips.dropna(subset=["start_station_id", "start_time", "bike_id"])
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            month_start(F.col("start_time")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("bike_id", log2_registers).alias("bikes"),
        )
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes per station-month, per station and per month from :func:`bike_sketches` output."""
    subtotals = sketches.groupingSets(
        [["station_id"], ["month_start"]], "station_id", "month_start"
    ).agg(F.sum("trips").alias("trips"), F.hll_union_agg("bikes").alias("bikes"))
    estimate = F.least(F.hll_sketch_estimate("bikes"), "trips")
    return union_by_name(sketches, subtotals).select(
        "station_id", "month_start", "trips", estimate.alias("approx_bikes")
    )


def estimate_busiest_routes(
    trips: DataFrame,
    top: int = 100,
    counters: int = 24_000,
    slack: float = 0.1,
    relative_error: float = 0.05,
) -> DataFrame:
    """Estimate the ``top`` routes by trip count, with each count accurate to within ``relative_error``.

    No omitted route exceeds the lowest-ranked result by more than the fraction ``slack`` plus two trips. Routes are
    hashed into shards, and a frequent-items sketch with a fixed number of ``counters`` finds each shard's heavy
    hitters in one pass. Candidates are counted exactly only if the sketch error bound is too wide, as happens with
    near-uniform traffic. If a busier route could still have been missed, the search is retried with more shards.
    """
    routes = filter_trips_with_stations(trips).select(*_ROUTE)
    counters = max(counters, 12 * top)
    rank_order = [F.desc("approx_trips"), *_ROUTE]
    # Smaller shards reduce the error, but the top routes of a larger network tolerate more absolute error.
    num_shards = math.ceil(2 * math.sqrt(trips.count() / counters)) or 1
    while True:
        sketches = _RouteSketches.of(routes, num_shards, 2 * top, counters)
        for candidates, error, max_omitted in sketches.nominees():
            top_routes = candidates.orderBy(*rank_order).limit(top)
            counts = [row.approx_trips for row in top_routes.collect()]
            lower_bound = min(counts, default=0) - error
            omission_limit = (
                max((1 + slack) * lower_bound + 2, 0) if len(counts) == top else 0
            )
            if (
                error <= min(relative_error, slack) * lower_bound
                and max_omitted <= omission_limit
            ):
                return top_routes.withColumn(
                    "route_rank", F.row_number().over(Window.orderBy(*rank_order))
                )
        num_shards *= (
            2 * math.ceil(max_omitted / omission_limit) if omission_limit else 8
        )


@dataclass(frozen=True)
class _RouteSketches:
    """Frequent-items sketch results: the trip count (``trips``) and top routes (``frequent``) per ``shard``."""

    routes: DataFrame
    shard: Column
    stored: DataFrame
    per_shard: int
    counters: int

    @classmethod
    def of(
        cls, routes: DataFrame, num_shards: int, per_shard: int, counters: int
    ) -> Self:
        shard = F.pmod(F.xxhash64(*_ROUTE), num_shards).alias("shard")
        top_k = F.call_function(
            "approx_top_k", F.concat_ws(" ", *_ROUTE), F.lit(per_shard), F.lit(counters)
        )
        sketches = materialize(
            routes.groupBy(shard).agg(
                F.count("*").alias("trips"), top_k.alias("frequent")
            )
        )
        return cls(routes, shard, sketches, per_shard, counters)

    def nominees(self) -> Iterator[tuple[DataFrame, float, float]]:
        """Yield candidate routes with estimated counts, then lazily with exact counts from a second pass.

        Each tuple holds the candidates, the maximum overcount and an upper bound on any omitted route's trip count.
        A sketch reports every item above twice its error, and that error is bounded in terms of the trips outside any
        set of its heavy hitters (Anderson et al., 2017). A full top-k list may also have truncated routes with counts
        up to its last estimate.
        """
        route_cols = [
            F.split("item", " ")[index].cast("bigint").alias(name)
            for index, name in enumerate(_ROUTE)
        ]
        estimates = self.stored.select(F.inline("frequent")).select(
            *route_cols, F.col("count").alias("approx_trips")
        )
        cutoff = F.zeroifnull(F.max(F.get("frequent", self.per_shard - 1)["count"]))
        max_shard_trips, max_cutoff = self.stored.agg(
            F.zeroifnull(F.max("trips")), cutoff
        ).first()
        error = (
            0
            if max_shard_trips <= self.counters
            else max_shard_trips / (self.counters / 3)
        )
        yield estimates, error, max(2 * error, max_cutoff)

        exact_counts = (
            restrict(self.routes, estimates.select(*_ROUTE)).groupBy(*_ROUTE).count()
        )
        exact_counts = materialize(
            exact_counts.withColumnRenamed("count", "approx_trips")
        )
        tail_bound = (
            2
            * (total("trips") - total("approx_trips"))
            / (self.counters / 3 - self.per_shard)
        )
        by_shard = union_by_name(
            self.stored, exact_counts.select(self.shard, "approx_trips")
        ).groupBy("shard")
        yield exact_counts, 0, by_shard.agg(
            F.greatest(tail_bound, cutoff).alias("bound")
        ).agg(F.max("bound")).first()[0]
