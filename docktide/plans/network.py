"""Graph analysis of the station network, with edges defined by trips or by walking distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.aggregates import total, totals
from docktide.operators.communities import detect_communities
from docktide.operators.components import symmetrize_edges, relabel_edges
from docktide.operators.joins import fits_broadcast, skew_aware_join, union_by_name
from docktide.operators.proximity import single_linkage_clusters
from docktide.plans.flows import net_flow, filter_trips_with_stations, explode_trip_legs
from docktide.plans.station_dimension import stations_with_coordinates
from docktide.storage.scratch import IterationStore, materialize

_STEPS_PER_CONVERGENCE_CHECK = 6


def _build_route_graph(trips: DataFrame) -> DataFrame:
    """Build directed edges ``src, dst`` with the trip count as ``weight``."""
    edge_keys = [
        F.col("start_station_id").alias("src"),
        F.col("end_station_id").alias("dst"),
    ]
    return materialize(trips.groupBy(*edge_keys).agg(F.count("*").alias("weight")))


def station_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each station's long-run share of bikes with weighted PageRank, to within a relative ``tolerance``.

    With probability ``damping`` a bike follows one of its station's departing trips; otherwise, or if there
    is none, it restarts at a random station. The shares are proportional to the solution of ``visits = 1 + inflow``.
    Once an iteration changes no station's visits by more than e, the relative error of each is at most e.
    """
    routes = _build_route_graph(filter_trips_with_stations(trips))
    endpoints = union_by_name(
        routes.select(
            F.col("src").alias("station_id"), F.col("weight").alias("departures")
        ),
        routes.select(
            F.col("dst").alias("station_id"), F.col("weight").alias("arrivals")
        ),
    )
    stations = materialize(
        endpoints.groupBy("station_id").agg(*totals("departures", "arrivals"))
    )
    can_broadcast = fits_broadcast(stations)
    origins = stations.withColumnRenamed("station_id", "src")
    transition_prob = (damping * F.col("weight") / F.col("departures")).alias("chance")
    # An extra self-loop per station passes its restart probability and previous value into the same aggregation.
    restart_prob = (
        F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0).alias("restart")
    )
    transitions = materialize(
        union_by_name(
            skew_aware_join(routes, origins, "src", small=can_broadcast).select(
                "src", "dst", transition_prob
            ),
            origins.select("src", F.col("src").alias("dst"), restart_prob),
        )
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        flows = skew_aware_join(
            transitions, state.select("src", "visits"), "src", small=can_broadcast
        )
        return flows.groupBy(F.col("dst").alias("src")).agg(
            (1 + total(F.col("chance") * F.col("visits"))).alias("visits"),
            total("visits", where=F.col("restart").isNotNull()).alias("before"),
            F.max("restart").alias("restart"),
        )

    state, max_delta = (
        origins.select("src", F.lit(1 / (1 - damping)).alias("visits")),
        tolerance,
    )
    iteration_store = IterationStore()
    while max_delta is not None and max_delta > 0.45 * tolerance:
        for _ in range(_STEPS_PER_CONVERGENCE_CHECK):
            state = run_iteration(state)
        state = iteration_store.store(state)
        visits = F.col("visits")
        max_delta, mean_restarts = state.agg(
            F.max(F.abs(visits - F.col("before"))), F.avg(visits * F.col("restart"))
        ).first()
        # The solution averages one restart per station. Normalizing to that removes the slowest-decaying error term.
        state = state.withColumn("visits", visits / F.lit(mean_restarts))

    share = F.col("visits") / state.agg(F.sum("visits")).scalar()
    return stations.join(
        state.select(F.col("src").alias("station_id"), share.alias("long_run_share")),
        "station_id",
    )


def rebalancing_zones(
    stations: DataFrame, trips: DataFrame, max_walk_m: int = 300
) -> DataFrame:
    """Cluster stations linked by walks of up to ``max_walk_m`` whole metres into zones, with each zone's net flow.

    Riders who find a station empty walk to the next, so only a zone's net flow needs rebalancing by truck.
    """
    locations = stations_with_coordinates(stations).withColumnRenamed(
        "station_id", "id"
    )
    net_flows = (
        explode_trip_legs(trips)
        .groupBy("station_id")
        .agg(net_flow().alias("station_net"))
    )
    members = materialize(
        single_linkage_clusters(locations, max_walk_m + 0.5)
        .withColumnRenamed("id", "station_id")
        .join(net_flows, "station_id", "left")
        .fillna({"station_net": 0})
    )
    zones = members.groupBy("cluster").agg(
        F.min("station_id").alias("zone_id"),
        F.count("*").alias("zone_stations"),
        F.sum("station_net").alias("zone_net"),
    )
    return skew_aware_join(members, zones, "cluster").select(
        "station_id", "zone_id", "zone_stations", "station_net", "zone_net"
    )


def station_communities(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes with each other, one row per station with a trip.

    ``community_id`` is the community's smallest station id. ``trip_ends`` counts a station's departures and
    arrivals whose other endpoint is non-null, and ``internal_share`` is the fraction that stays in the community.
    """
    all_routes = _build_route_graph(trips)
    routes = all_routes.dropna()
    nodes = materialize(
        symmetrize_edges(all_routes)
        .select(F.col("src").alias("node"))
        .dropna()
        .distinct()
    )
    membership = detect_communities(nodes, routes, resolution)
    communities = membership.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_stations")
    )
    traffic = (
        relabel_edges(
            symmetrize_edges(routes).withColumn("node", F.col("src")), membership
        )
        .groupBy("node")
        .agg(
            total("weight").alias("ends"),
            total("weight", where=F.col("src") == F.col("dst")).alias("internal"),
        )
    )
    return skew_aware_join(
        membership.join(traffic, "node", "left"), communities, "community"
    ).select(
        F.col("node").alias("station_id"),
        "community_id",
        "community_stations",
        F.zeroifnull("ends").alias("trip_ends"),
        F.zeroifnull("internal").alias("internal_trip_ends"),
        F.try_divide("internal", "ends").alias("internal_share"),
    )
