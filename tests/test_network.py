"""Test graph and geospatial algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.operators.communities import detect_communities
from docktide.operators.matching import match_nearest_pairs
from docktide.plans import dispatch, network
from docktide.plans.station_dimension import stations_with_coordinates
from docktide.plans.tours import TruckLimits, plan_tours
from tests.support import (
    METRES_PER_DEGREE,
    make_timestamp,
    count_jobs,
    create_df,
    metres,
    collect_sorted,
    make_station,
    make_trip,
)


def create_route_trips_df(spark, routes):
    return create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(trip_id, start, None, end)
            for trip_id, (start, end) in enumerate(routes)
        ],
    )


def make_stations_at_offsets(rng, offsets_m):
    """Build station rows with shuffled IDs at ``(north, east)`` offsets in metres from a point on the equator."""
    ids = rng.sample(range(len(offsets_m)), len(offsets_m))
    return [
        make_station(station_id, north / METRES_PER_DEGREE, east / METRES_PER_DEGREE)
        for station_id, (north, east) in zip(ids, offsets_m)
    ]


def generate_point_cluster(rng, count, north, east, radius):
    return [
        (north + rng.uniform(-radius, radius), east + rng.uniform(-radius, radius))
        for _ in range(count)
    ]


def test_flow_rank_matches_markov_chain_stationary_distribution(spark):
    rng = random.Random(3)
    routes = [
        (rng.randrange(20), rng.choice([0, rng.randrange(22)])) for _ in range(200)
    ]
    routes += [(5, 22), (22, 23), (23, 22), (24, 24)]
    counts = np.zeros((25, 25))
    np.add.at(counts, tuple(zip(*routes)), 1)
    damped_transitions = (
        0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    transition_matrix = (
        damped_transitions + (1 - damped_transitions.sum(axis=1, keepdims=True)) / 25
    )

    result_df = network.station_flow_rank(
        create_route_trips_df(spark, [*routes, (99, None)])
    )
    _, departures, arrivals, ranks = zip(*collect_sorted(result_df))
    assert (list(departures), list(arrivals)) == (
        list(counts.sum(axis=1)),
        list(counts.sum(axis=0)),
    )
    assert list(ranks) == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], rel=0.001
    )
    assert sum(ranks) == pytest.approx(1)


def test_communities_recover_planted_districts_despite_a_hub(spark):
    rng = random.Random(4)
    districts = [range(first_id, first_id + 12) for first_id in (100, 200, 300)]
    routes = [
        (rng.choice(district), rng.choice(district))
        for district in districts
        for _ in range(300)
    ]
    routes += [(rng.choice(rng.choice(districts)), 999) for _ in range(150)] + [
        (7, None),
        (8, 8),
    ]
    actual = {
        row.station_id: row
        for row in network.station_communities(
            create_route_trips_df(spark, routes)
        ).collect()
    }
    for district in districts:
        assert {actual[station_id].community_id for station_id in district} == {
            district[0]
        }
        assert min(actual[station_id].internal_share for station_id in district) > 0.7
    assert (tuple(actual[7]), tuple(actual[8])) == (
        (7, 7, 1, 0, 0, None),
        (8, 8, 1, 2, 2, 1.0),
    )


def test_zones_match_brute_force_for_dense_clusters_near_distance_threshold(spark):
    rng = random.Random(5)
    dense_points = (
        [(0, 0)] * 100
        + generate_point_cluster(rng, 60, 0, 316, 15)
        + generate_point_cluster(rng, 60, 0, 640, 15)
        + generate_point_cluster(rng, 60, 335, 640, 15)
    )
    stations = make_stations_at_offsets(
        rng, dense_points + generate_point_cluster(rng, 80, 3000, 0, 1500)
    )
    expected_zones = {row[0]: row[0] for row in stations}
    edges = [(a[0], b[0]) for a, b in combinations(stations, 2) if metres(a, b) <= 300]
    while cross_zone_edges := [
        (a, b) for a, b in edges if expected_zones[a] != expected_zones[b]
    ]:
        for a, b in cross_zone_edges:
            expected_zones[a] = expected_zones[b] = min(
                expected_zones[a], expected_zones[b]
            )

    result_df = network.rebalancing_zones(
        create_df(spark, schemas.STATIONS, stations), create_route_trips_df(spark, [])
    )
    assert dict(collect_sorted(result_df, "station_id", "zone_id")) == expected_zones


def reference_greedy_pairs(stations, drain_ids):
    sides = [
        [row for row in stations if (row[0] in drain_ids) == is_drain]
        for is_drain in (True, False)
    ]
    expected, matched_ids = [], set()
    for distance, drain_id, overflow_id in sorted(
        (metres(a, b), a[0], b[0]) for a, b in product(*sides)
    ):
        if distance <= 2000 and not matched_ids & {drain_id, overflow_id}:
            matched_ids |= {drain_id, overflow_id}
            expected.append((0, drain_id, overflow_id, distance))
    return sorted(expected)


def paired_by_spark(spark, stations, drain_ids, **limits):
    members_df = stations_with_coordinates(
        create_df(spark, schemas.STATIONS, stations)
    ).withColumnRenamed("station_id", "id")
    members_df = members_df.withColumns(
        {"hour": F.lit(0), "is_left": F.col("id").isin(drain_ids)}
    )
    return collect_sorted(match_nearest_pairs(members_df, "hour", 2000, **limits))


@pytest.mark.parametrize(
    "limits", [{}, {"task_members": 10}, {"task_members": 10, "crowd_pairs": 60}]
)
def test_matching_equals_greedy_reference_with_ties_and_colocated_stations(
    spark, limits
):
    rng = random.Random(6)
    tied_points = [(0, 0)] * 60 + [(0, 500), (500, 0), (0, -500), (0.2, 0)] * 5
    stations = make_stations_at_offsets(
        rng,
        tied_points
        + generate_point_cluster(rng, 30, 0, 0, 3000)
        + generate_point_cluster(rng, 8, 50_000, 0, 1500),
    )
    drain_ids = set(rng.sample(range(len(stations)), 60))
    assert paired_by_spark(
        spark, stations, drain_ids, **limits
    ) == reference_greedy_pairs(stations, drain_ids)


def test_job_count_for_matching_separate_clusters_does_not_scale_with_size(spark):
    rng, job_counts = random.Random(7), {}
    for size in (20, 500):
        stations = make_stations_at_offsets(
            rng,
            generate_point_cluster(rng, size, 0, 0, 200)
            + generate_point_cluster(rng, size, 0, 1500, 200),
        )
        drain_ids = {row[0] for row in stations[:size]}
        actual, job_counts[size] = count_jobs(
            spark, partial(paired_by_spark, spark, stations, drain_ids)
        )
        assert len(actual) == size and actual == reference_greedy_pairs(
            stations, drain_ids
        )
    assert job_counts[500] <= job_counts[20] + 2


def test_communities_are_near_local_modularity_optimum(spark):
    rng, num_nodes = random.Random(9), 150
    edges = [
        (node, (node + rng.randint(1, 12)) % num_nodes, rng.randint(1, 5))
        for node in range(num_nodes)
        for _ in range(4)
    ]
    edges_df = create_df(spark, "src long, dst long, weight long", edges)
    community_ids = np.array(
        collect_sorted(
            detect_communities(spark.range(num_nodes).toDF("node"), edges_df)
        )
    )[:, 1]
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[[src, dst], [dst, src]] += weight
    modularity_matrix = (
        weights / weights.sum()
        - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum() ** 2
    )
    np.fill_diagonal(modularity_matrix, 0)
    modularity_gains = modularity_matrix @ (
        community_ids[:, None] == np.arange(num_nodes)
    )
    assert (
        2
        * (
            modularity_gains.max(axis=1)
            - modularity_gains[np.arange(num_nodes), community_ids]
        ).sum()
        <= 0.001
    )


@pytest.mark.parametrize(
    ("radius_m", "apart_m"), [(3000, 0), (300, 1500)], ids=["mixed", "facing blocks"]
)
def test_splitting_dense_area_into_territories_has_bounded_distance_overhead(
    spark, radius_m, apart_m
):
    rng = random.Random(10)
    stations = make_stations_at_offsets(
        rng, generate_point_cluster(rng, 1000, 4000, 4000, radius_m)
    )
    stations = [
        make_station(
            station_id, lat, float(lon) + station_id % 2 * apart_m / METRES_PER_DEGREE
        )
        for station_id, _, lat, lon, _ in stations
    ]
    forecasts = [
        (make_timestamp(8), row[0], Decimal(12 if row[0] % 2 else -12))
        for row in stations
    ]
    tables = create_df(spark, schemas.FORECASTS, forecasts), create_df(
        spark, schemas.STATIONS, stations
    )
    split_totals, unsplit_totals = (
        dispatch.plan_truck_routes(
            dispatch.shift_imbalances(*tables), territory_stations=limit
        )
        .where("tour_id IS NOT NULL")
        .agg(F.sum("bikes").alias("bikes"), F.sum("leg_m").alias("metres"))
        .first()
        for limit in (250, 1000)
    )
    assert (
        split_totals.bikes == unsplit_totals.bikes == 12_000
        and split_totals.metres <= 1.15 * unsplit_totals.metres
    ), (split_totals, unsplit_totals)


def test_tour_of_collinear_stations_does_not_backtrack():
    positions = np.array([0.0, 100, 210, 330, 460, 20_000])
    tours, remaining_imbalances = plan_tours(
        np.array([30, -10, -20, 25, -15, -5]),
        abs(positions[:, None] - positions),
        TruckLimits(),
    )
    assert tours == [[(0, 30), (1, -10), (2, -20), (3, 15), (4, -15)]]
    assert list(remaining_imbalances) == [0, 0, 0, 10, 0, -5]


def test_truck_routes_are_feasible_short_and_account_for_every_bike(spark):
    rng = random.Random(8)
    stations = make_stations_at_offsets(
        rng, [(0, 0)] * 60 + generate_point_cluster(rng, 120, 0, 0, 5000)
    )
    predicted_net = {row[0]: rng.choice([-45, -12, -3, 10, 11, 18]) for row in stations}
    forecasts = [
        (make_timestamp(8), station_id, Decimal(bikes))
        for station_id, bikes in predicted_net.items()
    ]
    forecasts += [(make_timestamp(9), 0, None), (make_timestamp(8), 9999, Decimal(50))]
    tables = create_df(spark, schemas.FORECASTS, forecasts), create_df(
        spark, schemas.STATIONS, stations
    )
    imbalances_df = dispatch.shift_imbalances(*tables)
    plan = (
        dispatch.plan_truck_routes(imbalances_df, territory_stations=40)
        .orderBy("stop_no")
        .collect()
    )

    accounted_net = Counter()
    tours = defaultdict(list)
    for stop in plan:
        accounted_net[stop.station_id] += (
            stop.bikes if stop.action in ("pick up", "still over") else -stop.bikes
        )
        tours[stop.tour_id].append(stop)
    assert accounted_net == {
        station_id: bikes
        for station_id, bikes in predicted_net.items()
        if abs(bikes) >= 10
    }
    excess_deficits = {
        stop.station_id: stop.bikes
        for stop in plan
        if stop.action == "short beyond docks"
    }
    assert excess_deficits == {
        station_id: 25 for station_id, bikes in predicted_net.items() if bikes == -45
    }
    assert len({stop.action for stop in tours.pop(None)} - {"short beyond docks"}) == 1
    assert {stop.shift_start for stop in plan} == {make_timestamp(6)}
    for stops in tours.values():
        assert [stop.stop_no for stop in stops] == list(
            range(1, len(stops) + 1)
        ) and len(stops) <= TruckLimits.max_stops
        assert (
            all(0 <= stop.load_after <= TruckLimits.bikes for stop in stops)
            and stops[-1].load_after == 0
        )
    leg_distances = [stop.leg_m for stops in tours.values() for stop in stops[1:]]
    assert (
        np.mean(leg_distances)
        < np.mean([metres(a, b) for a, b in combinations(stations, 2)]) / 3
    )


def test_depot_tours_respect_fleet_limits_and_account_for_every_bike(spark):
    rng = random.Random(11)
    stations = make_stations_at_offsets(
        rng, generate_point_cluster(rng, 90, 0, 0, 3000) + [(40_000, 0)]
    )
    # Depot ID -> (longitude, truck count, truck capacity, range in metres). The first depot has no trucks.
    fleets = {
        2**40: (0.0, 0, 40, 90_000),
        2**40 + 1: (-0.01, 2, 15, 7000),
        2**40 + 2: (0.01, 3, 30, 12_000),
    }
    depots = {
        depot_id: (*make_station(depot_id, lon=lon)[:4], *fleet)
        for depot_id, (lon, *fleet) in fleets.items()
    }
    predicted_net = {row[0]: rng.choice([-25, -12, 10, 18]) for row in stations}
    forecasts_df = create_df(
        spark,
        schemas.FORECASTS,
        [
            (make_timestamp(8), station_id, Decimal(net))
            for station_id, net in predicted_net.items()
        ],
    )
    imbalances_df = dispatch.shift_imbalances(
        forecasts_df, create_df(spark, schemas.STATIONS, stations)
    )
    depots_df = create_df(spark, schemas.TRUCK_DEPOTS, list(depots.values()))

    accounted_net = Counter()
    tours = defaultdict(list)
    for stop in (
        dispatch.plan_depot_tours(imbalances_df, depots_df, territory_stations=40)
        .orderBy("stop_no")
        .collect()
    ):
        accounted_net[stop.station_id] += (
            stop.bikes
            if "pick" in stop.action or "over" in stop.action
            else -stop.bikes
        )
        tours[stop.depot_id, stop.turn, stop.truck_no].append(stop)
    assert accounted_net == predicted_net
    unserved_stops = tours.pop((None, None, None))
    assert [stop.station_id for stop in unserved_stops if "range" in stop.action] == [
        stations[-1][0]
    ]
    assert (
        sum(stop.bikes for stop in unserved_stops)
        < sum(map(abs, predicted_net.values())) / 2
    )

    stations_by_id = {row[0]: row for row in stations}
    tour_volumes_by_depot = defaultdict(list)
    for (depot_id, turn, truck_no), stops in sorted(tours.items()):
        *_, num_trucks, capacity, range_m = depot = depots[depot_id]
        leg_distances = [
            metres(a, b)
            for a, b in pairwise(
                [depot, *(stations_by_id[stop.station_id] for stop in stops), depot]
            )
        ]
        assert [stop.leg_m for stop in stops] == leg_distances[:-1] and stops[
            0
        ].tour_m == sum(leg_distances) <= range_m
        assert (
            all(0 <= stop.load_after <= capacity for stop in stops)
            and stops[-1].load_after == 0
        )
        assert (turn - 1, truck_no - 1) == divmod(
            len(tour_volumes_by_depot[depot_id]), num_trucks
        )
        tour_volumes_by_depot[depot_id].append(sum(stop.bikes for stop in stops))
    assert len(tour_volumes_by_depot) == 2 and all(
        volumes == sorted(volumes, reverse=True)
        for volumes in tour_volumes_by_depot.values()
    )
