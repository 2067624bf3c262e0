"""Test sketch-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from docktide.plans import sketches
from docktide.queries.operations import approx_distinct_bikes
from tests.support import (
    make_timestamp,
    create_df,
    collect_sorted,
    run_sql,
    make_trip,
    write_tables,
)


def test_approx_quartiles_are_within_rank_error_bound(spark):
    rng = random.Random(1)
    durations_by_file = {
        "large": [int(rng.lognormvariate(7, 1)) - 100 for _ in range(60_000)],
        "equal": [5] * 9,
        "single": [70],
    }
    rows = [
        (1, 1, 1, seconds, name)
        for name, durations in durations_by_file.items()
        for seconds in durations
    ]
    rows += [(None, 1, 1, 9, "single"), (1, 1, 1, None, "without durations")]
    schema = "trip_id long, start_station_id long, end_station_id long, trip_duration_seconds int, source_file string"
    actual = collect_sorted(
        sketches.approx_duration_fences(create_df(spark, schema, rows))
    )
    assert [row[0] for row in actual] == sorted(durations_by_file)
    for name, count, q1, q3, upper_fence, outlier_count in actual:
        durations = sorted(durations_by_file[name])
        assert (count, upper_fence, outlier_count) == (
            len(durations),
            q3 + 1.5 * (q3 - q1),
            count - bisect_right(durations, upper_fence),
        )
        for probability, value in [(0.25, q1), (0.75, q3)]:
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_approx_distinct_rollups_do_not_double_count_bikes(spark, tmp_path):
    rng = random.Random(2)
    origins = rng.choices([1, 1, 2], k=50_000)
    rows = [
        make_trip(
            trip_id,
            origin,
            make_timestamp(rng.randrange(2000)),
            1,
            bike=rng.randrange(20_000),
        )
        for trip_id, origin in enumerate(origins)
    ]
    rows += [
        make_trip(-1, 3, make_timestamp(), 1),
        make_trip(-2, None, make_timestamp(), 1),
        make_trip(-3, 3, None, 1),
        make_trip(-4, 3, make_timestamp(), 1, bike=None),
    ]
    data_dir = write_tables(tmp_path, {"fact_trips": rows})
    exact_counts_sql = """
        SELECT start_station_id, date_trunc('month', start_time)::DATE, count(*), count(DISTINCT bike_id)
        FROM fact_trips
        WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL AND bike_id IS NOT NULL
        GROUP BY GROUPING SETS ((1, 2), (1), (2)) ORDER BY 1, 2"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05))
        for row in run_sql(data_dir, exact_counts_sql).fetchall()
    ]
    assert collect_sorted(approx_distinct_bikes(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "routes",
    [
        pytest.param([(1, 2), (2, 1), (1, 2), (-3, -3)], id="fewer than asked for"),
        pytest.param(
            [(n, n % 9) for n in range(1, 3000) for _ in range(1 + 3000 // n)],
            id="long tail",
        ),
        pytest.param(
            [(0, 0)] * 5000 + [(n, 1) for n in range(10_000)],
            id="one hot route and an even rest",
        ),
    ],
)
def test_finds_busiest_routes_with_limited_sketch_capacity(spark, routes):
    exact_counts = Counter(routes)
    trips_df = create_df(
        spark, "start_station_id long, end_station_id long", [*routes, (None, 1)]
    )
    actual = (
        sketches.estimate_busiest_routes(trips_df, top=10, counters=120)
        .orderBy("route_rank")
        .collect()
    )
    assert [row.route_rank for row in actual] == list(
        range(1, min(10, len(exact_counts)) + 1)
    )
    assert actual == sorted(actual, key=lambda row: (-row.approx_trips, *row[:2]))
    assert all(row.approx_trips == exact_counts.pop(row[:2]) for row in actual)
    assert max(exact_counts.values(), default=0) <= 1.1 * actual[-1].approx_trips + 2


def test_unambiguous_heavy_hitters_skip_second_pass(spark, monkeypatch):
    monkeypatch.setattr(
        sketches, "restrict", lambda *_: pytest.fail("the trips were counted again")
    )
    exact_counts = Counter(
        {(n, 0): 2000 + 300 * n for n in range(10)} | {(n, 1): 1 for n in range(60_000)}
    )
    trips_df = create_df(
        spark,
        "start_station_id long, end_station_id long",
        list(exact_counts.elements()),
    )
    actual = {
        row[:2]: row.approx_trips
        for row in sketches.estimate_busiest_routes(
            trips_df, top=10, counters=1500
        ).collect()
    }
    assert actual == pytest.approx(dict(exact_counts.most_common(10)), rel=0.05)
