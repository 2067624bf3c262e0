"""Query tests on small synthetic datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest

from docktide.cli import named_queries
from tests.support import (
    METRES_PER_DEGREE,
    TABLE_SCHEMAS,
    make_timestamp,
    collect_sorted,
    make_station,
    make_trip,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted(
            named_queries()[query_name](
                spark, write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | tables)
            )
        )

    return run_query


def rides(*groups):
    """Build trip rows from ``(count, start_station_id, start_time, end_station_id)`` tuples."""
    trip_specs = [spec for count, *spec in groups for _ in range(count)]
    return [make_trip(trip_id, *spec) for trip_id, spec in enumerate(trip_specs)]


def to_staging_rows(*trips):
    return [(*row, "rides.csv", line_no) for line_no, row in enumerate(trips)]


def reading(timestamp):
    return timestamp, None, None, None, None


def test_each_data_contract_detects_its_violations(run):
    trips = [
        make_trip(1, None, make_timestamp(), 2),
        make_trip(2, 1, make_timestamp(), None),
        make_trip(3, None, make_timestamp(), None, seconds=59),
        make_trip(4, 1, make_timestamp(), 2, seconds=60),
        make_trip(5, 1, None, 2, seconds=None),
        make_trip(6, 1, make_timestamp(), 2, seconds=-1),
    ]
    stations = [
        make_station(1, capacity=-1),
        make_station(2, capacity=0),
        make_station(3, capacity=None),
    ]
    assert run("check_data_contracts", fact_trips=trips, dim_stations=stations) == [
        ("missing_station_ids", 3, False),
        ("negative_capacity", 1, False),
        ("short_durations", 2, False),
    ]


def test_primary_key_check_counts_nulls_and_duplicates(run):
    assert run(
        "check_primary_keys",
        dim_stations=[make_station(1), make_station(1), make_station(1)],
        dim_weather=[reading(make_timestamp()), reading(make_timestamp(0, 30))],
        fact_forecasts=[
            (make_timestamp(), 1, None),
            (make_timestamp(), 2, None),
            (make_timestamp(), None, None),
            (None, 1, None),
        ],
        staged_trips=to_staging_rows(
            *[
                make_trip(trip_id, 1, make_timestamp(), 2)
                for trip_id in (None, None, 7, 7, 8)
            ]
        ),
    ) == [
        ("dim_stations", 3, 2, False),
        ("dim_weather", 2, 0, True),
        ("fact_forecasts", 4, 2, False),
        ("fact_trips", 0, 0, True),
        ("staged_trips", 5, 3, False),
    ]


def test_foreign_key_check_counts_orphan_rows_and_keys_and_ignores_nulls(run):
    trips = rides(
        (2, 8, make_timestamp(), 9),
        (1, 7, make_timestamp(), 1),
        (1, None, make_timestamp(), None),
    )
    assert run(
        "check_foreign_keys",
        fact_trips=trips,
        dim_stations=[make_station(1)],
        fact_forecasts=[(make_timestamp(), 1, None)],
    ) == [
        ("fact_forecasts.station_id", 0, 0, True),
        ("fact_trips.end_station_id", 2, 1, False),
        ("fact_trips.start_station_id", 3, 2, False),
    ]


def test_fleet_in_use_can_peak_at_midnight(run):
    intervals = [(8, 1), (9, 1), (22, 3), (23, 2), (30, 1), (30, 0), (30, -1)]
    trips = [
        make_trip(
            trip_id, 1, make_timestamp(start_hour), 2, seconds=3600 * duration_hours
        )
        for trip_id, (start_hour, duration_hours) in enumerate(intervals)
    ]
    assert run("fleet_in_use", fact_trips=trips) == [
        (make_timestamp().date(), 4, 2, make_timestamp(23)),
        (make_timestamp(24).date(), 1, 2, make_timestamp(24)),
    ]


def test_half_hour_reading_does_not_fill_weather_gap(run):
    weather = [
        reading(timestamp)
        for timestamp in (
            make_timestamp(1),
            make_timestamp(2, 30),
            make_timestamp(4),
            make_timestamp(5),
            make_timestamp(7),
        )
    ]
    trips = rides(
        (3, 1, make_timestamp(2), 2),
        (1, 2, make_timestamp(2), 1),
        (5, 1, make_timestamp(4), 2),
        (5, 1, make_timestamp(9), 2),
    )
    assert run("weather_gaps", dim_weather=weather, fact_trips=trips) == [
        (make_timestamp(2), make_timestamp(3), 2, 4, Decimal("9.00")),
        (make_timestamp(6), make_timestamp(6), 1, 0, Decimal("0.00")),
    ]


def test_only_last_rejected_trip_can_explain_truck_move(run):
    trip_specs = [
        (1, 2, 300),
        (2, 3, 5),
        (3, 4, 300),
        (4, 5, 5),
        (5, 6, 5),
        (5, 7, 300),
        (8, 9, 300),
        (9, 1, 300),
    ]
    staged_rows = to_staging_rows(
        *[
            make_trip(n, start, make_timestamp(n), end, seconds)
            for n, (start, end, seconds) in enumerate(trip_specs)
        ]
    )
    assert run("false_truck_moves", staged_trips=staged_rows) == [
        (2, 1, 2, 3, 1, True),
        (5, 1, 4, 5, 2, False),
        (6, 1, 7, 8, 0, False),
    ]


def test_ride_chain_splits_on_truck_move_but_not_on_null_station(run):
    trips = rides(
        (1, 1, make_timestamp(1), None),
        (1, 5, make_timestamp(2), 6),
        (1, 7, make_timestamp(900), 8),
        (1, 9, None, 9),
    )
    assert run("bike_ride_chains", fact_trips=trips) == [
        (1, 1, 2, make_timestamp(1), 1, make_timestamp(2, 5), 6, 600),
        (1, 2, 1, make_timestamp(900), 7, make_timestamp(900, 5), 8, 300),
    ]


def test_dock_expansion_sizes_net_inflow_station_for_95th_percentile_day(run):
    morning_groups = [(day, 2, make_timestamp(24 * day + 8), 1) for day in range(1, 21)]
    trips = rides(*morning_groups, (30, 1, make_timestamp(24 * 20 + 18), 3))
    stations = [make_station(1, capacity=15), make_station(2), make_station(3)]
    assert run(
        "dock_expansion_candidates", fact_trips=trips, dim_stations=stations
    ) == [(1, 15, 180, 20, 5, 19, 4, 20)]


def test_baseline_averages_only_hours_with_traffic(run):
    trips = rides(
        (4, 1, make_timestamp(8), 2),
        (1, 2, make_timestamp(17), 1),
        (1, None, make_timestamp(20), 3),
    )
    assert run("station_baseline", fact_trips=trips) == [(1, 2.0), (2, 0.5), (3, 0.0)]


def test_district_is_stale_when_latest_fetch_is_invalid(run):
    valid_payload = '{"data": {"stations": []}}'
    fetches = [
        (1, 1, make_timestamp(1), 200, valid_payload),
        (2, 1, make_timestamp(2), 503, valid_payload),
        (3, 2, make_timestamp(1), 200, "{"),
        (4, 2, make_timestamp(2), 200, valid_payload),
    ]
    assert run("station_feed_health", station_feed=fetches) == [
        (1, 2, 1, 1, 0, make_timestamp(2), make_timestamp(1), True),
        (2, 2, 1, 0, 1, make_timestamp(2), make_timestamp(2), False),
    ]


def test_outage_spans_midnight_but_splits_on_missing_hour(run):
    availability = [
        (23, 0, 0),
        (23, 0, 0),
        (24, 0, 9),
        (25, 9, 0),
        (27, None, 0),
        (28, -1, 5),
        (29.5, 0, 9),
    ]
    status_rows = [
        (1, make_timestamp(hour), bikes, docks) for hour, bikes, docks in availability
    ]
    trips = rides(
        (3, 1, make_timestamp(23), 2),
        (1, 1, make_timestamp(24), 2),
        (1, 2, make_timestamp(25), 1),
    )
    assert run("station_outages", station_status=status_rows, fact_trips=trips) == [
        (1, make_timestamp(23), "empty", 2, 2.0, 9.0),
        (1, make_timestamp(25), "full", 1, 0.5, 0.0),
        (1, make_timestamp(27), "full", 1, 0.0, 0.0),
    ]


def test_trip_at_status_timestamp_is_assigned_to_next_interval(run):
    status_rows = [
        (1, make_timestamp(hour), bikes, 0)
        for hour, bikes in [(8, 10), (9, 8), (9, 8), (10, -1), (11, 15)]
    ]
    trips = rides(
        (2, 1, make_timestamp(8), 2),
        (1, 1, make_timestamp(9), 2),
        (3, 2, make_timestamp(10), 1),
        (1, 2, make_timestamp(10, 55), 1),
    )
    assert run(
        "reconcile_station_stock", station_status=status_rows, fact_trips=trips
    ) == [(1, make_timestamp(9), make_timestamp(11), 7, 3, 1, 5)]


def test_surge_baseline_uses_eight_weeks_and_zero_fills_days_without_trips(run):
    hours_per_week = 24 * 7
    baseline_groups = [
        (21, station_id, make_timestamp(hours_per_week * week), 9)
        for station_id in (1, 2)
        for week in (0, 2, 4, 6)
    ]
    current_groups = [
        (21, 1, make_timestamp(8 * hours_per_week), 9),
        (20, 2, make_timestamp(8 * hours_per_week), 9),
        (10, 3, make_timestamp(8 * hours_per_week), 9),
        (50, 4, make_timestamp(8 * hours_per_week), 9),
    ]
    trips = rides(
        *baseline_groups,
        *current_groups,
        (1, 3, make_timestamp(), 9),
        (1, 4, make_timestamp(24), 9),
    )
    assert run(
        "demand_surge_days",
        fact_trips=trips,
        holiday_calendar=[(make_timestamp(8 * hours_per_week).date(), "Fair")],
    ) == [
        (1, make_timestamp(8 * hours_per_week).date(), 21, 10.5, 2, "Fair"),
        (3, make_timestamp(8 * hours_per_week).date(), 10, 0.0, 2, "Fair"),
    ]


def test_station_is_assigned_to_nearest_eligible_depot(run):
    stations = [
        make_station(station_id, lon=1000 * station_id / METRES_PER_DEGREE)
        for station_id in (1, 2, 9)
    ]
    forecasts = [
        (make_timestamp(8), 1, Decimal(12)),
        (make_timestamp(8), 2, Decimal(-45)),
        (make_timestamp(8), 9, Decimal(-10)),
    ]
    depots = [
        (1, "No trucks", *stations[0][2:4], 0, 40, 90_000),
        (2, "Yard", Decimal(0), Decimal(0), 2, 5, 4000),
    ]
    assert run(
        "depot_workload",
        dim_stations=stations,
        fact_forecasts=forecasts,
        truck_depots=depots,
    ) == [
        (make_timestamp(6), 2, 10, 2, 12, 20, 2000, 2.0),
        (make_timestamp(6), None, None, 1, 0, 10, None, None),
    ]


def test_weather_load_audit_accounts_for_every_line(run):
    raw_timestamps = [
        "2025-01-01 00:00",
        "2025-01-01 00:00",
        "2025-01-01 01:00",
        "2026-01-01 00:00",
        "noon",
    ]
    csv_bodies = (
        "\n".join(["Date/Time", *raw_timestamps]),
        f"Date/Time\n{raw_timestamps[2]}",
    )
    downloads = [
        ("a.csv", 200, csv_bodies[0]),
        ("b.csv", 200, csv_bodies[1]),
        ("c.csv", 503, None),
    ]
    assert run("weather_load_audit", weather_files=downloads) == [
        ("a.csv", 200, 5, 2, 1, 1, 1),
        ("b.csv", 200, 1, 0, 0, 0, 1),
        ("c.csv", 503, 0, 0, 0, 0, 0),
    ]
