"""Tests for streaming jobs with late, duplicate and replayed input."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from docktide import schemas
from docktide.streaming import traffic
from docktide.streaming.deliveries import watch_ledger_folder
from docktide.streaming.trip_weather import build_trip_weather_job
from docktide.streaming.truck_moves import truck_moves
from tests.support import (
    LEDGER_HEADER,
    make_timestamp,
    create_df,
    collect_sorted,
    make_station,
    make_trip,
    write_rows,
    write_text,
)


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.folder, self.schema = input_dir, schema
        self.stream = spark.readStream.schema(schema).parquet(str(input_dir))

    def deliver(self, *rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.schema,
            rows,
        )


@pytest.fixture
def trips(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "trips", schemas.TRIPS)


@pytest.fixture
def location(tmp_path):
    return tmp_path / "job"


def run_and_replay_last_batch(job, location):
    """Run a job, delete its last checkpoint commit to simulate a crash, and rerun it to replay that batch."""
    job.catch_up()
    commits_dir = location / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()
    job.catch_up()
    return job.result()


def test_late_trips_update_hourly_totals_exactly_once(trips, location):
    job = traffic.hourly_inventory_delta(trips.stream, str(location))
    trips.deliver(
        make_trip(1, 1, make_timestamp(8), None),
        make_trip(2, 1, make_timestamp(5000), None),
    )
    job.catch_up()
    trips.deliver(make_trip(3, 1, make_timestamp(8), 1))
    assert collect_sorted(run_and_replay_last_batch(job, location)) == [
        (1, make_timestamp(8), 1, 2, -1),
        (1, make_timestamp(5000), 0, 1, -1),
    ]


def test_rolling_departures_counts_each_trip_in_two_sliding_windows(trips, location):
    job = traffic.build_rolling_departures_job(trips.stream, str(location))
    trips.deliver(
        make_trip(1, 1, make_timestamp(8), 2),
        make_trip(2, 1, make_timestamp(9, 59), 2),
        make_trip(3, None, make_timestamp(9), 2),
        make_trip(4, 1, None, 2),
    )
    query = job.start()
    query.processAllAvailable()
    query.stop()
    assert collect_sorted(job.result()) == [
        (1, make_timestamp(9), 1, 0.5),
        (1, make_timestamp(10), 2, 1.0),
        (1, make_timestamp(11), 1, 0.5),
    ]


def test_alert_is_raised_retracted_and_raised_again(spark, trips, location):
    job = traffic.build_critical_alerts_job(
        trips.stream,
        create_df(spark, schemas.STATIONS, [make_station(1)]),
        str(location),
    )
    columns = ["station_id", "station_name", "net_inventory_change"]
    trips.deliver(
        *[make_trip(trip_id, 1, make_timestamp(8), 2) for trip_id in range(10)]
    )
    job.catch_up()
    assert collect_sorted(job.result(), *columns) == [(1, "Dock 1", -10), (2, None, 10)]
    trips.deliver(make_trip(10, 3, make_timestamp(8), 1))
    assert collect_sorted(run_and_replay_last_batch(job, location), *columns) == [
        (2, None, 10)
    ]
    trips.deliver(make_trip(11, 1, make_timestamp(8), 2))
    job.catch_up()
    assert collect_sorted(job.result(), *columns) == [(1, "Dock 1", -10), (2, None, 11)]


def test_daily_ridership_deduplicates_trips_per_station_and_day(trips, location):
    job = traffic.build_daily_ridership_job(trips.stream, str(location))
    trips.deliver(
        make_trip(1, 1, make_timestamp(8), 2),
        make_trip(1, 1, make_timestamp(9), 2),
        make_trip(2, 1, make_timestamp(9000), 2),
    )
    job.catch_up()
    trips.deliver(
        make_trip(1, 1, make_timestamp(8), 2),
        make_trip(1, 7, make_timestamp(8), 2),
        make_trip(3, 1, make_timestamp(8), 2),
        make_trip(4, 1, make_timestamp(8), 2, seconds=59),
    )
    expected = [
        (1, make_timestamp().date(), 2),
        (1, make_timestamp(9000).date(), 1),
        (7, make_timestamp().date(), 1),
    ]
    assert collect_sorted(run_and_replay_last_batch(job, location)) == expected


def test_late_trips_update_and_retract_truck_moves_across_months(trips, location):
    job = truck_moves(trips.stream, str(location))
    columns = ["trip_id", "previous_trip_id", "from_station_id", "to_station_id"]
    january_trips = [
        make_trip(1, 1, datetime(2025, 1, 5), 2),
        make_trip(2, 2, datetime(2025, 1, 9), 3),
    ]
    trips.deliver(*january_trips, make_trip(9, 5, datetime(2025, 9, 1), 6))
    job.catch_up()
    assert collect_sorted(job.result(), *columns) == [(9, 2, 3, 5)]
    trips.deliver(make_trip(3, 3, datetime(2025, 4, 1), 4))
    assert collect_sorted(run_and_replay_last_batch(job, location), *columns) == [
        (9, 3, 4, 5)
    ]
    trips.deliver(
        make_trip(4, 4, datetime(2025, 4, 2), 5),
        make_trip(0, 7, datetime(2024, 1, 1), 8),
    )
    job.catch_up()
    assert collect_sorted(job.result(), *columns) == [(1, 0, 8, 1)]


def test_batch_stores_only_its_own_trips_and_tombstones_have_no_payload(
    spark, trips, location, small_tasks
):
    job = truck_moves(trips.stream, str(location))
    trip_rows = [
        make_trip(
            trip_id, trip_id + (trip_id == 7), make_timestamp(trip_id), trip_id + 1
        )
        for trip_id in range(300)
    ]
    for batch_id in (0, 1):
        trips.deliver(*trip_rows[batch_id::2])
        job.catch_up()
    assert collect_sorted(job.result(), "trip_id", "previous_trip_id") == [(7, 6)]
    tombstones_df = spark.read.parquet(str(location / "table" / "changes")).where(
        "withdrawn"
    )
    assert set(
        collect_sorted(tombstones_df, "previous_trip_id", "reappeared_time")
    ) == {(None, None)}
    month_boundaries_df = spark.read.parquet(str(location / "month_ends" / "changes"))
    assert collect_sorted(
        month_boundaries_df, "batch_id", "first.trip_id", "last.trip_id"
    ) == [(0, 0, 298), (1, 1, 299)]


def test_trip_is_buffered_until_weather_arrives_and_joined_once(
    spark, tmp_path, trips, location
):
    weather = FileStreamSource(spark, tmp_path / "weather", schemas.WEATHER)
    job = build_trip_weather_job(trips.stream, weather.stream, str(location))
    trips.deliver(
        make_trip(1, 1, make_timestamp(8, 10), 2),
        make_trip(2, 1, make_timestamp(20), 2),
    )
    job.catch_up()
    assert job.result().isEmpty()
    weather.deliver(
        (make_timestamp(8), None, Decimal(0), None, None),
        (make_timestamp(9), None, Decimal(9), None, None),
    )
    run_and_replay_last_batch(job, location)
    trips.deliver(make_trip(3, 1, make_timestamp(9, 59), 2))
    weather.deliver((make_timestamp(8), None, Decimal(1), None, None))
    job.catch_up()
    assert collect_sorted(job.result(), "trip_id", "weather_condition") == [
        (1, "Clear / Dry"),
        (3, "Heavy Rain"),
    ]


def test_ledger_files_are_ingested_incrementally(tmp_path, warehouse, location):
    landing_dir = tmp_path / "drop box"
    write_text(
        landing_dir / "q1" / "rides [a].csv",
        [LEDGER_HEADER, "1,300,1,,2,,5,Abonné", "2,5,1,,3"],
        "latin-1",
    )
    write_text(landing_dir / "notes.txt", [LEDGER_HEADER, "8,300,1,,2"])
    watch_ledger_folder(str(landing_dir), warehouse, str(location)).catch_up()
    reordered_csv_lines = [
        "End Station Id,Duration,Trip Id,Start Station Id",
        "1,900,1,2",
        "1,900,3,2",
    ]
    write_text(landing_dir / "q2" / "rides.csv", reordered_csv_lines)
    loaded_df = run_and_replay_last_batch(
        watch_ledger_folder(str(landing_dir), warehouse, str(location)), location
    )
    expected = [(1, "Abonné", "q1/rides [a].csv"), (3, None, "q2/rides.csv")]
    assert collect_sorted(loaded_df, "trip_id", "user_type", "source_file") == expected
    assert collect_sorted(warehouse.stations(), "station_id") == [(1,), (2,), (3,)]


def test_backlog_is_ingested_in_path_order_regardless_of_mtime_and_batching(
    tmp_path, warehouse, location
):
    landing_dir = tmp_path / "backlog"
    for index, filename in enumerate(["c.csv", "b.csv", "_resent.csv"]):
        write_text(
            landing_dir / filename,
            [LEDGER_HEADER, "1,300,1,,2", f"{10 + index},300,1,,2"],
        )
        os.utime(landing_dir / filename, (1_700_000_000 + index,) * 2)
    job = watch_ledger_folder(
        str(landing_dir), warehouse, str(location), max_files_per_batch=2
    )
    job.catch_up()
    expected = [(1, "_resent.csv"), (10, "c.csv"), (11, "b.csv"), (12, "_resent.csv")]
    assert collect_sorted(job.result(), "trip_id", "source_file") == expected


def run_with_corrupted_files(job, location, pattern):
    """Run a job with the Parquet files under ``pattern`` temporarily corrupted, so reading any of them fails."""
    original_contents = {
        file: file.read_bytes() for file in location.glob(f"{pattern}/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    job.catch_up()
    for file, content in original_contents.items():
        file.write_bytes(content)
    return job.result()


def test_alerts_batch_reads_only_affected_day_partitions(spark, trips, location):
    job = traffic.build_critical_alerts_job(
        trips.stream, create_df(spark, schemas.STATIONS, []), str(location), limit=1
    )
    trips.deliver(
        *[make_trip(week, 1, make_timestamp(24 * 7 * week), None) for week in range(20)]
    )
    job.catch_up()
    trips.deliver(make_trip(99, None, make_timestamp(), 1))
    assert (
        run_with_corrupted_files(
            job, location, "table/changes/*/day=2025-0[2-9]-*"
        ).count()
        == 19
    )


def test_truck_moves_batch_reads_only_affected_month_partitions(trips, location):
    job = truck_moves(trips.stream, str(location))
    trips.deliver(
        *[make_trip(month, 1, datetime(2025, month, 1), 1) for month in range(1, 10)]
    )
    job.catch_up()
    trips.deliver(make_trip(99, 1, datetime(2025, 5, 20), 2))
    moves_df = run_with_corrupted_files(job, location, "history/*/month=2025-0[!5]-01")
    assert collect_sorted(moves_df, "trip_id", "previous_trip_id") == [(6, 99)]


def test_buffered_trips_are_not_reread_after_matching(spark, tmp_path, trips, location):
    weather = FileStreamSource(spark, tmp_path / "weather", schemas.WEATHER)
    job = build_trip_weather_job(trips.stream, weather.stream, str(location))
    trips.deliver(make_trip(1, 1, make_timestamp(9), 2))
    job.catch_up()
    trips.deliver(
        make_trip(2, 1, make_timestamp(8), 2), make_trip(3, 1, make_timestamp(10), 2)
    )
    weather.deliver((make_timestamp(9), None, None, None, None))
    job.catch_up()
    weather.deliver(
        *[(make_timestamp(hour), None, None, None, None) for hour in (8, 9, 10)]
    )
    assert collect_sorted(
        run_with_corrupted_files(job, location, "early_trips/batch_id=0"), "trip_id"
    ) == [(1,), (2,), (3,)]
