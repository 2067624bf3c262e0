"""Tests for batch job output, idempotency and failure recovery."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from docktide import schemas
from docktide.jobs import flows, stations, trips
from docktide.jobs.feeds import export_dashboard_feeds
from docktide.jobs.weather import load_weather_year
from docktide.plans.flows import hourly_inventory_delta, station_hours
from docktide.plans.revenue import network_scorecard
from docktide.queries.inputs import (
    ledger_lines,
    load_station_fetches,
    load_weather_downloads,
    create_scratch_warehouse,
)
from docktide.sources.tables import Tables
from docktide.storage import files
from docktide.storage.quarantine import read_quarantine
from docktide.storage.warehouse import Warehouse
from tests import awkward_network
from tests.support import (
    LEDGER_HEADER,
    make_timestamp,
    count_jobs,
    create_df,
    create_ledger_df,
    collect_sorted,
    make_station,
    make_trip,
    write_tables,
    write_text,
)

# For rows with non-null keys, duration Q1 = 240 and Q3 = 625, so the upper IQR outlier threshold is 1202.5.
EXAMPLE_LEDGER = [
    LEDGER_HEADER,
    "1,59,1,1/6/2025 8:00,8,1/6/2025 8:00:59,10,Member",
    "2,60,1,1/6/2025 8:05,2,1/6/2025 8:06,10,Member",
    "3,300,1,1/6/2025 8:10,2,1/6/2025 8:15,11,Member",
    "4,400,2,1/6/2025 8:55,1,1/6/2025 9:01:40,10,Member",
    "5,500,1,1/6/2025 9:10,9,1/6/2025 9:18:20,11,Member",
    "6,600,1,1/6/2025 12:00,2,1/6/2025 12:10,10,Member",
    "6,700,2,1/6/2025 12:30,1,1/6/2025 12:41:40,12,Member",
    "7,5000,2,1/6/2025 13:00,1,1/6/2025 14:23:20,12,Member",
    "8,,1,1/6/2025 15:00,2,1/6/2025 15:05,12,Member",
    "9,300,1,1/6/2025 16:00,,1/6/2025 16:05,12,Member",
]
LONG_RIDES_LEDGER = [LEDGER_HEADER, "7,5000,2,,30", "6,5000,2,,1", "10,5,31,,1"]
TWO_LEDGERS = {"a/rides.csv": EXAMPLE_LEDGER, "b/rides.csv": LONG_RIDES_LEDGER}


def read_warehouse_state(warehouse):
    quarantine_df = read_quarantine(warehouse.spark, warehouse.quarantine_folder)
    return (
        collect_sorted(warehouse.trips()),
        collect_sorted(warehouse.stations()),
        collect_sorted(quarantine_df),
    )


@pytest.fixture(scope="module")
def unbroken_state(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    trips.load_trips(warehouse, create_ledger_df(spark, TWO_LEDGERS))
    return read_warehouse_state(warehouse)


def test_load_trips_matches_hand_computed_results(spark, warehouse):
    warehouse.append_stations(
        create_df(
            spark, schemas.STATIONS, [make_station(1), make_station(2), make_station(3)]
        )
    )
    lines_df = create_ledger_df(spark, {"rides.csv": EXAMPLE_LEDGER})
    totals = trips.load_trips(warehouse, lines_df)
    assert totals == trips.LoadTotals(
        clean=6, quarantined=3, recovered_stations=2, inserted=5
    )
    assert trips.load_trips(warehouse, lines_df) == trips.LoadTotals(
        clean=6, quarantined=3
    )
    assert collect_sorted(hourly_inventory_delta(warehouse.trips())) == [
        (1, make_timestamp(8), 0, 2, -2),
        (1, make_timestamp(9), 1, 1, 0),
        (1, make_timestamp(12), 0, 1, -1),
        (2, make_timestamp(8), 2, 1, 1),
        (2, make_timestamp(12), 1, 0, 1),
        (9, make_timestamp(9), 1, 0, 1),
    ]
    assert collect_sorted(
        network_scorecard(warehouse.trips(), warehouse.stations())
    ) == [(5, 5, 1, Decimal("13.50"))]
    quarantine_df = read_quarantine(spark, warehouse.quarantine_folder)
    expected_rejected = [
        (1, "1/6/2025 8:00"),
        (7, "1/6/2025 13:00"),
        (8, "1/6/2025 15:00"),
    ]
    assert collect_sorted(quarantine_df, "trip_id", "start_time") == expected_rejected


def test_duration_outlier_threshold_is_computed_per_ledger(unbroken_state):
    trip_rows, _, quarantine_rows = unbroken_state
    assert [row[:2] for row in trip_rows if row[0] >= 6] == [(6, 600), (7, 5000)]
    assert {(row[0], row[2]) for row in quarantine_rows} >= {
        ("a/rides.csv", 7),
        ("b/rides.csv", 10),
    }


def test_load_trips_is_noop_for_empty_input(spark, warehouse):
    assert (
        trips.load_trips(warehouse, create_ledger_df(spark, {})) == trips.LoadTotals()
    )
    assert not files.exists(spark, warehouse.root)


@pytest.mark.parametrize("unpublished", ["fact_trips", "loaded_ledgers"])
def test_trip_load_resumes_after_commit_failure(
    spark, warehouse, unbroken_state, monkeypatch, unpublished
):
    original_move = files.move

    def move_with_injected_failure(spark, source, target):
        if f"/{unpublished}/" in target:
            raise OSError("storage went away")
        original_move(spark, source, target)

    lines_df = create_ledger_df(spark, TWO_LEDGERS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", move_with_injected_failure)
        trips.load_trips(warehouse, lines_df)
    assert warehouse.trips().count() == (0 if unpublished == "fact_trips" else 6)

    trips.resume_trip_load(warehouse, lines_df)
    assert trips.resume_trip_load(warehouse, lines_df) == trips.LoadTotals()
    assert read_warehouse_state(warehouse) == unbroken_state


def test_corrected_ledger_is_reloaded_and_clears_only_its_own_quarantine(
    spark, warehouse
):
    trips.resume_trip_load(warehouse, create_ledger_df(spark, TWO_LEDGERS))
    corrected_ledgers = {**TWO_LEDGERS, "b/rides.csv": [LEDGER_HEADER, "10,500,31,,1"]}
    assert trips.resume_trip_load(
        warehouse, create_ledger_df(spark, corrected_ledgers)
    ) == trips.LoadTotals(clean=1, inserted=1)
    assert (
        collect_sorted(
            read_quarantine(spark, warehouse.quarantine_folder), "source_file"
        )
        == [("a/rides.csv",)] * 3
    )


def test_insert_new_trips_is_idempotent(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, "fact_trips")
    staged_df = Tables(spark, awkward_dir).staged_trips()
    existing_rows = set(collect_sorted(warehouse.trips()))
    num_inserted = trips.insert_new_trips(warehouse, staged_df)
    assert num_inserted > 0 and trips.insert_new_trips(warehouse, staged_df) == 0
    assert warehouse.trips().count() == len(
        existing_rows
    ) + num_inserted and existing_rows < set(collect_sorted(warehouse.trips()))


def test_station_hours_merge_is_idempotent_and_matches_full_recompute(
    spark, awkward_dir
):
    warehouse = create_scratch_warehouse(spark, awkward_dir, "fact_trips")
    staged_df = Tables(spark, awkward_dir).staged_trips()
    assert not flows.merge_late_trips(warehouse, staged_df).isEmpty()
    assert flows.merge_late_trips(warehouse, staged_df).isEmpty()
    warehouse.append_trips(
        create_df(spark, schemas.TRIPS, [make_trip(1, 1, datetime(2025, 3, 9, 2), 2)])
    )
    assert collect_sorted(flows.sync_station_hours(warehouse).read()) == collect_sorted(
        station_hours(warehouse.trips())
    )


def test_station_table_is_seeded_only_when_missing_or_empty(spark, warehouse, caplog):
    warehouse.replace_stations(create_df(spark, schemas.STATIONS, []))
    for station_id, should_seed in [(1, True), (2, False)]:
        body = json.dumps({"data": {"stations": [{"station_id": station_id}]}})
        fetches_df = create_df(
            spark,
            schemas.STATION_FETCHES,
            [(1, 1, make_timestamp(), 200, body), (2, 1, make_timestamp(1), 503, None)],
        )
        stations.ingest_station_feed(fetches_df, warehouse.snapshot_folder)
        assert collect_sorted(
            stations.read_snapshot(spark, warehouse.snapshot_folder), "station_id"
        ) == [(station_id,)]
        assert (
            stations.seed_stations(warehouse, warehouse.snapshot_folder) == should_seed
        )
    assert collect_sorted(warehouse.stations(), "station_id") == [(1,)]
    assert "Skipped 1 failed station fetches" in caplog.text


def test_station_and_weather_loads_are_idempotent(spark, awkward_dir, caplog):
    warehouse = create_scratch_warehouse(
        spark, awkward_dir, "dim_stations", "dim_weather"
    )
    states = []
    for _ in range(2):
        outcomes_df = stations.upsert_stations(
            warehouse, load_station_fetches(spark, awkward_dir)
        )
        load_weather_year(warehouse, load_weather_downloads(spark, awkward_dir))
        states.append(
            (collect_sorted(warehouse.stations()), collect_sorted(warehouse.weather()))
        )
    assert states[0] == states[1] and set(collect_sorted(outcomes_df, "outcome")) == {
        ("unchanged",)
    }
    assert "2025-02.csv: HTTP status 503" in caplog.text


def test_export_overwrites_feeds_and_preserves_order_and_format(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        exports = export_dashboard_feeds(Tables(spark, data_dir), str(tmp_path))
    station_names = {
        row.station_id: row.station_name for row in exports["archetypes"].rows.collect()
    }
    assert station_names == {
        row[0]: row[1]
        for row in awkward_network.generate_tables()["dim_stations"]
        if row[0] != 50
    }
    for feed in ("temporal", "weather"):
        file = tmp_path / f"{feed}.csv"
        losses = [
            Decimal(line.split(",")[1]) for line in file.read_text().splitlines()[1:]
        ]
        assert len(losses) > 2 and losses == sorted(losses, reverse=True)
    forecast_map = "".join(
        map(Path.read_text, (tmp_path / "forecast_map").glob("*.csv"))
    )
    assert "\n2025-03-09 02:00:00,8,,10.001000,20.001000," in forecast_map
    assert '" Hub, ""central""\n東口 "' in forecast_map


def test_failed_feed_does_not_block_other_exports(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in awkward_network.generate_tables().items()
        if name != "dim_weather"
    }
    exports = export_dashboard_feeds(
        Tables(spark, write_tables(tmp_path, tables)), str(tmp_path / "feeds")
    )
    assert [
        feed for feed, export in exports.items() if export.status != "exported"
    ] == ["weather"]
    assert (
        exports["weather"].row_count is None and exports["forecast_map"].row_count > 0
    )


def test_load_trips_stays_within_spark_job_limit(spark, sample_dir):
    warehouse = create_scratch_warehouse(
        spark, sample_dir, "dim_stations", "fact_trips"
    )
    lines_df = ledger_lines(spark, sample_dir)
    totals, num_jobs = count_jobs(spark, lambda: trips.load_trips(warehouse, lines_df))
    assert min(totals.inserted, totals.quarantined) > 0 and num_jobs <= 27, num_jobs


def test_incremental_load_rereads_only_modified_files(warehouse, tmp_path, monkeypatch):
    ledger_dir = tmp_path / "ledgers"
    read_calls = []
    original_read = trips.read_ledger_files
    monkeypatch.setattr(
        trips,
        "read_ledger_files",
        lambda *args: read_calls.append(args[-1]) or original_read(*args),
    )
    for name, lines in TWO_LEDGERS.items():
        write_text(ledger_dir / name, lines)
    assert trips.load_ledger_folder(warehouse, str(ledger_dir)).inserted == 6
    assert trips.load_ledger_folder(warehouse, str(ledger_dir)) == trips.LoadTotals()
    write_text(ledger_dir / "b/rides.csv", [LEDGER_HEADER, "10,500,31,,1"])
    assert trips.load_ledger_folder(warehouse, str(ledger_dir)) == trips.LoadTotals(
        clean=1, inserted=1
    )
    assert read_calls == [["a/rides.csv", "b/rides.csv"], ["b/rides.csv"]]
