"""Queries that load stations, weather and trips into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.jobs import flows as flow_jobs
from docktide.jobs import stations as station_jobs
from docktide.jobs import trips as trip_jobs
from docktide.jobs import weather as weather_jobs
from docktide.operators.joins import restrict
from docktide.operators.sequences import with_position
from docktide.plans import audits
from docktide.plans.gate import has_required_keys
from docktide.queries.inputs import (
    ledger_lines,
    load_station_fetches,
    load_weather_downloads,
    create_scratch_warehouse,
)
from docktide.sources import ledgers
from docktide.sources.tables import Tables
from docktide.storage.quarantine import read_quarantine
from docktide.storage.scratch import create_scratch_dir
from docktide.storage.warehouse import Warehouse


def ingest_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each district's latest usable station list to the CSV snapshot and return the snapshot."""
    snapshot_dir = f"{create_scratch_dir(spark)}/station_snapshot"
    station_jobs.ingest_station_feed(
        load_station_fetches(spark, data_dir), snapshot_dir
    )
    return station_jobs.read_snapshot(spark, snapshot_dir)


def seed_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new station dimension from the CSV snapshot and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    station_jobs.ingest_station_feed(
        load_station_fetches(spark, data_dir), warehouse.snapshot_folder
    )
    station_jobs.seed_stations(warehouse, warehouse.snapshot_folder)
    return warehouse.stations()


def upsert_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the station dimension and return the table with each station's upsert outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_stations")
    outcomes_df = station_jobs.upsert_stations(
        warehouse, load_station_fetches(spark, data_dir)
    )
    return warehouse.stations().join(outcomes_df, "station_id")


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of each station's name, location and capacity from the feed."""
    return station_jobs.rebuild_station_history(
        create_scratch_warehouse(spark, data_dir), load_station_fetches(spark, data_dir)
    )


def recover_ghost_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert placeholders for unknown stations in the staged trips and return the dimension with new rows flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_stations")
    placeholders_df, _ = station_jobs.insert_placeholder_stations(
        warehouse, Tables(spark, data_dir).staged_trips().where(has_required_keys())
    )
    recovered_flags_df = placeholders_df.select(
        "station_id", F.lit(True).alias("recovered")
    )
    return (
        warehouse.stations()
        .join(recovered_flags_df, "station_id", "left")
        .fillna({"recovered": False})
    )


def load_weather_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one year of the weather table with the monthly downloads and return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_weather")
    weather_jobs.load_weather_year(warehouse, load_weather_downloads(spark, data_dir))
    return warehouse.weather()


def read_trip_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all ledgers into a common schema, mapping columns by each file's header."""
    return ledgers.parse_ledgers(ledger_lines(spark, data_dir))


def ledger_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each ledger's header and the expected columns."""
    return ledgers.detect_header_drift(ledger_lines(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ledger records with an invalid duration and return the quarantined records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    trip_jobs.LedgerLoad(
        warehouse, ledgers.Ledgers.of(ledger_lines(spark, data_dir))
    ).store_quarantine()
    return read_quarantine(spark, warehouse.quarantine_folder)


def trip_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, quarantined, clean and inserted ledger records, per file and in total."""
    tables = Tables(spark, data_dir)
    return audits.trip_load_audit(
        ledger_lines(spark, data_dir), tables.trips(), tables.stations()
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledgers, adding placeholder stations and quarantining invalid rows, and return the full trip table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_stations", "fact_trips")
    trip_jobs.load_trips(warehouse, ledger_lines(spark, data_dir))
    return warehouse.trips()


def resume_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it and return the inserted trips with their ``run_no``.

    The first run commits half of the ledgers, then stops after writing the next ledger's placeholder stations and
    quarantined records but before writing its trips. The second run receives all ledgers and relies only on
    persisted state.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_stations", "fact_trips")
    initial_batch_id = warehouse.trip_batches.last_batch_id()
    lines_df = ledger_lines(spark, data_dir)
    files_df = with_position(lines_df.select("source_file").distinct(), ["source_file"])
    midpoint = files_df.count() // 2

    trip_jobs.load_trips(
        warehouse,
        restrict(
            lines_df, files_df.where(F.col("position") < midpoint).drop("position")
        ),
    )
    next_ledger_df = restrict(
        lines_df, files_df.where(F.col("position") == midpoint).drop("position")
    )
    interrupted_load = trip_jobs.LedgerLoad(
        warehouse, ledgers.Ledgers.of(next_ledger_df)
    )
    interrupted_load.store_placeholders()
    interrupted_load.store_quarantine()
    first_run_last_batch_id = warehouse.trip_batches.last_batch_id()

    reopened_warehouse = Warehouse(spark, warehouse.root)
    trip_jobs.resume_trip_load(reopened_warehouse, lines_df)
    inserted_df = reopened_warehouse.trip_batches.read().where(
        F.col("batch_id") > initial_batch_id
    )
    run_no = F.when(F.col("batch_id") <= first_run_last_batch_id, 1).otherwise(2)
    return inserted_df.select(
        "trip_id",
        "trip_duration_seconds",
        "source_file",
        "line_no",
        run_no.alias("run_no"),
    )


def insert_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged trips, deduplicating by trip ID (first write wins), and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_trips")
    initial_batch_id = warehouse.trip_batches.last_batch_id()
    trip_jobs.insert_new_trips(warehouse, Tables(spark, data_dir).staged_trips())
    return (
        warehouse.trip_batches.read()
        .where(F.col("batch_id") > initial_batch_id)
        .select(*schemas.TRIPS.names)
    )


def merge_late_trips_into_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station-hour aggregates, merge in late-arriving staged trips and return the changed rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_trips")
    return flow_jobs.merge_late_trips(warehouse, Tables(spark, data_dir).staged_trips())
