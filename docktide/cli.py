"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docktide import config
from docktide.jobs import (
    build,
    feeds,
    flows,
    forecast,
    relational,
    repair,
    stations,
    trips,
    weather,
)
from docktide.jobs.refresh import RawInputs, refresh
from docktide.modeling import scenarios
from docktide.modeling.features import build_feature_matrix
from docktide.modeling.model import ModelSettings
from docktide.operators.joins import union_by_name
from docktide.plans import quality
from docktide.queries import (
    data_quality,
    forecasting,
    loading,
    operations,
    publishing,
    reports,
    streams,
)
from docktide.sources.ledgers import read_ledger_lines
from docktide.sources.station_feed import read_station_fetches
from docktide.sources.tables import Tables, is_parquet_table, read_holidays
from docktide.sources.weather import read_weather_downloads
from docktide.storage.relational import Database
from docktide.storage.warehouse import Warehouse
from docktide.streaming.deliveries import watch_ledger_folder

_OPTIONS = {
    "data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "station-feed": {
        "required": True,
        "help": "folder of JSON station lists, or a .parquet table of fetches",
    },
    "weather": {
        "required": True,
        "help": "folder of monthly weather CSV files, or a .parquet table of downloads",
    },
    "ledgers": {
        "required": True,
        "help": "folder tree of trip CSV files, or a .parquet table of their lines",
    },
    "holidays": {
        "help": "holiday calendar as CSV or a .parquet table; by default the statutory days of 2025"
    },
    "feeds": {"required": True, "help": "folder for the dashboard's CSV feeds"},
    "jdbc-url": {"required": True, "help": "address of the relational database"},
    "year": {
        "type": int,
        "default": config.WEATHER_YEAR,
        "help": "weather year to replace",
    },
    "start": {
        "type": date.fromisoformat,
        "default": scenarios.DEFAULT_START,
        "help": "first day of the forecast",
    },
    "days": {
        "type": int,
        "default": scenarios.DEFAULT_DAYS,
        "help": "length of the forecast",
    },
    "scenario": {
        "choices": list(scenarios.SCENARIOS),
        "default": "heatwave",
        "help": "weather to assume",
    },
    "foreign-keys": {
        "action": "store_true",
        "help": "also declare the station keys; repair the warehouse first",
    },
    "once": {
        "action": "store_true",
        "help": "stop when everything that has landed is loaded",
    },
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            publishing,
            reports,
            data_quality,
            operations,
            forecasting,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _any_export_failed(exports: dict[str, feeds.FeedExport]) -> bool:
    return any(export.rows is None for export in exports.values())


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the full pipeline, from raw inputs to dashboard feeds."""
    inputs = RawInputs(args.station_feed, args.weather, args.ledgers, args.holidays)
    settings = ModelSettings.from_session(warehouse.spark)
    return _any_export_failed(
        refresh(
            inputs, warehouse, args.feeds, args.year, args.start, args.days, settings
        )
    )


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Populate an empty warehouse from existing Parquet tables."""
    build.build_warehouse(warehouse, Tables(warehouse.spark, args.data))


def _load_stations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the station snapshot, seed or upsert the station table, and rebuild its history."""
    fetches = read_station_fetches(warehouse.spark, args.station_feed)
    stations.ingest_station_feed(fetches, warehouse.snapshot_folder)
    if not stations.seed_stations(warehouse, warehouse.snapshot_folder):
        stations.upsert_stations(warehouse, fetches)
    stations.rebuild_station_history(warehouse, fetches)


def _load_weather(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite one year of weather data."""
    weather.load_weather_year(
        warehouse, read_weather_downloads(warehouse.spark, args.weather), args.year
    )


def _load_trips(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load new or changed ledgers, resuming any interrupted load."""
    if is_parquet_table(args.ledgers):
        trips.resume_trip_load(
            warehouse, read_ledger_lines(warehouse.spark, args.ledgers)
        )
    else:
        trips.load_ledger_folder(warehouse, args.ledgers)


def _watch_ledgers(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load ledgers continuously as they land in a folder."""
    job = watch_ledger_folder(
        args.ledgers, warehouse, warehouse.location("ledger_stream")
    )
    if args.once:
        job.catch_up()
    else:
        job.start(processingTime="1 minute").awaitTermination()


def _count_flows(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Incrementally update the station-hour table with newly loaded trips."""
    flows.sync_station_hours(warehouse)


def _train(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Cross-validate, fit and save the flow model."""
    spark = warehouse.spark
    matrix = build_feature_matrix(
        warehouse.trips(), warehouse.weather(), read_holidays(spark, args.holidays)
    ).stored()
    forecast.train_flow_model(
        matrix.rows, warehouse.model_folder, ModelSettings.from_session(spark)
    ).show()


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the forecast table with the saved model's predictions for a scenario."""
    scenario = scenarios.SCENARIOS[args.scenario]
    forecast.deploy_scenario_forecast(
        warehouse, warehouse.model_folder, args.start, args.days, scenario
    )


def _export(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Export the five dashboard feeds; exits with 1 if any failed."""
    return _any_export_failed(feeds.export_dashboard_feeds(warehouse, args.feeds))


def _check(warehouse: Warehouse, _args: argparse.Namespace) -> bool:
    """Run the data quality, primary key and foreign key checks; exits with 1 if any failed."""
    trips_df = warehouse.trips()
    stations_df = warehouse.stations()
    forecasts_df = warehouse.forecasts()
    results = union_by_name(
        quality.check_data_contracts(trips_df, stations_df),
        quality.check_primary_keys(
            trips_df, stations_df, warehouse.weather(), forecasts_df
        ),
        quality.check_foreign_keys(trips_df, forecasts_df, stations_df),
    ).collect()
    for result in results:
        print(
            f"{'ok' if result.passed else 'FAILED':6} {result.contract}: {result.invalid_count} invalid rows"
        )
    return not all(result.passed for result in results)


def _repair(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Add missing stations and quarantine invalid trips so that the checks pass."""
    repair.repair_warehouse(warehouse).groupBy("table_name", "reason").count().show(
        truncate=False
    )


def _mirror(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Sync the warehouse to a relational database."""
    database = Database(warehouse.spark, args.jdbc_url)
    relational.sync_relational_warehouse(warehouse, database, args.foreign_keys)
    relational.control_totals(database).show()


# Each job returns a truthy value to signal failure.
_COMMANDS = {
    "refresh": (
        _refresh,
        [
            "station-feed",
            "weather",
            "ledgers",
            "holidays",
            "feeds",
            "year",
            "start",
            "days",
        ],
    ),
    "build": (_build, ["data"]),
    "load-stations": (_load_stations, ["station-feed"]),
    "load-weather": (_load_weather, ["weather", "year"]),
    "load-trips": (_load_trips, ["ledgers"]),
    "watch-ledgers": (_watch_ledgers, ["ledgers", "once"]),
    "count-flows": (_count_flows, []),
    "train": (_train, ["holidays"]),
    "forecast": (_forecast, ["start", "days", "scenario"]),
    "export": (_export, ["feeds"]),
    "check": (_check, []),
    "repair": (_repair, []),
    "mirror": (_mirror, ["jdbc-url", "foreign-keys"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docktide", description="Analytics for docked bike-share networks."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        job_parser.add_argument(
            "--database", help="catalog database in which to offer the tables and views"
        )
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
        job_parser.set_defaults(job=job)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=list(named_queries()), metavar="NAME")
    query_parser.add_argument("--data", **_OPTIONS["data"])
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in named_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docktide").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"docktide {args.command}").getOrCreate()
    if args.command == "query":
        result = named_queries()[args.name](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
        return 0

    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.set_up()
    return 1 if args.job(warehouse, args) else 0
