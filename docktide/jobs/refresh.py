"""Run the end-to-end refresh, from raw inputs to dashboard feeds."""

from dataclasses import dataclass
from datetime import date

from docktide.config import WEATHER_YEAR
from docktide.jobs.feeds import FeedExport, export_dashboard_feeds
from docktide.jobs.forecast import deploy_scenario_forecast, train_flow_model
from docktide.jobs.stations import ingest_station_feed, seed_stations
from docktide.jobs.trips import load_trips
from docktide.jobs.weather import load_weather_year
from docktide.modeling import scenarios
from docktide.modeling.features import build_feature_matrix
from docktide.modeling.model import ModelSettings
from docktide.sources.ledgers import read_ledger_lines
from docktide.sources.station_feed import read_station_fetches
from docktide.sources.tables import read_holidays
from docktide.sources.weather import read_weather_downloads
from docktide.storage.scratch import scratch_scope
from docktide.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RawInputs:
    """Paths to the raw inputs. Each is a folder of raw files or a ``.parquet`` table of their contents."""

    station_feed: str
    weather: str
    ledgers: str
    holidays: str | None = None


def refresh(
    inputs: RawInputs,
    warehouse: Warehouse,
    feeds_folder: str,
    year: int = WEATHER_YEAR,
    forecast_start: date = scenarios.DEFAULT_START,
    forecast_days: int = scenarios.DEFAULT_DAYS,
    settings: ModelSettings = ModelSettings(),
) -> dict[str, FeedExport]:
    """Load stations, weather and trips, train the model, write its forecast and export the feeds.

    The snapshot, quarantine table and model are stored in the warehouse folder. Rerunning with the
    same inputs does not create duplicates.
    """
    spark = warehouse.spark
    warehouse.set_up()
    ingest_station_feed(
        read_station_fetches(spark, inputs.station_feed), warehouse.snapshot_folder
    )
    seed_stations(warehouse, warehouse.snapshot_folder)
    load_weather_year(warehouse, read_weather_downloads(spark, inputs.weather), year)
    load_trips(warehouse, read_ledger_lines(spark, inputs.ledgers))
    with scratch_scope(spark):
        matrix = build_feature_matrix(
            warehouse.trips(),
            warehouse.weather(),
            read_holidays(spark, inputs.holidays),
        )
        train_flow_model(matrix.stored().rows, warehouse.model_folder, settings)
    deploy_scenario_forecast(
        warehouse, warehouse.model_folder, forecast_start, forecast_days
    )
    return export_dashboard_feeds(warehouse, feeds_folder)
