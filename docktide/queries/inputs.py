"""Helpers for loading query inputs from a data directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docktide.jobs.build import build_warehouse
from docktide.modeling.features import FeatureMatrix, build_feature_matrix
from docktide.modeling.model import ModelSettings, fit_flow_model, save_model
from docktide.sources.ledgers import read_ledger_lines
from docktide.sources.station_feed import read_station_fetches
from docktide.sources.tables import Tables
from docktide.sources.weather import read_weather_downloads
from docktide.storage.scratch import create_scratch_dir
from docktide.storage.warehouse import Warehouse


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip ledger lines from the ``ledgers`` CSV directory, falling back to the ``ledger_lines`` table."""
    return read_ledger_lines(spark, Tables(spark, data_dir).ledger_location())


def load_station_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station feed fetches from ``data_dir``."""
    return read_station_fetches(spark, Tables(spark, data_dir).location("station_feed"))


def load_weather_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly weather downloads from ``data_dir``."""
    return read_weather_downloads(
        spark, Tables(spark, data_dir).location("weather_files")
    )


def load_flow_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Build and materialize the training feature matrix for the trips in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return build_feature_matrix(
        tables.trips(), tables.weather(), tables.holidays()
    ).stored()


def train_and_save_model(features_df: DataFrame) -> str:
    """Fit the flow model on all rows, save it to a scratch directory and return the path."""
    spark = features_df.sparkSession
    model_dir = create_scratch_dir(spark)
    save_model(
        spark, fit_flow_model(features_df, ModelSettings.from_session(spark)), model_dir
    )
    return model_dir


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse containing copies of the given tables."""
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    build_warehouse(warehouse, Tables(spark, data_dir), table_names, for_lookups=False)
    return warehouse


@contextmanager
def catalogued_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty scratch warehouse with its own catalog database, which is dropped on exit."""
    database = f"docktide_{uuid.uuid4().hex}"
    try:
        yield Warehouse(spark, create_scratch_dir(spark), database)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
