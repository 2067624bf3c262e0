"""Maintain the station dimension: snapshot, initial load, placeholders, upserts and history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.plans import station_dimension
from docktide.sources.station_feed import (
    USABLE,
    get_latest_documents,
    parse_documents,
    parse_station_entries,
)
from docktide.storage.csv_files import read_csv, replace_csv
from docktide.storage.scratch import materialize, materialize_with_metrics
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _get_latest_entries(fetches: DataFrame) -> DataFrame:
    """Return the entries from each district's latest usable document. Unusable fetches are skipped with a warning."""
    documents = materialize(get_latest_documents(fetches))
    for status, skipped_count in (
        documents.where(F.col("status") != USABLE)
        .groupBy("status")
        .sum("fetches")
        .collect()
    ):
        logger.warning("Skipped %d %s station fetches", skipped_count, status)
    return parse_station_entries(documents)


def ingest_station_feed(fetches: DataFrame, snapshot_path: str) -> None:
    """Overwrite the CSV snapshot with each district's latest station list."""
    replace_csv(
        _get_latest_entries(fetches).select(*schemas.STATIONS.names), snapshot_path
    )


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the station snapshot using the station table schema."""
    return read_csv(spark, snapshot_path, schemas.STATIONS)


def seed_stations(warehouse: Warehouse, snapshot_path: str) -> bool:
    """Seed a missing or empty station table from the snapshot, and return whether it was seeded."""
    if not warehouse.stations().isEmpty():
        return False
    warehouse.replace_stations(
        station_dimension.deduplicate_stations(
            read_snapshot(warehouse.spark, snapshot_path)
        )
    )
    return True


def insert_placeholder_stations(
    warehouse: Warehouse, trips: DataFrame
) -> tuple[DataFrame, int]:
    """Insert placeholders for unknown stations referenced by ``trips``. Returns the inserted rows and their count."""
    fk_ids = station_dimension.distinct_station_ids(
        trips, schemas.STATION_FOREIGN_KEYS["fact_trips"]
    )
    missing_ids = fk_ids.join(warehouse.stations(), "station_id", "left_anti")
    placeholders, metrics = materialize_with_metrics(
        station_dimension.build_placeholder_stations(missing_ids), rows=F.count("*")
    )
    if metrics["rows"]:
        warehouse.append_stations(placeholders)
    return placeholders, metrics["rows"]


def upsert_stations(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Upsert stations from the feed without deleting any. Returns each station's ``outcome``."""
    merged = materialize(
        station_dimension.merge_stations(
            warehouse.stations(), _get_latest_entries(fetches)
        )
    )
    if not merged.where(F.col("outcome") != "unchanged").isEmpty():
        warehouse.replace_stations(merged)
    return merged.select("station_id", "outcome")


def rebuild_station_history(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Overwrite the ``station_history`` table with the station versions from all ``fetches``, and return it."""
    history = station_dimension.station_history(
        parse_station_entries(parse_documents(fetches))
    )
    warehouse.replace("station_history", history)
    return warehouse.read("station_history", history.schema)
