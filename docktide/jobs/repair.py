"""Repair a warehouse so that its data quality checks pass and its foreign keys can be declared."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docktide import schemas
from docktide.config import MIN_DURATION_SECONDS, QUARANTINE_REASON
from docktide.operators.joins import union_by_name
from docktide.plans import quality
from docktide.plans.gate import DURATION
from docktide.plans.station_dimension import (
    distinct_station_ids,
    build_placeholder_stations,
)
from docktide.storage import files
from docktide.storage.batches import AppendTable
from docktide.storage.relational import table_definitions
from docktide.storage.scratch import materialize, scratch_scope
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFINITIONS_FILE = "relational_schema.sql"

_QUARANTINE_SCHEMA = schemas.extend_schema(schemas.TRIPS, reason=StringType())


def removed_trips(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table of trips removed by repairs, each with its ``reason``."""
    return AppendTable(
        warehouse.spark, warehouse.location("removed_trips"), _QUARANTINE_SCHEMA
    )


def repair_warehouse(
    warehouse: Warehouse, min_seconds: int = MIN_DURATION_SECONDS
) -> DataFrame:
    """Repair the tables and return one row per inserted or updated station and per removed trip.

    Inserts placeholders for unknown stations and sets negative capacities to null. Trips that lack a station or are
    shorter than ``min_seconds`` are then appended to :func:`removed_trips` before being deleted. Rerunning completes
    an interrupted repair and leaves valid data unchanged. The persisted tables are then validated, and their DDL,
    including all key constraints, is written to :data:`DEFINITIONS_FILE`.
    """
    spark = warehouse.spark
    with scratch_scope(spark) as scope:
        changes = union_by_name(
            _repair_stations(warehouse), _quarantine_trips(warehouse, min_seconds)
        )
        report = scope.keep(
            changes.select("table_name", "station_id", "trip_id", "reason", "old_value")
        )
    trips = warehouse.trips()
    stations = warehouse.stations()
    checks = union_by_name(
        quality.check_data_contracts(trips, stations, min_seconds),
        quality.check_foreign_keys(trips, warehouse.forecasts(), stations),
    )
    if failed_checks := [
        check.contract for check in checks.collect() if not check.passed
    ]:
        raise RuntimeError(
            f"the repaired warehouse still fails: {', '.join(failed_checks)}"
        )
    with files.publishing(
        spark, warehouse.location(DEFINITIONS_FILE), replace=True
    ) as staging_path:
        files.write_text(spark, staging_path, table_definitions())
    logger.info("The warehouse passes its quality and foreign key checks")
    return report


def _repair_stations(warehouse: Warehouse) -> DataFrame:
    stations = warehouse.stations()
    is_negative = F.col("capacity") < 0
    fk_ids = [
        distinct_station_ids(warehouse.read(table, schemas.WAREHOUSE[table]), columns)
        for table, columns in schemas.STATION_FOREIGN_KEYS.items()
    ]
    inserts = materialize(
        build_placeholder_stations(
            union_by_name(*fk_ids).subtract(stations.select("station_id"))
        )
    )
    changes = materialize(
        union_by_name(
            inserts.select("station_id", F.lit("UNKNOWN_STATION").alias("reason")),
            stations.where(is_negative).select(
                "station_id",
                F.lit("NEGATIVE_CAPACITY").alias("reason"),
                F.col("capacity").alias("old_value"),
            ),
        )
    )
    if not changes.isEmpty():
        repaired_stations = stations.withColumn(
            "capacity", F.when(~is_negative, F.col("capacity"))
        )
        warehouse.replace_stations(union_by_name(repaired_stations, inserts))
    return changes.withColumn("table_name", F.lit("dim_stations"))


def _quarantine_trips(warehouse: Warehouse, min_seconds: int) -> DataFrame:
    reason = F.when(quality.is_missing_station(), "ERR_MISSING_STATION").when(
        F.col(DURATION) < min_seconds, QUARANTINE_REASON
    )
    invalid_trips = materialize(
        warehouse.trips().withColumn("reason", reason).where(reason.isNotNull())
    )
    if not invalid_trips.isEmpty():
        quarantine = removed_trips(warehouse)
        quarantine.append(invalid_trips.exceptAll(quarantine.read().drop("batch_id")))
        warehouse.keep_trips(reason.isNull())
    return invalid_trips.select(
        F.lit("fact_trips").alias("table_name"),
        "trip_id",
        "reason",
        F.col(DURATION).alias("old_value"),
    )
