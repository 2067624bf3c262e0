"""Incrementally maintain the station-hour aggregate table from the trip table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.jobs.trips import insert_new_trips
from docktide.plans.flows import station_hours
from docktide.plans.gate import apply_quality_gate
from docktide.storage.batches import CounterTable
from docktide.storage.scratch import scratch_scope
from docktide.storage.warehouse import Warehouse

_KEYS = ["station_id", "demand_hour"]


def station_hour_table(spark: SparkSession, location: str) -> CounterTable:
    """Return the station-hour table stored at ``location``."""
    return CounterTable(spark, location, schemas.STATION_HOURS, _KEYS)


def sync_station_hours(warehouse: Warehouse) -> CounterTable:
    """Merge unprocessed trip batches into the warehouse's station-hour table and return the table.

    Each update uses the id of the last trip batch it includes. Progress is therefore committed atomically
    with the counts, so a failure cannot cause trips to be double-counted.
    """
    warehouse.batch_inserted_trips()
    table = station_hour_table(warehouse.spark, warehouse.station_hours_folder)
    last_batch_id = table.last_batch_id()
    if pending_batch_ids := [
        batch_id
        for batch_id in warehouse.trip_batches.batch_ids()
        if batch_id > last_batch_id
    ]:
        table.merge(
            station_hours(warehouse.trip_batches.read(pending_batch_ids)),
            pending_batch_ids[-1],
        )
    return table


def merge_late_trips(warehouse: Warehouse, late_trips: DataFrame) -> DataFrame:
    """Insert new, valid late-arriving trips and merge them into the station-hour table, regardless of their age.

    Returns the changed station-hours, with ``outcome`` set to ``updated`` or ``inserted``.
    """
    previous_batch_id = sync_station_hours(warehouse).last_batch_id()
    with scratch_scope(warehouse.spark):
        insert_new_trips(warehouse, apply_quality_gate(late_trips).where("is_clean"))
    table = sync_station_hours(warehouse)
    changed_keys = table.keys_changed_since(previous_batch_id)
    existing = table.read(as_of=previous_batch_id, only=changed_keys).select(
        *_KEYS, F.lit("updated").alias("outcome")
    )
    return (
        table.read(only=changed_keys)
        .join(existing, _KEYS, "left")
        .fillna({"outcome": "inserted"})
    )
