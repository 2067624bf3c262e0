"""Load trip ledgers into the warehouse.

A load writes placeholder stations and quarantined records first, then the trips, and finally marks the ledgers
as loaded. Stations are always written before the trips that reference them, and every step is idempotent, so an
interrupted load can be completed by rerunning it.
"""

import logging
from dataclasses import astuple, dataclass
from itertools import batched
from operator import add
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.config import FENCE_MULTIPLIER, MIN_DURATION_SECONDS
from docktide.jobs.stations import insert_placeholder_stations
from docktide.operators.joins import restrict
from docktide.parallel import run_concurrently
from docktide.plans.gate import apply_quality_gate, has_required_keys, new_trips
from docktide.sources.landed_files import list_files
from docktide.sources.ledgers import Ledgers, parse_times, read_ledger_files
from docktide.storage.quarantine import write_quarantine
from docktide.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadTotals:
    """Row counts for a load. ``clean`` includes records whose trip is already in the warehouse."""

    clean: int = 0
    quarantined: int = 0
    recovered_stations: int = 0
    inserted: int = 0

    def __add__(self, other: Self) -> Self:
        return type(self)(*map(add, astuple(self), astuple(other)))


class LedgerLoad:
    """Load steps for a batch of ledgers, which is parsed and checked for valid durations once.

    All counts are collected as observed metrics during writes, so none requires an extra scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ledgers: Ledgers,
        min_duration: int = MIN_DURATION_SECONDS,
        multiplier: float = FENCE_MULTIPLIER,
    ):
        self.warehouse = warehouse
        self.ledgers = ledgers.summary
        self.records, metrics = materialize_with_metrics(
            ledgers.records().where(has_required_keys()), rows=F.count("*")
        )
        self.record_count = metrics["rows"]
        self.gated = apply_quality_gate(self.records, min_duration, multiplier)

    def store_placeholders(self) -> int:
        """Insert placeholders for unknown stations, including those in rejected records, and return the count."""
        return insert_placeholder_stations(self.warehouse, self.records)[1]

    def store_quarantine(self) -> int:
        """Write rejected records to the warehouse's quarantine folder and return the count."""
        return write_quarantine(
            self.gated.where(~F.col("is_clean")),
            self.ledgers,
            self.warehouse.quarantine_folder,
        )

    def find_new_trips(self) -> tuple[DataFrame, int]:
        """Return the first clean record for each new trip id, with timestamps parsed, and the row count."""
        return new_trips(
            parse_times(self.gated.where("is_clean")), self.warehouse.trips()
        )

    def commit(self, trips: DataFrame, count: int) -> None:
        """Append the new ``trips`` atomically, then mark the ledgers as loaded."""
        if count:
            self.warehouse.append_trips(trips)
        self.warehouse.loaded_ledgers.append(self.ledgers)


def insert_new_trips(warehouse: Warehouse, incoming_trips: DataFrame) -> int:
    """Append incoming trips with new ids and return the count. Existing trips are never updated."""
    with scratch_scope(warehouse.spark):
        trips, count = new_trips(incoming_trips, warehouse.trips())
        if count:
            warehouse.append_trips(trips)
    return count


def load_trips(
    warehouse: Warehouse,
    lines: DataFrame,
    min_duration: int = MIN_DURATION_SECONDS,
    multiplier: float = FENCE_MULTIPLIER,
) -> LoadTotals:
    """Load trips from raw ledger ``lines``. Nothing is written if there are no ledgers."""
    with scratch_scope(warehouse.spark):
        ledgers = Ledgers.of(lines)
        if not ledgers.count:
            logger.info("No ledgers to load")
            return LoadTotals()
        load = LedgerLoad(warehouse, ledgers, min_duration, multiplier)
        steps = [load.find_new_trips, load.store_placeholders, load.store_quarantine]
        (trips, inserted), recovered, quarantined = run_concurrently(
            warehouse.spark, steps
        )
        load.commit(trips, inserted)
    totals = LoadTotals(
        load.record_count - quarantined, quarantined, recovered, inserted
    )
    logger.info("Loaded ledgers: %s", totals)
    return totals


def resume_trip_load(warehouse: Warehouse, lines: DataFrame) -> LoadTotals:
    """Load ledgers, skipping any already committed with the same file name and content fingerprint."""
    with scratch_scope(warehouse.spark):
        ledgers = Ledgers.of(lines)
        pending = ledgers.summary.join(
            warehouse.loaded_ledgers.read(), ["source_file", "fingerprint"], "left_anti"
        )
        return load_trips(
            warehouse,
            restrict(lines, materialize(pending.select("source_file")), ledgers.few),
        )


def load_ledger_folder(
    warehouse: Warehouse, root: str, max_files: int = 1000
) -> LoadTotals:
    """Recursively load new and modified ``*.csv`` files under ``root`` in path order, in batches of ``max_files``.

    Files whose path, size and modification time match a completed load are skipped without being opened.
    """
    spark, totals = warehouse.spark, LoadTotals()
    listing = spark.createDataFrame(
        list_files(spark, root, ".csv"), schemas.LANDED_FILES
    )
    pending = listing.join(
        warehouse.loaded_files.read(), listing.columns, "left_anti"
    ).collect()
    for batch in batched(sorted(pending), max_files):
        with scratch_scope(spark):
            totals += load_trips(
                warehouse,
                read_ledger_files(spark, root, [file.source_file for file in batch]),
            )
        processed_files = spark.createDataFrame(batch, schemas.LANDED_FILES)
        warehouse.loaded_files.merge(
            processed_files, warehouse.loaded_files.last_batch_id() + 1
        )
    return totals
