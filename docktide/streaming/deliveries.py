"""Streaming ingestion of trip ledgers, typed trip records and station feed responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.jobs.trips import load_ledger_folder, load_trips
from docktide.plans.quality import delivery_quality
from docktide.schemas import STATION_ATTRIBUTES
from docktide.sources.station_feed import parse_documents, parse_station_entries
from docktide.storage.scratch import materialize
from docktide.storage.warehouse import Warehouse
from docktide.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job


def build_trip_load_job(
    lines_df: DataFrame, warehouse: Warehouse, location: str
) -> StreamJob:
    """Build a job that loads a stream of ledger lines. Its result is the trips loaded from ledgers.

    Each ledger must arrive within one micro-batch, because its outlier threshold depends on the whole file.
    The load is idempotent, so replaying a batch is safe.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_trips(warehouse, materialize(batch_df))

    return build_foreach_batch_job(
        lines_df, location, process_batch, partial(_read_ledger_trips, warehouse)
    )


def watch_ledger_folder(
    root: str, warehouse: Warehouse, location: str, max_files_per_batch: int = 1000
) -> StreamJob:
    """Build a job that loads new or modified ``*.csv`` files under ``root``. Files must be complete when moved in.

    Spark's file source would skip names that begin with an underscore and batch a backlog by modification time, which
    changes which duplicate trip is kept. Instead, each trigger lists the directory tree and loads files in path order.
    """
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        load_ledger_folder(warehouse, root, max_files_per_batch)

    return build_foreach_batch_job(
        trigger_df, location, process_batch, partial(_read_ledger_trips, warehouse)
    )


def _read_ledger_trips(warehouse: Warehouse) -> DataFrame:
    return warehouse.trip_batches.read().where(F.col("source_file").isNotNull())


def build_quality_monitor_job(
    staged_trips_df: DataFrame, stations_df: DataFrame, location: str
) -> StreamJob:
    """Build a job that maintains row counts and per-rule violation counts for each source file."""
    return build_upsert_job(
        delivery_quality(staged_trips_df, stations_df), ["source_file"], location
    )


def build_station_state_job(feed_df: DataFrame, location: str) -> StreamJob:
    """Build a job that upserts each station's latest record. Late data never overwrites a newer record."""
    latest_stations_df = (
        parse_station_entries(parse_documents(feed_df))
        .dropna(subset="station_id")
        .groupBy("station_id")
        .agg(
            F.max_by(F.struct(*STATION_ATTRIBUTES), "recency").alias("latest"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select("station_id", "latest.*", "first_seen", "last_seen")
    )
    return build_upsert_job(latest_stations_df, ["station_id"], location)
