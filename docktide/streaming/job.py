"""Shared utilities for starting and resuming streaming jobs and writing their output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docktide.storage.batches import KeyedTable
from docktide.storage.scratch import is_local, scratch_scope

# There is no watermark, so state never expires. Keep it on disk in RocksDB, with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a reader for its current output. All state is stored under ``location``."""

    spark: SparkSession
    writer: DataStreamWriter
    location: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        # Each shuffle partition opens its own state store, so Spark's default of 200 is too many in local mode.
        local_defaults = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with _session_defaults(
            self.spark,
            _STATE_STORE_DEFAULTS | (local_defaults if is_local(self.spark) else {}),
        ):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup, so it retains them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_foreach_batch_job(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build an update-mode ``foreachBatch`` job. Batches can be replayed, so ``process_batch`` must be idempotent."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    return StreamJob(stream_df.sparkSession, writer, location, read_result)


def build_upsert_job(
    aggregated_df: DataFrame, keys: list[str], location: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into a table, writing only the rows each batch changes."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{location}/table", aggregated_df.schema, keys
    )
    return build_foreach_batch_job(aggregated_df, location, table.merge, table.read)
