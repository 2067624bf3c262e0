"""Replay a static table as a stream, to backfill or test a streaming job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.storage import files
from docktide.storage.scratch import create_scratch_dir
from docktide.streaming.job import StreamJob

NUM_DELIVERIES = 3


class StreamReplay:
    """Partitions a table into deliveries and moves them one at a time into the source directory of ``stream``.

    ``delivery_col`` gives each row's zero-based delivery index. By default, rows are hash-partitioned in no
    chronological order. If ``max_bytes_per_batch`` is ``None``, a delivery is never split across micro-batches.
    """

    def __init__(
        self,
        rows: DataFrame,
        delivery_col: Column | None = None,
        max_bytes_per_batch: int | None = 256 * 2**30,
    ):
        self._spark = rows.sparkSession
        scratch_dir = create_scratch_dir(self._spark)
        self._pending = f"{scratch_dir}/pending"
        self._inbox = f"{scratch_dir}/inbox"
        delivery_col = (
            F.pmod(F.xxhash64(*rows.columns), NUM_DELIVERIES)
            if delivery_col is None
            else delivery_col
        )
        rows.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            self._pending
        )
        files.make_folder(self._spark, self._inbox)
        reader = self._spark.readStream.schema(rows.schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, delivery_index: int) -> None:
        """Move one delivery into the stream's source directory."""
        source_dir = f"{self._pending}/delivery={delivery_index}"
        if files.exists(self._spark, source_dir):
            files.move(self._spark, source_dir, f"{self._inbox}/{delivery_index}")


def run_replay(job: StreamJob, *replays: StreamReplay) -> DataFrame:
    """Replay all deliveries, restarting the job from its checkpoint between them, and return its result."""
    for delivery_index in range(NUM_DELIVERIES):
        for replay in replays:
            replay.deliver(delivery_index)
        job.catch_up()
    return job.result()
