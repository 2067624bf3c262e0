"""Parquet tables written as a sequence of numbered batches.

Each batch is one partition directory, committed atomically by a single rename. Writing an existing batch ID
stores nothing, so retried loads and replayed micro-batches are idempotent.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from docktide.operators.joins import restrict, union_by_name
from docktide.operators.partitions import spread
from docktide.schemas import conform_to_schema, empty, extend_schema
from docktide.storage import files

_BATCH_FOLDER_PATTERN = re.compile(r"batch_id=(\d+)")

# A keyed table's change batches, followed by snapshots that each compact batches from the previous level.
_COMPACTION_LEVELS = ("changes", "snapshots", "snapshots_2", "snapshots_3")


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read all Parquet files currently under a directory using ``schema``. A missing directory is read as empty."""
    if not files.children(spark, location):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as a date or batch ID."""
    return [value for (value,) in df.select(column).distinct().collect()]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which each row is tagged with its ``batch_id``.

    Each batch is partitioned by ``partition_by``, and its files cover disjoint ranges of ``cluster_by``.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order, ignoring other entries in the table directory."""
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch, files.children(self.spark, self.location)
        )
        return sorted(int(match[1]) for match in matches if match)

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max(self.batch_ids(), default=-1)

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's directory."""
        return f"{self.location}/batch_id={batch_id}"

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write ``df`` as the given batch, by default the next one, and return its batch ID."""
        batch_id = self.last_batch_id() + 1 if batch_id is None else batch_id
        if files.exists(self.spark, self.folder(batch_id)):
            # A replayed micro-batch must still be evaluated, or its streaming state is never committed.
            df.write.format("noop").mode("append").save()
            return batch_id
        df = conform_to_schema(df, self.schema)
        partitions = [self.partition_by] if self.partition_by else []
        if self.cluster_by:
            sort_columns = [*partitions, *self.cluster_by]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        with files.publishing(self.spark, self.folder(batch_id)) as staging_dir:
            df.write.partitionBy(*partitions).parquet(staging_dir)
        return batch_id

    def read(
        self,
        batch_ids: Collection[int] | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to the given batches and date or numeric values of ``partition_by``.

        Files in pruned directories are never listed. Batches appended later are not visible in the returned DataFrame.
        """
        schema = extend_schema(self.schema, batch_id=LongType())
        paths = list(
            map(self.folder, self.batch_ids() if batch_ids is None else batch_ids)
        )
        if partitions is not None:
            partition_names = {f"{self.partition_by}={value}" for value in partitions}
            paths = [
                f"{batch_dir}/{name}"
                for batch_dir in paths
                for name in partition_names & {*files.children(self.spark, batch_dir)}
            ]
        if not paths:
            return empty(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
            .select(*schema.names)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, upserted by appending only the changed rows.

    A late-arriving trip may affect any month, so rewriting partitions would mean a full table rewrite per update.
    Instead, write cost is proportional to the update, and readers take the latest row per key. A row with
    ``withdrawn`` set to true is a tombstone that deletes its key. Every ``snapshot_every`` batches are compacted into
    one snapshot of their changes, and the same number of snapshots into one at the next level. Readers therefore open
    few directories, and each row is rewritten at most three times.
    See :class:`AppendTable` for ``partition_by``, which must be one of the keys, and ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        storage_schema = extend_schema(schema, withdrawn=BooleanType())
        self._keys = list(keys)
        self._values = [name for name in schema.names if name not in keys]
        self._snapshot_every = snapshot_every
        self._levels = [
            AppendTable(
                spark, f"{location}/{name}", storage_schema, partition_by, cluster_by
            )
            for name in _COMPACTION_LEVELS
        ]

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return self._levels[0].last_batch_id()

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch with one row per changed key, compacting levels as needed."""
        self._levels[0].append(df, batch_id)
        for level, next_level in pairwise(self._levels):
            last_compacted_id = next_level.last_batch_id()
            pending_ids = [
                stored_id
                for stored_id in level.batch_ids()
                if stored_id > last_compacted_id
            ]
            if len(pending_ids) >= self._snapshot_every:
                next_level.append(
                    self._combine(level.read(pending_ids)), pending_ids[-1]
                )

    def read(
        self,
        as_of: int | None = None,
        only: DataFrame | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read the table as of batch ``as_of``, by default the latest, optionally pruned to ``partitions``.

        ``only`` is a DataFrame of one or more key columns. Rows are filtered to its values before any shuffle.
        """
        as_of = self.last_batch_id() if as_of is None else as_of
        last_covered_id, level_dfs = -1, []
        for level in reversed(self._levels):
            if batch_ids := [
                stored_id
                for stored_id in level.batch_ids()
                if last_covered_id < stored_id <= as_of
            ]:
                last_covered_id = batch_ids[-1]
                level_dfs.append(level.read(batch_ids, partitions))
        versions = union_by_name(*level_dfs) if level_dfs else self._levels[0].read([])
        selected_versions = (
            spread(versions, self._keys, versions.count())
            if only is None
            else restrict(versions, only)
        )
        return (
            self._combine(selected_versions)
            .where(~F.col("withdrawn").eqNullSafe(True))
            .drop("withdrawn")
        )

    def keys_changed_since(self, batch_id: int) -> DataFrame:
        """Return the keys written after ``batch_id``. A key appears once for each batch that wrote it."""
        changes = self._levels[0]
        return changes.read(
            [stored_id for stored_id in changes.batch_ids() if stored_id > batch_id]
        ).select(*self._keys)

    def _combine(self, versions: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in (*self._values, "withdrawn")
        ]
        return versions.groupBy(*self._keys).agg(*latest_values)


class CounterTable(KeyedTable):
    """A keyed table of counts. Batches hold increments, so merging needs no lookup of the current totals."""

    def _combine(self, versions: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self._values]
        return versions.groupBy(*self._keys).agg(*sums, F.lit(False).alias("withdrawn"))
