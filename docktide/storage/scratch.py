"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, Self

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docktide.storage import files

_scope_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, setting it on the SparkContext if needed so MLlib can truncate lineage.

    If no directory is configured, a local session falls back to a temporary one and any other session raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="docktide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return _create_scratch_dir(spark, _scope_paths.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Like ``checkpoint()``, this truncates lineage durably. It also allows column pruning on later reads and
    gives the optimizer the actual size instead of an estimate that compounds with each loop iteration.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write, with no extra scan."""
    return _store_with_metrics(materialize, rows, metrics)


class IterationStore:
    """Materializes the result of each loop iteration and deletes the previous one."""

    def __init__(self) -> None:
        self._made_outside = _scope_paths.get()
        self._held: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`. ``rows`` may read the previous table, which is deleted after the write."""
        scratch_dir = _create_scratch_dir(rows.sparkSession, self._made_outside)
        materialized_df = _write_and_reload(rows, scratch_dir)
        _delete_dirs(rows.sparkSession, self._held)
        self._held = [scratch_dir]
        return materialized_df

    def store_observing(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write, with no extra scan."""
        return _store_with_metrics(self.store, rows, metrics)


class IterationCache:
    """Like :class:`IterationStore`, but for RDDs cached on the executors. Everything is released on context exit.

    Periodic checkpoints limit both lineage depth and the cost of recomputation after executor loss.
    """

    def __init__(self, spark: SparkSession, checkpoint_interval: int = 32) -> None:
        get_checkpoint_dir(spark)
        self._spark = spark
        self._checkpoint_every = checkpoint_interval
        self._passes = 0
        self._cached: list[RDD] = []
        self._checkpoints: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def cache(self, rows: RDD) -> RDD:
        """Cache ``rows``, which may derive from the previous RDD and must be computed before the next call."""
        self._release(keep=1)
        self._passes += 1
        self._cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._passes % self._checkpoint_every == 0:
            rows.checkpoint()
        return rows

    def _release(self, keep: int) -> None:
        if (
            self._cached
            and self._passes % self._checkpoint_every == 0
            and self._cached[-1].isCheckpointed()
        ):
            self._checkpoints.append(self._cached[-1].getCheckpointFile())
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            _delete_dirs(self._spark, [self._checkpoints.pop(0)])


@dataclass(frozen=True)
class ScratchScope:
    """A scope whose scratch directories are deleted on exit."""

    made_outside: list[str] | None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table belongs to the parent scope and outlives this one."""
        return _write_and_reload(
            rows, _create_scratch_dir(rows.sparkSession, self.made_outside)
        )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Delete the scratch directories created in this context on exit. Streams need this for every micro-batch."""
    scope = ScratchScope(_scope_paths.get())
    scope_dirs = []
    token = _scope_paths.set(scope_dirs)
    try:
        yield scope
    finally:
        _scope_paths.reset(token)
        _delete_dirs(spark, scope_dirs)


def _create_scratch_dir(spark: SparkSession, scope_dirs: list[str] | None) -> str:
    scratch_dir = f"{get_checkpoint_dir(spark)}/docktide-{uuid.uuid4().hex}"
    file_system, path = files.resolve(spark, scratch_dir)
    file_system.mkdirs(path)
    if scope_dirs is None:
        file_system.deleteOnExit(path)
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir


def _delete_dirs(spark: SparkSession, directories: list[str]) -> None:
    for directory in directories:
        file_system, path = files.resolve(spark, directory)
        file_system.delete(path, True)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized_df = store_fn(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, observation.get


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Spark can then clean up the upstream shuffle files immediately."""
    spark = rows.sparkSession
    is_user_configured = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None
    if not is_user_configured:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.mode("append").parquet(path)
    finally:
        if not is_user_configured:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
    return spark.read.schema(rows.schema).parquet(path)
