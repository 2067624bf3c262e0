"""File operations that Spark's readers and writers do not provide, for any Hadoop file system.

Staged writes and archived versions are kept in dot-prefixed directories, which Spark's readers skip.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Prefix for the temporary backup of a file or directory between the two renames of a swap.
_ASIDE = ".aside-"


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, path = resolve(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve(spark, directory)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {directory}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    if exists(spark, target):
        raise FileExistsError(target)
    make_folder(spark, posixpath.dirname(target))
    fs, path = resolve(spark, source)
    if not fs.rename(path, resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file."""
    fs, path = resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def retire(spark: SparkSession, location: str) -> None:
    """Archive a file or directory, if it exists, by moving it to a sibling ``.retired`` directory for retention."""
    if exists(spark, location):
        parent, name = posixpath.split(qualify_path(spark, location))
        move(
            spark,
            location,
            f"{parent}/.retired/{name.removeprefix(_ASIDE)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        )


def swap(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` and archive the previous version. On failure, restore the previous version."""
    parent, name = posixpath.split(target)
    recover_interrupted_swaps(spark, parent, name)
    try:
        if exists(spark, target):
            move(spark, target, f"{parent}/{_ASIDE}{name}")
        move(spark, source, target)
    finally:
        recover_interrupted_swaps(spark, parent, name)


def recover_interrupted_swaps(
    spark: SparkSession, parent: str, name: str | None = None
) -> None:
    """Recover the swap of ``name``, or all swaps in ``parent``, after an application crashed between renames.

    The backup is archived if the new version is in place, and restored otherwise.
    """
    for child in children(spark, parent) if name is None else [_ASIDE + name]:
        backup = f"{parent}/{child}"
        target = f"{parent}/{child.removeprefix(_ASIDE)}"
        if backup == target or not exists(spark, backup):
            continue
        if exists(spark, target):
            retire(spark, backup)
        else:
            move(spark, backup, target)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete anything left there on exit."""
    staging_dir = f"{parent}/.staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        fs, path = resolve(spark, staging_dir)
        fs.delete(path, True)


@contextmanager
def publishing(
    spark: SparkSession, target_dir: str, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target_dir`` once the write succeeds.

    Readers never see a partial write, and a failed write leaves the previous version unchanged. If ``target_dir``
    already exists, it is archived when ``replace`` is true; otherwise an error is raised.
    """
    target_dir = qualify_path(spark, target_dir)
    with staging(spark, posixpath.dirname(target_dir)) as staging_dir:
        yield staging_dir
        (swap if replace else move)(spark, staging_dir, target_dir)
