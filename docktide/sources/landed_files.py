"""List and read text files in a landing directory."""

import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators.joins import is_broadcastable_size, skew_aware_join
from docktide.storage import files

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

# Each read defines its own ViewFs mount links, so Hadoop must not cache the file system instances.
_VIEWFS_NO_CACHE_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}

# Read each file as one-byte records in a single task, preserving the order of the input paths.
_UNSPLIT_BYTE_READ_OPTIONS = {
    "fixedlengthinputformat.record.length": "1",
    "mapreduce.input.fileinputformat.split.minsize": str(2**63 - 1),
    "mapreduce.input.fileinputformat.list-status.num-threads": "1",
}


class LandedFile(NamedTuple):
    """A file's relative path, with the size and modification time used for change detection."""

    source_file: str
    n_bytes: int
    modified_ms: int


def list_files(spark: SparkSession, root: str, suffix: str) -> list[LandedFile]:
    """Recursively list files ending in ``suffix``, sorted by path. Return an empty list if ``root`` does not exist.

    Names starting with a dot are skipped. Unlike in Spark's file listing, names starting with an underscore
    are included.
    """
    fs, root_path = files.resolve(spark, root)
    landed_files = []
    pending_dirs = [("", root_path)] if fs.exists(root_path) else []
    while pending_dirs:
        prefix, directory = pending_dirs.pop()
        for status in fs.listStatus(directory):
            name = status.getPath().getName()
            if name.startswith("."):
                continue
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{name}/", status.getPath()))
            elif name.endswith(suffix):
                landed_files.append(
                    LandedFile(
                        prefix + name, status.getLen(), status.getModificationTime()
                    )
                )
    return sorted(landed_files)


def read_text(
    spark: SparkSession, root: str, names: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Read the given files in parallel into a ``value`` column, with one row per line or per file.

    Each row also has ``source_file``, Spark's file ``metadata``, a ``serial`` that increments within a block, and
    ``has_mark``, which is true if Spark stripped a byte-order mark (BOM) from the file's first line. Whole-file reads
    keep the BOM. Files are only opened on executors. An unreadable file raises an error that includes its name.
    """
    locations, bom_candidates, options = [], [], {}
    for index, name in enumerate(names):
        location = files.qualify_path(spark, f"{root}/{name}")
        fs, path = files.resolve(spark, location)
        try:
            n_bytes = fs.getFileStatus(path).getLen()
        except Py4JJavaError as error:
            raise OSError(f"cannot read {name} in {root}") from error
        if posixpath.basename(name).startswith("_"):
            # Spark skips underscore-prefixed files even when given explicitly, so read them through a ViewFs link.
            options |= {
                **_VIEWFS_NO_CACHE_OPTIONS,
                f"fs.viewfs.mounttable.landed.link./{index}": path.toUri().toString(),
            }
            location = f"viewfs://landed/{index}"
        locations.append(location)
        if n_bytes >= len(_BYTE_ORDER_MARK):
            bom_candidates.append(location)
    bom_locations = (
        set() if whole_files else _find_files_with_bom(spark, bom_candidates, options)
    )
    bom_flags = [location in bom_locations for location in locations]
    paths = [re.sub(_SCHEME_AND_HOST, "", location) for location in locations]
    listing_schema = pa.schema(
        {"path": pa.string(), "source_file": pa.string(), "has_mark": pa.bool_()}
    )
    listing = pa.table([paths, list(names), bom_flags], schema=listing_schema)

    raw_df = spark.read.options(**options).text(
        list(map(_escape_glob, locations)), wholetext=whole_files
    )
    encoded_path = F.replace(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    text_df = raw_df.select(
        "value",
        F.url_decode(encoded_path).alias("path"),
        F.col("_metadata").alias("metadata"),
        F.monotonically_increasing_id().alias("serial"),
    )
    can_broadcast = is_broadcastable_size(
        spark, {"rows": len(listing), "bytes": listing.nbytes}
    )
    return skew_aware_join(
        text_df, spark.createDataFrame(listing), "path", small=can_broadcast
    ).drop("path")


def read_documents(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read each small UTF-8 file ending in ``suffix`` as one row, represented as a successful download."""
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    names = [file.source_file for file in list_files(spark, root, suffix)]
    return read_text(spark, root, names, whole_files=True).select(
        "source_file",
        F.col("metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _escape_glob(location: str) -> str:
    """Escape glob characters so that the location matches exactly one file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _find_files_with_bom(
    spark: SparkSession, locations: Sequence[str], options: Mapping[str, str]
) -> set[str]:
    """Return which of the given non-empty files start with a BOM. Each task reads only its file's first bytes."""
    if not locations:
        return set()
    bom = _BYTE_ORDER_MARK

    def emit_index_if_bom(
        index: int, records: Iterator[tuple[int, bytes]]
    ) -> list[int]:
        return (
            [index]
            if b"".join(byte for _, byte in islice(records, len(bom))) == bom
            else []
        )

    input_paths = ",".join(
        re.sub(r"([\\,])", r"\\\1", _escape_glob(location)) for location in locations
    )
    try:
        bytes_rdd = spark.sparkContext.newAPIHadoopRDD(
            "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.BytesWritable",
            conf={
                **options,
                **_UNSPLIT_BYTE_READ_OPTIONS,
                "mapreduce.input.fileinputformat.inputdir": input_paths,
            },
            batchSize=len(bom),
        )
        if bytes_rdd.getNumPartitions() != len(locations):
            raise OSError("a file was emptied while it was being read")
        return {
            locations[index]
            for index in bytes_rdd.mapPartitionsWithIndex(emit_index_if_bom).collect()
        }
    except Py4JJavaError as error:
        raise OSError(
            f"cannot read a file: {error.java_exception.getMessage()}"
        ) from error
