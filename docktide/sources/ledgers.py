"""Read trip ledgers: monthly CSV files whose column names and order vary between files.

Spark's CSV reader applies one header to the whole scan, so ledgers are read as numbered lines instead. Each
header is parsed into a row of column positions and joined back to its file's lines. This lets a single plan
handle any number of layouts and lets multiple tasks parse a large file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from docktide import schemas
from docktide.functions import parsing
from docktide.operators.joins import (
    is_broadcastable_size,
    skew_aware_join,
    materialize_with_broadcast_check,
    restrict,
    size_aggregates,
)
from docktide.sources.landed_files import list_files, read_text
from docktide.sources.tables import is_parquet_table
from docktide.storage.scratch import materialize, materialize_with_metrics

# Known header names for the duration column, after normalization.
DURATION_HEADERS = (
    "trip__duration",
    "trip_duration",
    "duration",
    "trip_duration_seconds",
)

REQUIRED_COLUMNS = (
    "trip_id",
    "trip_duration_seconds",
    "start_station_id",
    "end_station_id",
)


def read_ledger_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``source_file, line_no, line`` from a directory tree of ledgers or a Parquet table of ledger lines."""
    if not is_parquet_table(location):
        return read_ledger_files(spark, location)
    lines = spark.read.schema(schemas.LEDGER_LINES).parquet(location)
    return lines.where(F.col("source_file").endswith(".csv"))


def read_ledger_files(
    spark: SparkSession, root: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of all Latin-1 ``*.csv`` files under ``root``, or only of the relative paths in ``names``.

    Files are read in parallel blocks. Each line number is the line's position in its block plus the line count
    of the preceding blocks. A byte-order mark (BOM) is preserved at the start of the first line.
    """
    names = (
        [file.source_file for file in list_files(spark, root, ".csv")]
        if names is None
        else names
    )
    if not names:
        return schemas.empty(spark, schemas.LEDGER_LINES)
    lines = materialize(
        read_text(spark, root, names).select(
            "source_file",
            "has_mark",
            "serial",
            F.col("metadata.file_block_start").alias("block"),
            F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        )
    )
    block_stats = lines.groupBy("source_file", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("block")
    )
    offset = (last_line_no - F.col("last")).alias("shift")
    block_offsets, can_broadcast = materialize_with_broadcast_check(
        block_stats.select("source_file", "block", offset)
    )
    line_no = F.col("serial") + F.col("shift")
    bom = F.when(F.col("has_mark") & (line_no == 1), "\N{BYTE ORDER MARK}")
    return skew_aware_join(
        lines, block_offsets, ["source_file", "block"], small=can_broadcast
    ).select(
        "source_file",
        line_no.alias("line_no"),
        F.concat_ws("", bom, "line").alias("line"),
    )


@dataclass(frozen=True)
class Ledgers:
    """Ledger ``lines`` with summary statistics computed in a single pass.

    ``summary`` has one row per ledger: ``header_line_no``, the non-empty line count ``filled_lines``, and a content
    ``fingerprint`` that distinguishes a corrected file from a duplicate delivery. ``few`` is true if there are few
    enough ledgers to broadcast per-ledger rows.
    """

    lines: DataFrame
    summary: DataFrame
    count: int
    few: bool
    header_line_range: tuple[int, int] | tuple[None, None]

    @classmethod
    def of(cls, lines: DataFrame) -> Self:
        summary = lines.groupBy("source_file").agg(
            F.min("line_no").alias("header_line_no"),
            F.count_if(F.col("line") != "").alias("filled_lines"),
            F.bit_xor(F.xxhash64("line_no", "line")).alias("fingerprint"),
        )
        header_bounds = {
            "first": F.min("header_line_no"),
            "last": F.max("header_line_no"),
        }
        summary, metrics = materialize_with_metrics(
            summary, **header_bounds, **size_aggregates(summary)
        )
        return cls(
            lines,
            summary,
            metrics["rows"],
            is_broadcastable_size(lines.sparkSession, metrics),
            (metrics["first"], metrics["last"]),
        )

    def headers(self) -> DataFrame:
        """Return one row per ledger with its header line, the parsed ``names`` and their canonical ``columns``."""
        # Selecting the header with min_by would sort every line. This filter reads only each file's leading lines.
        min_line_no, max_line_no = self.header_line_range
        leading_lines = self.lines.where(F.col("line_no") <= F.lit(max_line_no))
        headers = leading_lines.withColumnsRenamed(
            {"line_no": "header_line_no", "line": "header"}
        )
        if min_line_no != max_line_no:
            headers = restrict(
                headers, self.summary.select("source_file", "header_line_no"), self.few
            )
        parsed_headers = headers.withColumn(
            "names", parsing.parse_header_names(F.col("header"))
        )
        return parsed_headers.withColumn(
            "columns", F.transform("names", _normalize_column_name)
        )

    def records(self) -> DataFrame:
        """Parse each non-empty data line into the trip columns, using its file's header.

        IDs and the duration are parsed as integers. Timestamps remain strings so the quarantine shows the raw values.
        """
        positions = F.struct(
            *[
                F.array_position("columns", name).alias(name)
                for name in schemas.TRIPS.names
            ]
        )
        layouts = self.headers().select(
            "source_file", "header_line_no", positions.alias("positions")
        )
        lines_with_layout = skew_aware_join(
            self.lines.where(F.col("line") != ""),
            layouts,
            "source_file",
            "inner",
            self.few,
        )

        def parse_field(field: StructField) -> Column:
            text = parsing.cell_at(F.col("cells"), F.col("positions")[field.name])
            return (
                parsing.parse_integer(text, field.dataType)
                if isinstance(field.dataType, IntegralType)
                else text
            )

        # explode ensures each line is split only once. Otherwise a downstream filter re-splits it per cell reference.
        return (
            lines_with_layout.where(F.col("line_no") > F.col("header_line_no"))
            .withColumn(
                "cells", F.explode(F.array(parsing.split_csv_record(F.col("line"))))
            )
            .select(
                "source_file",
                "line_no",
                *[parse_field(field).alias(field.name) for field in schemas.TRIPS]
            )
        )


def _normalize_column_name(name: Column) -> Column:
    return F.when(name.isin(*DURATION_HEADERS), "trip_duration_seconds").otherwise(name)


def parse_ledgers(lines: DataFrame) -> DataFrame:
    """Parse ledger lines into trip records. See :meth:`Ledgers.records`."""
    return Ledgers.of(lines).records()


def parse_times(records: DataFrame) -> DataFrame:
    """Parse ``start_time`` and ``end_time`` as wall-clock timestamps. Unparseable values become null."""
    return records.withColumns(
        {name: parsing.ledger_time(F.col(name)) for name in ("start_time", "end_time")}
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report how each ledger's header differs from the trip schema and whether the ledger can still be loaded."""
    expected_columns = schemas.TRIPS.names
    duration_headers = F.filter("names", lambda name: name.isin(*DURATION_HEADERS))
    ledgers = Ledgers.of(lines)
    return (
        ledgers.headers()
        .join(ledgers.summary, "source_file")
        .select(
            "source_file",
            F.col("header").rlike(parsing.BYTE_ORDER_MARK).alias("has_bom"),
            F.get(duration_headers, 0).alias("duration_header"),
            F.array_join(F.array_except(F.lit(expected_columns), "columns"), ",").alias(
                "missing_columns"
            ),
            F.array_join(
                F.filter("columns", lambda name: ~name.isin("", *expected_columns)), ","
            ).alias("extra_columns"),
            (
                F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "columns")) == 0
            ).alias("loadable"),
            (F.col("filled_lines") - (F.col("header") != "").cast("int")).alias(
                "records"
            ),
        )
    )
