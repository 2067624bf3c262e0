"""Quarantine storage for rejected ledger records, as CSV with one partition per affected ledger."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from docktide import schemas
from docktide.config import QUARANTINE_REASON
from docktide.parallel import run_concurrently
from docktide.storage import files
from docktide.storage.csv_files import csv_writer, read_csv

# Timestamps are stored as raw source strings, whether or not they can be parsed.
SCHEMA = schemas.build_schema(
    source_file=StringType(),
    line_no=LongType(),
    **{
        field.name: (
            StringType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in schemas.TRIPS
    },
    quarantine_reason=StringType(),
)


def _ledger_partition_name() -> Column:
    """Build a partition value from the ledger's sanitized base name plus a hash of its full path for uniqueness."""
    base_name = F.regexp_replace(
        F.substring_index("source_file", "/", -1), "[^A-Za-z0-9.-]", "_"
    )
    return F.concat_ws("-", F.right(base_name, F.lit(100)), F.md5("source_file"))


def write_quarantine(
    rejected_df: DataFrame,
    ledgers: DataFrame,
    location: str,
    reason: str = QUARANTINE_REASON,
) -> int:
    """Overwrite the partitions of the processed ``ledgers`` with ``rejected_df``, leaving other partitions unchanged.

    Unlike a dynamic partition overwrite, this also clears the partition of a corrected ledger with no rejects left.
    Return the number of records written.
    """
    spark = rejected_df.sparkSession
    quarantine_df = schemas.conform_to_schema(
        rejected_df.withColumn("quarantine_reason", F.lit(reason)), SCHEMA
    )
    partitioned_df = quarantine_df.withColumn("ledger", _ledger_partition_name()).hint(
        "rebalance", "ledger"
    )
    observation = Observation()
    existing_partitions = set(files.children(spark, location))
    with files.staging(spark, location) as staging_dir:
        csv_writer(
            partitioned_df.observe(observation, F.count("*").alias("rows"))
        ).partitionBy("ledger").save(staging_dir)
        processed_partitions = (
            ledgers.select(
                F.concat(F.lit("ledger="), _ledger_partition_name())
            ).toLocalIterator()
            if existing_partitions
            else []
        )
        stale_paths = [
            f"{location}/{name}"
            for (name,) in processed_partitions
            if name in existing_partitions
        ]
        run_concurrently(
            spark, [partial(files.retire, spark, path) for path in stale_paths]
        )
        staged_partitions = [
            name
            for name in files.children(spark, staging_dir)
            if name.startswith("ledger=")
        ]
        run_concurrently(
            spark,
            [
                partial(
                    files.move, spark, f"{staging_dir}/{name}", f"{location}/{name}"
                )
                for name in staged_partitions
            ],
        )
    return observation.get["rows"]


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read all quarantined records."""
    return (
        read_csv(spark, location, SCHEMA)
        if files.exists(spark, location)
        else schemas.empty(spark, SCHEMA)
    )
