"""The star schema, stored as Parquet tables under one root directory."""

import posixpath
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from docktide import schemas
from docktide.functions.clock import month_start, timestamp_ntz_lit
from docktide.storage import catalog, files
from docktide.storage.batches import AppendTable, KeyedTable, read_table

TABLES = tuple(schemas.WAREHOUSE)

_TRIP_CLUSTERING = ("start_month", "start_station_id", "start_time", "trip_id")

# The directory that Spark's writers and readers use for a null partition value.
_NULL_MONTH_PARTITION = "start_month=__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Reads and writes the four warehouse tables. A table that was never written reads as empty.

    Trips are appended in atomic batches. Other tables are overwritten by staging the new version and
    swapping it in; old versions are archived under ``.retired``. If ``database`` is set, the tables and
    their views are also registered in the session catalog for SQL queries and inserts. Opening the
    warehouse recovers any swap that was interrupted in an earlier application.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        self.snapshot_folder = self.location("station_snapshot")
        self.quarantine_folder = self.location("quarantine")
        self.model_folder = self.location("flow_model")
        self.station_hours_folder = self.location("station_hours")
        trips_schema = schemas.extend_schema(
            schemas.STAGED_TRIPS, start_month=DateType()
        )
        self.trip_batches = AppendTable(
            spark, self.location("fact_trips"), trips_schema, "start_month"
        )
        self.loaded_ledgers = AppendTable(
            spark, self.location("loaded_ledgers"), schemas.LOADED_LEDGERS
        )
        self.loaded_files = KeyedTable(
            spark, self.location("loaded_files"), schemas.LANDED_FILES, ["source_file"]
        )
        for directory in (self.root, self.location("dim_weather")):
            files.recover_interrupted_swaps(spark, directory)

    def location(self, name: str) -> str:
        """Return the path of a table or other artifact under the warehouse root."""
        return f"{self.root}/{name}"

    def set_up(self) -> None:
        """Create any missing tables and recreate the views. Existing data is preserved."""
        for table in TABLES:
            files.make_folder(self.spark, self.location(table))
        if self.database:
            catalog.create_database(self.spark, self.database, self.location("catalog"))
            for table, schema in schemas.WAREHOUSE.items():
                catalog.create_table(
                    self.spark, self.database, table, schema, self.location(table)
                )
                self._announce(table)
            catalog.create_views(self.spark, self.database)

    def trips(self) -> DataFrame:
        return self.read("fact_trips", schemas.TRIPS)

    def trips_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return trips with a start time in ``[start, end)``, pruning the partitions of other months."""
        start_ts = timestamp_ntz_lit(start)
        end_ts = timestamp_ntz_lit(end)
        month = F.col("start_month")
        batched_df = self.trip_batches.read().where(
            month.between(month_start(start_ts), month_start(end_ts)) | month.isNull()
        )
        inserted_df = self.spark.read.schema(schemas.TRIPS).parquet(
            *self._inserted_files("fact_trips")
        )
        in_period = (F.col("start_time") >= start_ts) & (F.col("start_time") < end_ts)
        return (
            batched_df.select(*schemas.TRIPS.names).union(inserted_df).where(in_period)
        )

    def stations(self) -> DataFrame:
        return self.read("dim_stations", schemas.STATIONS)

    def weather(self) -> DataFrame:
        return self.read("dim_weather", schemas.WEATHER)

    def forecasts(self) -> DataFrame:
        return self.read("fact_forecasts", schemas.FORECASTS)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the current contents of a table with the given schema."""
        return read_table(self.spark, self.location(table), schema)

    def append_trips(self, trips_df: DataFrame, optimize_layout: bool = True) -> int:
        """Append trips as one batch and return its ID. ``source_file`` and ``line_no`` are preserved if present.

        Partitioning by month and sorting by station replace indexes on start time and start station. Range
        partitioning produces evenly sized files even when months or stations are skewed. Bulk loads that will
        only be scanned in full can disable ``optimize_layout`` to avoid the shuffle.
        """
        output_df = trips_df.withColumn("start_month", month_start(F.col("start_time")))
        if optimize_layout:
            output_df = output_df.repartitionByRange(
                *_TRIP_CLUSTERING
            ).sortWithinPartitions(*_TRIP_CLUSTERING)
        batch_id = self.trip_batches.append(output_df)
        self._announce("fact_trips")
        return batch_id

    def batch_inserted_trips(self) -> None:
        """Move trips inserted through SQL into a new batch, so that incremental jobs pick them up.

        Files are moved within the table one at a time, so every trip stays visible exactly once at all times.
        """
        batch_dir = self.trip_batches.folder(self.trip_batches.last_batch_id() + 1)
        for file in self._inserted_files("fact_trips"):
            files.move(
                self.spark,
                file,
                f"{batch_dir}/{_NULL_MONTH_PARTITION}/{posixpath.basename(file)}",
            )
        self._announce("fact_trips")

    def keep_trips(self, condition: Column) -> None:
        """Overwrite the trip table with the rows that match ``condition``, preserving their batch IDs.

        The station-hour aggregates cannot be decremented, so they are archived and recomputed on next use.
        """
        self.batch_inserted_trips()
        sort_cols = ["batch_id", *_TRIP_CLUSTERING]
        filtered_df = (
            self.trip_batches.read()
            .where(condition)
            .withColumn("start_month", month_start(F.col("start_time")))
        )
        with files.publishing(
            self.spark, self.location("fact_trips"), replace=True
        ) as staging_dir:
            filtered_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            ).write.partitionBy(*sort_cols[:2]).parquet(staging_dir)
            files.retire(self.spark, self.station_hours_folder)
        self._announce("fact_trips")

    def append_stations(self, stations_df: DataFrame) -> None:
        """Append stations. Their IDs must not already be in the table."""
        schemas.conform_to_schema(stations_df, schemas.STATIONS).write.mode(
            "append"
        ).parquet(self.location("dim_stations"))
        self._announce("dim_stations")

    def append_weather(self, readings_df: DataFrame) -> None:
        """Append weather readings for any years. Their timestamps must not already be in the table."""
        _write_by_year(readings_df, self.location("dim_weather"))
        self._announce("dim_weather")

    def replace_stations(self, stations_df: DataFrame) -> None:
        """Overwrite the station table, conforming the rows to its schema."""
        self.replace(
            "dim_stations", schemas.conform_to_schema(stations_df, schemas.STATIONS)
        )

    def replace_forecasts(self, forecasts_df: DataFrame) -> None:
        """Overwrite the forecast table, conforming the rows to its schema."""
        self.replace(
            "fact_forecasts", schemas.conform_to_schema(forecasts_df, schemas.FORECASTS)
        )

    def replace_weather_year(self, readings_df: DataFrame, year: int) -> None:
        """Overwrite one year's partition, even with empty input. Raise on duplicate or out-of-year timestamps."""
        timestamp_in_year = F.when(
            F.year("datetime_local") == year, F.col("datetime_local")
        )
        invalid_count = readings_df.agg(
            F.count("*") - F.count_distinct(timestamp_in_year)
        ).first()[0]
        if invalid_count:
            raise ValueError(
                f"{invalid_count} readings repeat a time or do not belong to {year}"
            )
        if self._inserted_files("dim_weather"):
            with files.publishing(
                self.spark, self.location("dim_weather"), replace=True
            ) as staging_dir:
                _write_by_year(self.weather(), staging_dir)
        self.replace(
            "dim_weather",
            schemas.conform_to_schema(readings_df, schemas.WEATHER),
            partition=f"year={year}",
        )

    def replace(
        self, table: str, rows: DataFrame, partition: str | None = None
    ) -> None:
        """Overwrite a table or partition through a staging directory. ``rows`` may read the data being replaced."""
        relative_path = f"{table}/{partition}" if partition else table
        with files.publishing(
            self.spark, self.location(relative_path), replace=True
        ) as staging_dir:
            rows.write.parquet(staging_dir)
        self._announce(table)

    def _inserted_files(self, table: str) -> list[str]:
        """List the data files that SQL inserts wrote to the table's top-level directory."""
        table_dir = self.location(table)
        return [
            f"{table_dir}/{name}"
            for name in files.children(self.spark, table_dir)
            if name.startswith("part-")
        ]

    def _announce(self, table: str) -> None:
        if self.database and table in TABLES:
            catalog.refresh_table(self.spark, self.database, table)


def _write_by_year(readings_df: DataFrame, path: str) -> None:
    output_df = schemas.conform_to_schema(readings_df, schemas.WEATHER).withColumn(
        "year", F.year("datetime_local")
    )
    output_df.hint("rebalance", "year").write.mode("append").partitionBy(
        "year"
    ).parquet(path)
