"""Read source tables from a data directory with one ``<name>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktide import schemas
from docktide.config import DEFAULT_HOLIDAYS
from docktide.storage import files
from docktide.storage.csv_files import read_csv


def is_parquet_table(location: str) -> bool:
    """Return whether the location refers to a Parquet table rather than raw source files."""
    return location.rstrip("/").endswith(".parquet")


def read_holidays(spark: SparkSession, location: str | None) -> DataFrame:
    """The calendar in a Parquet table or in CSV headed ``holiday_date,holiday_name``; else the default one."""
    if location is None:
        return spark.createDataFrame(list(DEFAULT_HOLIDAYS.items()), schemas.HOLIDAYS)
    if is_parquet_table(location):
        return spark.read.schema(schemas.HOLIDAYS).parquet(location)
    return read_csv(spark, location, schemas.HOLIDAYS)


@dataclass(frozen=True)
class Tables:
    """Read-only access to the tables in a data directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def ledger_location(self) -> str:
        """Return the path of the ``ledgers`` CSV directory if it exists, otherwise of the ``ledger_lines`` table."""
        ledgers_dir = f"{self.folder.rstrip('/')}/ledgers"
        return (
            ledgers_dir
            if files.exists(self.spark, ledgers_dir)
            else self.location("ledger_lines")
        )

    def trips(self) -> DataFrame:
        return self._read("fact_trips", schemas.TRIPS)

    def stations(self) -> DataFrame:
        return self._read("dim_stations", schemas.STATIONS)

    def weather(self) -> DataFrame:
        return self._read("dim_weather", schemas.WEATHER)

    def forecasts(self) -> DataFrame:
        return self._read("fact_forecasts", schemas.FORECASTS)

    def holidays(self) -> DataFrame:
        return self._read("holiday_calendar", schemas.HOLIDAYS)

    def staged_trips(self) -> DataFrame:
        return self._read("staged_trips", schemas.STAGED_TRIPS)

    def station_status(self) -> DataFrame:
        """Read the observed station counts. Not every network collects them, so a missing table is read as empty."""
        if not files.exists(self.spark, self.location("station_status")):
            return schemas.empty(self.spark, schemas.STATION_STATUS)
        return self._read("station_status", schemas.STATION_STATUS)

    def truck_depots(self) -> DataFrame:
        return self._read("truck_depots", schemas.TRUCK_DEPOTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
