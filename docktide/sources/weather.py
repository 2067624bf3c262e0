"""Read weather downloads: one small UTF-8 CSV document of hourly readings per month, each with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import parsing
from docktide.operators.dedupe import deduplicate_by_key
from docktide.sources.landed_files import read_documents
from docktide.sources.tables import is_parquet_table

# Normalized source header names. The timestamp column is the first whose name contains TIME_HEADER.
TIME_HEADER = "date/time"
MEASURE_HEADERS = {
    "temperature_celsius": "temp_(°c)",
    "precipitation_mm": "precip._amount_(mm)",
    "wind_speed_kmh": "wind_spd_(km/h)",
    "station_pressure_kpa": "stn_press_(kpa)",
}


def read_weather_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read weather downloads from a Parquet table or from the ``*.csv`` files under a directory."""
    if is_parquet_table(location):
        return spark.read.schema(schemas.WEATHER_DOWNLOADS).parquet(location)
    return schemas.conform_to_schema(
        read_documents(spark, location, ".csv"), schemas.WEATHER_DOWNLOADS
    )


def parse_readings(downloads: DataFrame) -> DataFrame:
    """Parse each data line of the successful downloads into a typed row with ``source_file`` and ``line_no``.

    Missing or unparseable values become null, except precipitation, which defaults to 0 as no value means none fell.
    """
    records = parsing.csv_records(parsing.strip_byte_order_mark(F.col("body")))
    time_header_flags = F.transform("names", lambda name: name.contains(TIME_HEADER))
    positions = F.struct(
        F.array_position(time_header_flags, True).alias("datetime_local"),
        *[
            F.array_position("names", header).alias(name)
            for name, header in MEASURE_HEADERS.items()
        ],
    )
    raw_readings = (
        downloads.where(F.col("http_status") == 200)
        .withColumn("records", records)
        .withColumn("names", parsing.parse_header_names(F.get("records", 0)))
        .withColumn("positions", positions)
        .select(
            "source_file", "positions", F.posexplode("records").alias("index", "record")
        )
        .where(F.col("index") > 0)
        .withColumn("cells", parsing.split_csv_record(F.col("record")))
        .select(
            "source_file",
            (F.col("index") + 1).alias("line_no"),
            *[
                parsing.cell_at(F.col("cells"), F.col("positions")[name]).alias(name)
                for name in schemas.WEATHER.names
            ],
        )
    )
    measures = {
        name: parsing.rounded_number(F.col(name), schemas.WEATHER[name].dataType)
        for name in MEASURE_HEADERS
    }
    readings = raw_readings.withColumns(
        {
            "datetime_local": parsing.parse_iso_timestamp(F.col("datetime_local")),
            **measures,
        }
    )
    return readings.fillna({"precipitation_mm": 0})


def select_readings_for_year(readings: DataFrame, year: int) -> DataFrame:
    """Filter readings to ``year`` and deduplicate by timestamp, keeping the first by file and line number."""
    return deduplicate_by_key(
        readings.where(F.year("datetime_local") == year),
        ["datetime_local"],
        schemas.DELIVERY_ORDER,
    )
