"""Schema and key definitions for the warehouse and staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(24, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


TRIPS = build_schema(
    trip_id=LongType(),
    trip_duration_seconds=IntegerType(),
    start_station_id=LongType(),
    start_time=TimestampNTZType(),
    end_station_id=LongType(),
    end_time=TimestampNTZType(),
    bike_id=LongType(),
    user_type=StringType(),
    bike_model=StringType(),
)
STATIONS = build_schema(
    station_id=LongType(),
    name=StringType(),
    lat=DecimalType(9, 6),
    lon=DecimalType(9, 6),
    capacity=IntegerType(),
)
WEATHER = build_schema(
    datetime_local=TimestampNTZType(),
    temperature_celsius=DecimalType(5, 2),
    precipitation_mm=DecimalType(5, 2),
    wind_speed_kmh=IntegerType(),
    station_pressure_kpa=DecimalType(6, 2),
)
FORECASTS = build_schema(
    forecast_datetime=TimestampNTZType(),
    station_id=LongType(),
    predicted_net_inventory_change=DecimalType(8, 2),
)
STATION_HOURS = build_schema(
    station_id=LongType(),
    demand_hour=TimestampNTZType(),
    inbound_volume=LongType(),
    outbound_volume=LongType(),
    net_inventory_change=LongType(),
)
HOLIDAYS = build_schema(holiday_date=DateType(), holiday_name=StringType())
STATION_STATUS = build_schema(
    station_id=LongType(),
    observed_at=TimestampNTZType(),
    bikes_available=IntegerType(),
    docks_available=IntegerType(),
)
TRUCK_DEPOTS = build_schema(
    depot_id=LongType(),
    depot_name=StringType(),
    lat=DecimalType(9, 6),
    lon=DecimalType(9, 6),
    trucks=IntegerType(),
    truck_capacity=IntegerType(),
    range_m=IntegerType(),
)

WAREHOUSE = {
    "fact_trips": TRIPS,
    "dim_stations": STATIONS,
    "dim_weather": WEATHER,
    "fact_forecasts": FORECASTS,
}

STAGED_TRIPS = extend_schema(TRIPS, source_file=StringType(), line_no=LongType())
LEDGER_LINES = build_schema(
    source_file=StringType(), line_no=LongType(), line=StringType()
)
LOADED_LEDGERS = build_schema(source_file=StringType(), fingerprint=LongType())
LANDED_FILES = build_schema(
    source_file=StringType(), n_bytes=LongType(), modified_ms=LongType()
)
STATION_FETCHES = build_schema(
    feed_id=LongType(),
    district_id=LongType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)
WEATHER_DOWNLOADS = build_schema(
    source_file=StringType(), http_status=IntegerType(), body=StringType()
)

STATION_ATTRIBUTES = ("name", "lat", "lon", "capacity")
DELIVERY_ORDER = ("source_file", "line_no")

PRIMARY_KEYS = {
    "dim_stations": ("station_id",),
    "dim_weather": ("datetime_local",),
    "fact_trips": ("trip_id",),
    "fact_forecasts": ("forecast_datetime", "station_id"),
}

# Foreign key columns that reference dim_stations.
STATION_FOREIGN_KEYS = {
    "fact_trips": ("start_station_id", "end_station_id"),
    "fact_forecasts": ("station_id",),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0), schema)
