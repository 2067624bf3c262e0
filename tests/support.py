"""Helpers for building test data and comparing results."""

import io
import math
import uuid
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docktide import schemas

TABLE_SCHEMAS = {
    "fact_trips": schemas.TRIPS,
    "dim_stations": schemas.STATIONS,
    "dim_weather": schemas.WEATHER,
    "fact_forecasts": schemas.FORECASTS,
    "holiday_calendar": schemas.HOLIDAYS,
    "ledger_lines": schemas.LEDGER_LINES,
    "staged_trips": schemas.STAGED_TRIPS,
    "station_feed": schemas.STATION_FETCHES,
    "weather_files": schemas.WEATHER_DOWNLOADS,
    "station_status": schemas.STATION_STATUS,
    "truck_depots": schemas.TRUCK_DEPOTS,
}

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

MONDAY = datetime(2025, 1, 6)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
LEDGER_HEADER = "Trip Id,Trip  Duration,Start Station Id,Start Time,End Station Id,End Time,Bike Id,User Type"


def make_timestamp(hours=0, minutes=0, seconds=0):
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_trip(trip_id, start_station, start_time, end_station, seconds=300, bike=1):
    end_time = start_time and start_time + timedelta(seconds=seconds)
    return (
        trip_id,
        seconds,
        start_station,
        start_time,
        end_station,
        end_time,
        bike,
        "Member",
        "Classic",
    )


def make_station(station_id, lat=0.0, lon=0.0, capacity=20, name=None):
    return (
        station_id,
        name or f"Dock {station_id}",
        Decimal(f"{lat:.6f}"),
        Decimal(f"{lon:.6f}"),
        capacity,
    )


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def _parse_schema(schema):
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_df(spark, schema, rows):
    schema = _parse_schema(schema)
    return (
        spark.createDataFrame(_to_arrow_table(rows, schema), schema)
        if rows
        else schemas.empty(spark, schema)
    )


def create_ledger_df(spark, ledgers):
    """Create a DataFrame of numbered ledger lines from ``{source_file: [header, line, ...]}``."""
    rows = [
        (source_file, line_number, line)
        for source_file, lines in ledgers.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return create_df(spark, schemas.LEDGER_LINES, rows)


def write_rows(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, _parse_schema(schema)), path)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


def write_text(path, lines, encoding="utf-8", newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + newline for line in lines).encode(encoding))


def sort_rows(rows, ignored_indices=()):
    """Return rows as tuples sorted with nulls last, excluding the columns at ``ignored_indices`` from the sort key."""

    def sort_key(row):
        return [
            (value is None, 0 if value is None else value)
            for i, value in enumerate(row)
            if i not in ignored_indices
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def count_jobs(spark, action):
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the Parquet files in ``data_dir`` and return the cursor."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    cursor = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes, set(df.dtypes) ^ set(expected_dtypes)
    double_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"]
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sort_rows(cursor.fetchall(), double_indices)
    ]
    assert sort_rows(df.collect(), double_indices) == expected_rows


def metres(station_a, station_b):
    """Return the haversine distance between two station rows, rounded to the nearest metre."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*station_a[2:4], *station_b[2:4]))
    h = math.sin((lat_a - lat_b) / 2) ** 2
    h += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))))
