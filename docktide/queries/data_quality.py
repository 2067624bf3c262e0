"""Data quality checks and diagnostics for the warehouse and staged data."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators.joins import union_by_name
from docktide.plans import audits, flows, gate, quality, sketches, weather
from docktide.queries.inputs import load_station_fetches, load_weather_downloads
from docktide.schemas import PRIMARY_KEYS
from docktide.sources.tables import Tables


def check_data_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a null station ID, trips under a minute and stations with negative capacity."""
    tables = Tables(spark, data_dir)
    return quality.check_data_contracts(tables.trips(), tables.stations())


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in the four warehouse tables and the staged trips."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        quality.check_primary_keys(
            tables.trips(), tables.stations(), tables.weather(), tables.forecasts()
        ),
        quality.check_primary_key(
            "staged_trips", tables.staged_trips(), PRIMARY_KEYS["fact_trips"]
        ),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and forecasts that reference a station missing from the station dimension."""
    tables = Tables(spark, data_dir)
    return quality.check_foreign_keys(
        tables.trips(), tables.forecasts(), tables.stations()
    )


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the unfiltered staged trip durations, in hours."""
    return gate.duration_box_stats(Tables(spark, data_dir).staged_trips())


def duration_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration quartiles, the upper IQR fence, and valid and rejected row counts per staged file."""
    return gate.duration_fences(Tables(spark, data_dir).staged_trips())


def approx_duration_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quartiles and the upper IQR fence per staged file using a bounded-size sketch."""
    return sketches.approx_duration_fences(Tables(spark, data_dir).staged_trips())


def conflicting_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip IDs with conflicting values across staged and stored records."""
    tables = Tables(spark, data_dir)
    return audits.conflicting_trip_ids(tables.staged_trips(), tables.trips())


def trip_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trips whose timestamps are missing, reversed, inconsistent with the duration or overlapping."""
    return audits.trip_time_consistency(Tables(spark, data_dir).trips())


def faulty_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false starts and overlong trips per station to identify faulty docks."""
    tables = Tables(spark, data_dir)
    return audits.faulty_docks(tables.staged_trips(), tables.stations())


def false_truck_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apparent truck moves in the staged trips and flag those explained by a quarantined trip."""
    return audits.false_truck_moves(Tables(spark, data_dir).staged_trips())


def station_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, failed and malformed fetches per district and flag districts whose latest fetch is unusable."""
    return audits.station_feed_health(load_station_fetches(spark, data_dir))


def weather_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, unparseable, out-of-year and duplicate lines in each weather download."""
    return audits.weather_load_audit(load_weather_downloads(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly weather data, with the trips and revenue loss they exclude from weather reports."""
    tables = Tables(spark, data_dir)
    return weather.weather_gaps(
        tables.weather(), flows.hourly_inventory_delta(tables.trips())
    )
