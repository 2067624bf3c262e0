"""Queries that run the streaming jobs over a replay of stored tables.

Each query replays its input in several batches, stops the job after each batch, restarts it from its
checkpoint, and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.modeling.features import HourlyConditions
from docktide.modeling.scenarios import HEATWAVE
from docktide.operators.joins import skew_aware_join
from docktide.operators.sequences import with_position
from docktide.queries import inputs
from docktide.queries.reports import station_baseline
from docktide.sources.tables import Tables, is_parquet_table
from docktide.storage.scratch import create_scratch_dir
from docktide.streaming import deliveries, traffic
from docktide.streaming.replay import NUM_DELIVERIES, StreamReplay, run_replay
from docktide.streaming.scoring import build_forecast_scoring_job
from docktide.streaming.trip_weather import build_trip_weather_job
from docktide.streaming.truck_moves import truck_moves


def stream_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole ledger files on arrival, in file name order, and return the new trips with their source files."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, "dim_stations", "fact_trips"
    )
    ledger_path = Tables(spark, data_dir).ledger_location()
    columns = [*schemas.TRIPS.names, "source_file"]
    if not is_parquet_table(ledger_path):
        watcher = deliveries.watch_ledger_folder(
            ledger_path, warehouse, create_scratch_dir(spark)
        )
        watcher.catch_up()
        return watcher.result().select(*columns)
    lines = inputs.ledger_lines(spark, data_dir)
    file_positions = with_position(
        lines.select("source_file").distinct(), ["source_file"]
    )
    delivery_index = F.floor(
        F.col("position") * NUM_DELIVERIES / file_positions.count()
    )
    replay = StreamReplay(
        skew_aware_join(lines, file_positions, "source_file"),
        delivery_index,
        max_bytes_per_batch=None,
    )
    job = deliveries.build_trip_load_job(
        replay.stream.drop("position"), warehouse, create_scratch_dir(spark)
    )
    return run_replay(job, replay).select(*columns)


def stream_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, location and capacity of each station from a stream of feed fetches."""
    replay = StreamReplay(inputs.load_station_fetches(spark, data_dir))
    return run_replay(
        deliveries.build_station_state_job(replay.stream, create_scratch_dir(spark)),
        replay,
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate data quality counts per source file."""
    tables = Tables(spark, data_dir)
    replay = StreamReplay(tables.staged_trips())
    return run_replay(
        deliveries.build_quality_monitor_job(
            replay.stream, tables.stations(), create_scratch_dir(spark)
        ),
        replay,
    )


def stream_hourly_inventory_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate arrivals, departures and net inventory change per station and hour."""
    replay = StreamReplay(Tables(spark, data_dir).trips())
    return run_replay(
        traffic.hourly_inventory_delta(replay.stream, create_scratch_dir(spark)), replay
    )


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for stations with a net gain or loss of at least ten bikes within a clock hour."""
    tables = Tables(spark, data_dir)
    replay = StreamReplay(tables.trips())
    return run_replay(
        traffic.build_critical_alerts_job(
            replay.stream, tables.stations(), create_scratch_dir(spark)
        ),
        replay,
    )


def stream_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rides per station and day from a stream with duplicate and late-arriving trips."""
    replay = StreamReplay(Tables(spark, data_dir).staged_trips())
    return run_replay(
        traffic.build_daily_ridership_job(replay.stream, create_scratch_dir(spark)),
        replay,
    )


def stream_outbound_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures over a two-hour sliding window ending at each full hour."""
    replay = StreamReplay(Tables(spark, data_dir).trips())
    return run_replay(
        traffic.build_rolling_departures_job(replay.stream, create_scratch_dir(spark)),
        replay,
    )


def stream_truck_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truck moves as trips arrive, correcting them when a late trip fills a gap in a bike's history."""
    replay = StreamReplay(Tables(spark, data_dir).trips())
    return run_replay(truck_moves(replay.stream, create_scratch_dir(spark)), replay)


def stream_trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and weather streams on the trip's start hour, regardless of arrival order."""
    tables = Tables(spark, data_dir)
    trip_replay = StreamReplay(tables.trips())
    weather_replay = StreamReplay(tables.weather())
    return run_replay(
        build_trip_weather_job(
            trip_replay.stream, weather_replay.stream, create_scratch_dir(spark)
        ),
        trip_replay,
        weather_replay,
    )


def stream_rescore_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored forecast hours as a stream, using a saved model and the observed weather."""
    tables = Tables(spark, data_dir)
    model_dir = inputs.train_and_save_model(
        inputs.load_flow_features(spark, data_dir).rows
    )
    conditions = HourlyConditions(
        tables.weather(), tables.holidays(), fallback=HEATWAVE
    )
    replay = StreamReplay(tables.forecasts())
    baseline = station_baseline(spark, data_dir)
    job = build_forecast_scoring_job(
        replay.stream, model_dir, baseline, conditions, create_scratch_dir(spark)
    )
    return run_replay(job, replay)
