"""Operational planning queries: forecast-based truck dispatch and station network analysis."""

from pyspark.sql import DataFrame, SparkSession

from docktide.plans import dispatch, forecasts, network, sketches
from docktide.queries.inputs import create_scratch_warehouse
from docktide.sources.tables import Tables


def forecast_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forecast hour as critical drain, critical overflow or stable for the risk map."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_risk_map(tables.forecasts(), tables.stations())


def forecast_error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forecast's error, bias and correctly predicted critical hours per station."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_error_by_station(tables.forecasts(), tables.trips())


def forecast_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's revenue loss without rebalancing over the first 24, 48 and 72 forecast hours."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_revenue_at_risk(tables.forecasts(), tables.stations())


def forecast_dispatch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule truck tasks 60 to 90 minutes before each forecast surge."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_dispatch_windows(tables.forecasts(), tables.stations())


def pair_drains_with_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each station forecast to drain to the nearest unmatched one within 2 km overflowing at the same time."""
    tables = Tables(spark, data_dir)
    return dispatch.pair_drains_with_overflows(tables.forecasts(), tables.stations())


def plan_truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short pre-shift truck routes from overflowing to draining stations, with one row per stop."""
    tables = Tables(spark, data_dir)
    return dispatch.plan_truck_routes(
        dispatch.shift_imbalances(tables.forecasts(), tables.stations())
    )


def depot_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes each depot's trucks need to move before each shift, and those outside every depot's range."""
    tables = Tables(spark, data_dir)
    imbalances_df = dispatch.shift_imbalances(tables.forecasts(), tables.stations())
    return dispatch.depot_workload(imbalances_df, tables.truck_depots())


def plan_depot_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each truck's pre-shift round trips from its depot, within its capacity and range, with one row per stop."""
    tables = Tables(spark, data_dir)
    imbalances_df = dispatch.shift_imbalances(tables.forecasts(), tables.stations())
    return dispatch.plan_depot_tours(imbalances_df, tables.truck_depots())


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their steady-state share of bikes, assuming bikes are moved mostly by riders."""
    return network.station_flow_rank(Tables(spark, data_dir).trips())


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by hops of up to 300 metres into zones and compute each zone's residual imbalance."""
    tables = Tables(spark, data_dir)
    return network.rebalancing_zones(tables.stations(), tables.trips())


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes with each other, for use as service districts."""
    return network.station_communities(Tables(spark, data_dir).trips())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 busiest routes without counting every station pair."""
    return sketches.estimate_busiest_routes(Tables(spark, data_dir).trips())


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of departing bikes per station and month, and estimate distinct bike counts from them."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    monthly_sketches_df = sketches.bike_sketches(Tables(spark, data_dir).trips())
    warehouse.replace("bike_sketches", monthly_sketches_df)
    return sketches.estimate_distinct_bikes(
        warehouse.read("bike_sketches", monthly_sketches_df.schema)
    )
