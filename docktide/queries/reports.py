"""Reports on stored trips: flows, revenue loss, station behaviour, bikes and riders."""

from pyspark.sql import DataFrame, SparkSession

from docktide.plans import (
    bikes,
    capacity,
    flows,
    revenue,
    ridership,
    station_behaviour,
    stock,
    weather,
)
from docktide.sources.tables import Tables


def hourly_inventory_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, departures and net inventory change per station and hour."""
    return flows.hourly_inventory_delta(Tables(spark, data_dir).trips())


def station_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean departures per active hour, used as the momentum feature in scenarios."""
    return flows.station_baseline(hourly_inventory_delta(spark, data_dir))


def network_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with station, ride and truck move counts and estimated revenue loss."""
    tables = Tables(spark, data_dir)
    return revenue.network_scorecard(tables.trips(), tables.stations())


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, active stations, truck moves and revenue loss by month."""
    return revenue.monthly_scorecard(Tables(spark, data_dir).trips())


def loss_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue loss by hour of day, sorted by descending loss."""
    return revenue.loss_by_hour(hourly_inventory_delta(spark, data_dir))


def loss_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue loss by weather condition (dry, light rain, heavy rain), sorted by descending loss."""
    tables = Tables(spark, data_dir)
    return revenue.loss_by_weather(
        flows.hourly_inventory_delta(tables.trips()), tables.weather()
    )


def loss_by_day_type_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue loss by day type (workday, weekend, holiday) and hour of day."""
    tables = Tables(spark, data_dir)
    return revenue.loss_by_day_type_hour(
        flows.station_hours(tables.trips()), tables.holidays()
    )


def top_rush_hour_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten stations by revenue loss between 4 and 6 pm on weekdays."""
    tables = Tables(spark, data_dir)
    return revenue.top_rush_hour_losses(
        flows.station_hours(tables.trips()), tables.stations()
    )


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership and imbalance by rain condition and temperature band."""
    tables = Tables(spark, data_dir)
    return weather.weather_sensitivity(tables.trips(), tables.weather())


def station_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations as sources, sinks or self-balancing, and include their coordinates."""
    tables = Tables(spark, data_dir)
    return station_behaviour.station_archetypes(
        flows.hourly_inventory_delta(tables.trips()), tables.stations()
    )


def archetype_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations as permanent sources, permanent sinks or variable by the sign of their monthly net flow."""
    return station_behaviour.archetype_persistence(Tables(spark, data_dir).trips())


def calendar_variance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each station's net flow variance explained by day of week and hour."""
    return station_behaviour.calendar_variance_share(
        flows.station_hours(Tables(spark, data_dir).trips())
    )


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly traffic profile for weekdays and weekends."""
    return station_behaviour.station_hourly_profile(Tables(spark, data_dir).trips())


def drain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive hours of negative net flow at each station."""
    return station_behaviour.drain_episodes(
        flows.station_hours(Tables(spark, data_dir).trips())
    )


def station_capacity_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily inventory range with its dock capacity."""
    tables = Tables(spark, data_dir)
    return capacity.station_capacity_stress(
        flows.station_hours(tables.trips()), tables.stations()
    )


def dock_expansion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of docks each overflowing station needs to cover its daily peak on 95% of days."""
    tables = Tables(spark, data_dir)
    return capacity.dock_expansion_candidates(
        flows.station_hours(tables.trips()), tables.stations()
    )


def asset_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each trip to the same bike's previous trip and flag truck moves between them."""
    return bikes.asset_trajectories(Tables(spark, data_dir).trips())


def truck_move_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate truck moves by origin and destination, including mean bike downtime."""
    return bikes.truck_move_routes(Tables(spark, data_dir).trips())


def station_rebalancing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's weekly net rider flow with truck drop-offs and pickups."""
    return bikes.station_rebalancing_balance(Tables(spark, data_dir).trips())


def bike_ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bike's rides into chains separated by truck moves."""
    return bikes.bike_ride_chains(Tables(spark, data_dir).trips())


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day."""
    return bikes.fleet_in_use(Tables(spark, data_dir).trips())


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its start and end stations, the distance between them and the weather at departure."""
    tables = Tables(spark, data_dir)
    return ridership.enrich_trips(tables.trips(), tables.stations(), tables.weather())


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, net flow and median duration for each origin-destination pair."""
    return ridership.route_flows(Tables(spark, data_dir).trips())


def rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ridership by user type and bike model, with rollup subtotals."""
    return ridership.rider_mix(Tables(spark, data_dir).trips())


def demand_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's departures far exceed its same-weekday median over the previous eight weeks."""
    tables = Tables(spark, data_dir)
    return station_behaviour.demand_surge_days(tables.trips(), tables.holidays())


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when stations were observed empty or full, with the typical rides and revenue for those hours."""
    tables = Tables(spark, data_dir)
    return stock.station_outages(tables.station_status(), tables.trips())


def reconcile_station_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed inventory changes not explained by trips, indicating unrecorded truck visits or count errors."""
    tables = Tables(spark, data_dir)
    return stock.reconcile_station_stock(tables.station_status(), tables.trips())
