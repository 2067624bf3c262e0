"""Time-series analysis of station demand and net flow.

Window functions here run over per-station hourly, daily or monthly aggregates, never raw trips. Partition size is
therefore bounded by the date range: the busiest hub has no more rows than a station with one ride an hour.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.config import ARCHETYPE_NET, RIDE_PRICE
from docktide.functions.clock import (
    HOURS_PER_DAY,
    day_of_week,
    is_weekend,
    month_start,
    shift_timestamp,
)
from docktide.functions.flow import archetype, deficit, surplus
from docktide.operators.joins import skew_aware_join
from docktide.operators.runs import with_run_number
from docktide.plans.calendar import service_days
from docktide.plans.flows import valid_trip_legs, net_flow
from docktide.plans.revenue import revenue_loss
from docktide.plans.station_dimension import select_map_columns
from docktide.storage.scratch import materialize


def station_archetypes(
    delta: DataFrame, stations: DataFrame, threshold: int = ARCHETYPE_NET
) -> DataFrame:
    """Classify known stations with traffic as sources (net outflow), sinks (net inflow) or self-balancing."""
    net = F.col("net_inventory_change")
    balances = delta.groupBy("station_id").agg(
        (-F.sum(deficit(net))).alias("total_bikes_lost"),
        F.sum(surplus(net)).alias("total_bikes_gained"),
        archetype(F.sum(net), threshold).alias("operational_archetype"),
    )
    return select_map_columns(stations).join(balances, "station_id")


def archetype_persistence(trips: DataFrame) -> DataFrame:
    """Classify each station as a permanent source, permanent sink or variable by the sign of its monthly net flow."""
    net = F.col("net")
    net_sign = F.when(net != 0, F.signum(net))
    lookback_window = (
        Window.partitionBy("station_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = (
        valid_trip_legs(trips)
        .groupBy("station_id", month_start(F.col("event_time")).alias("month"))
        .agg(net_flow().alias("net"))
        .withColumn(
            "flips",
            net_sign != F.last(net_sign, ignorenulls=True).over(lookback_window),
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("active_months"),
            F.count_if(net < 0).alias("draining_months"),
            F.count_if(net > 0).alias("filling_months"),
            F.count_if("flips").alias("sign_changes"),
            F.sum(net).alias("total_net"),
        )
    )
    required_months = F.greatest("active_months", F.lit(2))
    return summary.withColumn(
        "persistence",
        F.when(F.col("draining_months") == required_months, "permanent source")
        .when(F.col("filling_months") == required_months, "permanent sink")
        .otherwise("variable"),
    )


def calendar_variance_share(hourly_flows: DataFrame) -> DataFrame:
    """Compute the share of each station's hourly net flow variance explained by day of week and hour of day."""
    net = F.col("net_inventory_change")
    hour = F.col("demand_hour")
    slot_window = Window.partitionBy("station_id", day_of_week(hour), F.hour(hour))
    # Repartition by station so the window and the aggregation share one shuffle.
    variances = (
        hourly_flows.repartition("station_id")
        .withColumn("residual", net - F.avg(net).over(slot_window))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("active_hours"),
            F.var_pop(net).alias("net_variance"),
            F.avg(F.col("residual") * F.col("residual")).alias("residual_variance"),
        )
    )
    share = 1 - F.try_divide("residual_variance", "net_variance")
    return variances.withColumn(
        "explained_share", F.when(share < 0, 0.0).otherwise(share)
    )


def station_hourly_profile(trips: DataFrame) -> DataFrame:
    """Build each station's hourly weekday and weekend profile (48 rows), counting hours without trips as zero."""
    event_time = F.col("event_time")
    active_slots = (
        valid_trip_legs(trips)
        .groupBy(
            "station_id",
            (is_weekend(event_time) * HOURS_PER_DAY + F.hour(event_time)).alias("slot"),
        )
        .agg(
            F.struct(
                F.sum("outbound").alias("departures"),
                F.sum("inbound").alias("arrivals"),
            ).alias("traffic"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
    )
    stations = active_slots.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "traffic"))).alias(
            "traffic"
        ),
        *service_days(F.min("first").cast("date"), F.max("last").cast("date")),
    )
    slot = F.col("slot")
    traffic = F.try_element_at("traffic", slot)
    profile = stations.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(2 * HOURS_PER_DAY - 1)))
    ).select(
        "station_id",
        (slot >= HOURS_PER_DAY).cast("int").alias("is_weekend"),
        (slot % HOURS_PER_DAY).alias("hour_of_day"),
        F.when(slot >= HOURS_PER_DAY, F.col("weekend_days"))
        .otherwise(F.col("weekdays"))
        .alias("service_days"),
        F.zeroifnull(traffic["departures"]).alias("departures"),
        F.zeroifnull(traffic["arrivals"]).alias("arrivals"),
    )
    return profile.withColumn(
        "mean_net",
        F.try_divide(F.col("arrivals") - F.col("departures"), "service_days"),
    )


def drain_episodes(
    hourly_flows: DataFrame, min_hours: int = 2, price: Decimal = RIDE_PRICE
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive clock hours in which a station has a net outflow."""
    net = F.col("net_inventory_change")
    hour = F.col("demand_hour")
    runs = with_run_number(
        hourly_flows.where(net < 0),
        "station_id",
        "demand_hour",
        lambda lag: shift_timestamp(lag(hour), hours=1) == hour,
    )
    episodes = runs.groupBy("station_id", "run_no").agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.count("*").alias("episode_hours"),
        F.sum(-net).alias("bikes_lost"),
        F.min(net).alias("worst_net"),
        revenue_loss(price).alias("revenue_loss"),
    )
    return episodes.where(F.col("episode_hours") >= min_hours).drop("run_no")


def demand_surge_days(
    trips: DataFrame,
    holidays: DataFrame,
    min_ratio: float = 2.0,
    min_excess: int = 10,
    weeks: int = 8,
) -> DataFrame:
    """Find station-days with departures of at least ``min_ratio`` times the baseline and ``min_excess`` above it.

    The baseline is the median for the same weekday over the preceding ``weeks``, counting days without trips as 0,
    so a station is evaluated only once it has that much history. ``surging_stations`` distinguishes local events
    from citywide ones.
    """
    date = F.col("service_date")
    departures = F.col("departures")
    baseline = F.col("usual_departures")
    daily_counts = (
        trips.selectExpr(
            "start_station_id AS station_id", "CAST(start_time AS DATE) AS service_date"
        )
        .dropna()
        .groupBy("station_id", "service_date")
        .agg(F.count("*").alias("departures"))
    )
    weekday_window = Window.partitionBy("station_id", F.weekday(date)).orderBy(
        F.unix_date(date)
    )
    prior_counts = F.collect_list(departures).over(
        weekday_window.rangeBetween(-7 * weeks, -7)
    )
    middle_values = [
        F.zeroifnull(F.get("busiest_first", index))
        for index in ((weeks - 1) // 2, weeks // 2)
    ]
    surges = materialize(
        daily_counts.withColumn(
            "age", F.datediff(date, F.min(date).over(Window.partitionBy("station_id")))
        )
        .withColumn("busiest_first", F.sort_array(prior_counts, asc=False))
        .withColumn("usual_departures", sum(middle_values) / 2)
        .where(
            (F.col("age") >= 7 * weeks)
            & (departures >= min_ratio * baseline)
            & (departures >= baseline + min_excess)
        )
        .select(*daily_counts.columns, baseline)
    )
    surge_counts = surges.groupBy(date).agg(F.count("*").alias("surging_stations"))
    holiday_lookup = holidays.withColumnRenamed("holiday_date", "service_date")
    enriched = skew_aware_join(
        surges,
        surge_counts.join(holiday_lookup, "service_date", "left"),
        "service_date",
    )
    return enriched.select(*surges.columns, "surging_stations", "holiday_name")
