"""Forecast when stations will be empty or full.

The flow model is trained only on hours with traffic, so summing its predictions would overcount rides in idle
hours. Stock projection needs the expected flow for every hour. This is estimated as the station's hourly profile,
with idle hours counted as zero, scaled by a network-wide demand forecast based on season, calendar and weather.
"""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.aggregates import total
from docktide.functions.clock import (
    HOURS_PER_DAY,
    hour_bucket,
    hours_between,
    shift_timestamp,
    timestamp_ntz_lit,
)
from docktide.functions.flow import deficit, surplus
from docktide.modeling.features import (
    CALENDAR_FEATURES,
    WEATHER_FEATURES,
    HourlyConditions,
    typical_weather,
)
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.joins import skew_aware_join, union_by_name
from docktide.plans.bikes import RIDE_ORDER, has_bike_history_keys
from docktide.plans.flows import aggregate_network_hours, station_hours
from docktide.plans.station_behaviour import station_hourly_profile
from docktide.plans.station_dimension import usable_capacities
from docktide.plans.stock import valid_stock_readings
from docktide.storage.scratch import materialize

_TIME_SLOT_COLUMNS = ["is_weekend", "hour_of_day"]
_HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)

# A timestamp is an outlier if the adjacent day has fewer events than this count or this fraction of the daily median.
_MIN_DAY_EVENTS = 3
_MIN_DAY_SHARE = 0.02


def find_active_period(
    events: DataFrame, time_col: str
) -> tuple[datetime, datetime] | None:
    """Return the first and last hour of sustained activity, ignoring outliers far before or after it.

    Uses all events if there are too few to detect outliers, and returns None if there are none. The unpartitioned
    windows run over one row per hour, so their size is bounded by the date range.
    """
    hourly_counts = (
        events.select(hour_bucket(F.col(time_col)).alias("hour"))
        .dropna()
        .groupBy("hour")
        .count()
    )
    hour_window = Window.orderBy(
        hours_between(timestamp_ntz_lit(_EPOCH), F.col("hour"))
    )
    windows = {
        "after": hour_window.rangeBetween(0, HOURS_PER_DAY),
        "before": hour_window.rangeBetween(-HOURS_PER_DAY, 0),
    }
    rolling_counts = materialize(
        hourly_counts.withColumns(
            {name: F.sum("count").over(window) for name, window in windows.items()}
        )
    )
    min_events = F.greatest(
        _MIN_DAY_SHARE * rolling_counts.agg(F.median("before")).scalar(),
        F.lit(_MIN_DAY_EVENTS),
    )
    active_hours = rolling_counts.select(
        "hour",
        *[
            F.when(F.col(name) >= min_events, F.col("hour")).alias(name)
            for name in windows
        ]
    )
    bounds = F.coalesce(F.min("after"), F.min("hour")), F.coalesce(
        F.max("before"), F.max("hour")
    )
    first_hour, last_hour = active_hours.agg(*bounds).first()
    return first_hour and (first_hour, last_hour)


def forecast_demand_levels(
    history: DataFrame,
    conditions: HourlyConditions,
    first_hour: datetime,
    start: datetime,
    hours: int,
    seed: int = 42,
) -> DataFrame:
    """Forecast network demand ``level`` for ``hours`` from ``start``, training on station-hours since ``first_hour``.

    Level 1 is the average departure count for that hour of day and day type, with holidays treated as weekends.
    The hour index is also a feature, which carries the latest seasonal level forward.
    """
    first_hour = min(first_hour, start - _HOUR)
    history_hours = (start - first_hour) // _HOUR
    is_past = F.col("hour_no") < history_hours
    timeline = (
        history.sparkSession.range(history_hours + hours)
        .toDF("hour_no")
        .withColumn(
            "demand_hour",
            shift_timestamp(timestamp_ntz_lit(first_hour), hours=F.col("hour_no")),
        )
        .join(aggregate_network_hours(history), "demand_hour", "left")
        .fillna({"departures": 0})
    )
    feature_rows = conditions.describe(timeline, "demand_hour")
    timeline = materialize(
        feature_rows.withColumn("is_weekend", F.greatest("is_weekend", "is_holiday"))
    )

    # Additive smoothing: spread a pseudocount of one ride over each slot's hours so slots with no rides get level 1.
    slots = timeline.where(is_past).groupBy(*_TIME_SLOT_COLUMNS)
    slot_baselines = slots.agg(
        (1 / F.count("*")).alias("extra"),
        ((F.sum("departures") + 1) / F.count("*")).alias("usual"),
    )
    level = (F.col("departures") + F.col("extra")) / F.col("usual")
    train = (
        timeline.where(is_past)
        .join(slot_baselines, _TIME_SLOT_COLUMNS)
        .withColumn("label", level)
    )
    assembler = VectorAssembler(
        inputCols=["hour_no", *CALENDAR_FEATURES, *WEATHER_FEATURES],
        outputCol="features",
    )
    forest = RandomForestRegressor(
        maxDepth=8,
        maxBins=64,
        featureSubsetStrategy="0.7",
        weightCol="usual",
        predictionCol="level",
        seed=seed,
    )
    levels = (
        Pipeline(stages=[assembler, forest])
        .fit(train)
        .transform(timeline.where(~is_past))
    )
    return levels.select(
        F.col("demand_hour").alias("forecast_datetime"), *_TIME_SLOT_COLUMNS, "level"
    )


def estimate_net_flow(
    trips: DataFrame, stations: DataFrame, levels: DataFrame
) -> DataFrame:
    """Estimate ``expected_net`` and ``expected_traffic`` per station and hour of ``levels``; 0 if it has no rides."""
    grid = stations.select("station_id", F.explode(F.lit([0, 1])).alias("is_weekend"))
    grid = grid.withColumn("hour_of_day", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
    profile = grid.join(
        station_hourly_profile(trips), ["station_id", *_TIME_SLOT_COLUMNS], "left"
    )
    mean_traffic = F.try_divide(F.col("arrivals") + F.col("departures"), "service_days")
    return skew_aware_join(
        profile, materialize(levels), _TIME_SLOT_COLUMNS, "inner"
    ).select(
        "station_id",
        "forecast_datetime",
        (F.zeroifnull("mean_net") * F.col("level")).alias("expected_net"),
        (F.zeroifnull(mean_traffic) * surplus(F.col("level"))).alias(
            "expected_traffic"
        ),
    )


def get_latest_observed_stock(
    status: DataFrame, as_of: datetime, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return each station's latest ``docked`` count up to ``as_of``, ignoring readings older than ``max_age``."""
    recent_readings = valid_stock_readings(status).where(
        F.col("observed_at").between(
            timestamp_ntz_lit(as_of - max_age), timestamp_ntz_lit(as_of)
        )
    )
    return recent_readings.groupBy("station_id").agg(
        F.max_by("bikes", "observed_at").alias("docked")
    )


def estimate_docked_bikes(trips: DataFrame) -> DataFrame:
    """Estimate ``docked`` bikes per station from where each bike's last ride ended. Ignores later truck rebalancing."""
    rides = trips.where(has_bike_history_keys()).select(
        "bike_id", "end_station_id", *RIDE_ORDER
    )
    last_rides = deduplicate_by_key(
        rides, ["bike_id"], [F.desc(name) for name in RIDE_ORDER]
    )
    return last_rides.groupBy(F.col("end_station_id").alias("station_id")).agg(
        F.count("*").alias("docked")
    )


def _exceedance_probability(margin: Column, variance: Column) -> Column:
    """Return the probability that noise exceeds ``margin``, using the logistic approximation of the normal CDF."""
    z = margin / F.sqrt(F.greatest(variance, F.lit(1e-12)))
    return 1 / (1 + F.exp(1.702 * z))


def project_stock(
    flows: DataFrame, docked: DataFrame, stations: DataFrame
) -> DataFrame:
    """Project each station's stock from its expected hourly ``flows`` and report when it becomes empty or full.

    Stock is clamped between 0 and capacity; the clipped amounts count as ``missed_departures`` or
    ``refused_returns``. A station is empty or full when it is within half a bike of the limit. No rebalancing is
    assumed, and stations with unknown capacity are excluded. ``docked`` bikes above capacity are reported as
    ``beyond_docks``. A station that starts ``already_empty`` has a ``first_empty_hour`` only if it gains bikes and
    empties again; ``already_full`` works the same way.

    A station with low stock can run empty by chance even if no net outflow is expected. ``empty_risk`` and
    ``full_risk`` are the maximum hourly probabilities of each state, modelling rides as independent random events.
    """
    capacity = F.col("capacity").cast("double")

    def clamp_stock(bikes: Column) -> Column:
        return F.least(surplus(bikes), capacity)

    def append_next_stock(acc: Column, flow: Column) -> Column:
        return F.array_append(
            acc, clamp_stock(F.element_at(acc, -1)) + flow["expected_net"]
        )

    flow_cols = ["forecast_datetime", "expected_net", "expected_traffic"]
    station_flows = (
        flows.groupBy("station_id")
        .agg(F.sort_array(F.collect_list(F.struct(*flow_cols))).alias("hours"))
        .join(usable_capacities(stations), "station_id")
        .join(docked, "station_id", "left")
        .withColumn("opening_stock", F.least(F.zeroifnull("docked"), "capacity"))
        .withColumn("beyond_docks", F.zeroifnull("docked") - F.col("opening_stock"))
    )
    stock_levels = F.aggregate(
        "hours", F.array(F.col("opening_stock").cast("double")), append_next_stock
    )
    exploded_stock = F.inline(
        F.arrays_zip("hours", F.slice(stock_levels, 2, F.size("hours")))
    ).alias("hour", "stock")
    forecast_time = F.col("hour.forecast_datetime")
    stock = F.col("stock")
    station_cols = ["station_id", "capacity", "opening_stock", "beyond_docks"]
    station_window = Window.partitionBy("station_id").orderBy(forecast_time)
    hourly_stock = station_flows.select(*station_cols, exploded_stock).withColumns(
        {
            "variance": F.sum("hour.expected_traffic").over(station_window),
            "before": F.coalesce(F.lag(stock).over(station_window), "opening_stock"),
        }
    )
    is_empty = stock < 0.5
    is_full = stock > capacity - 0.5
    return hourly_stock.groupBy(*station_cols).agg(
        (F.col("opening_stock") == 0).alias("already_empty"),
        (F.col("opening_stock") == F.col("capacity")).alias("already_full"),
        F.min(F.when(is_empty & (F.col("before") >= 0.5), forecast_time)).alias(
            "first_empty_hour"
        ),
        F.min(
            F.when(is_full & (F.col("before") <= capacity - 0.5), forecast_time)
        ).alias("first_full_hour"),
        F.count_if(is_empty).alias("empty_hours"),
        F.count_if(is_full).alias("full_hours"),
        total(deficit(stock)).alias("missed_departures"),
        total(surplus(stock - capacity)).alias("refused_returns"),
        F.max_by(clamp_stock(stock), forecast_time).alias("closing_stock"),
        F.max(_exceedance_probability(stock - 0.5, F.col("variance"))).alias(
            "empty_risk"
        ),
        F.max(_exceedance_probability(capacity - 0.5 - stock, F.col("variance"))).alias(
            "full_risk"
        ),
    )


def forecast_stockouts(
    trips: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    start: datetime | None = None,
    opening_stock: DataFrame | None = None,
    hours: int = 72,
) -> DataFrame:
    """Forecast stockouts at every station with docks for ``hours`` from ``start``, training on earlier trips.

    ``start`` must be on the hour and defaults to the hour after the departure period from :func:`find_active_period`.
    ``opening_stock`` has columns ``station_id, docked``, as returned by :func:`get_latest_observed_stock`. Stations
    missing from it fall back to :func:`estimate_docked_bikes` and have ``stock_observed`` set to false.
    """
    first_hour, last_hour = (
        find_active_period(trips, "start_time") or (start or _EPOCH,) * 2
    )
    start = start or last_hour + _HOUR
    masked_times = {
        time_col: F.when(
            (F.col(time_col) >= timestamp_ntz_lit(first_hour))
            & (F.col(time_col) < timestamp_ntz_lit(start)),
            F.col(time_col),
        )
        for time_col in ("start_time", "end_time")
    }
    past_trips = trips.withColumns(masked_times)
    history = materialize(station_hours(past_trips))
    conditions = HourlyConditions(weather, holidays, typical_weather(history, weather))
    levels = forecast_demand_levels(history, conditions, first_hour, start, hours)
    docked_counts = estimate_docked_bikes(past_trips).withColumn(
        "stock_observed", F.lit(False)
    )
    if opening_stock is not None:
        docked_counts = union_by_name(
            docked_counts, opening_stock.withColumn("stock_observed", F.lit(True))
        )
    docked_counts = materialize(
        deduplicate_by_key(docked_counts, ["station_id"], [F.desc("stock_observed")])
    )
    flows = estimate_net_flow(past_trips, usable_capacities(stations), levels)
    return (
        project_stock(flows, docked_counts, stations)
        .join(docked_counts.drop("docked"), "station_id", "left")
        .fillna({"stock_observed": False})
        .withColumn("forecast_start", timestamp_ntz_lit(start))
    )
