"""Build the nine features used to predict a station's hourly net flow."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.operators.joins import skew_aware_join
from docktide.operators.partitions import spread
from docktide.plans.calendar import time_of_week_columns, with_holiday_flag
from docktide.plans.flows import station_hours
from docktide.storage.scratch import materialize

logger = logging.getLogger(__name__)

LABEL = "net_inventory_change"
MOMENTUM = "rolling_2hr_outbound"
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "is_weekend", "is_holiday")
WEATHER_FEATURES = ("temperature_celsius", "precipitation_mm", "wind_speed_kmh")
FEATURES = ("station_id", *CALENDAR_FEATURES, MOMENTUM, *WEATHER_FEATURES)


@dataclass(frozen=True)
class Weather:
    """Fixed weather feature values, used for scenarios or to impute missing readings."""

    temperature_celsius: float
    precipitation_mm: float
    wind_speed_kmh: float

    def columns(self) -> dict[str, Column]:
        return {name: F.lit(float(value)) for name, value in asdict(self).items()}


@dataclass(frozen=True)
class HourlyConditions:
    """Hourly calendar and weather data shared by all stations."""

    weather: DataFrame
    holidays: DataFrame
    fallback: Weather

    def describe(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the calendar and weather features for ``time_col``. Supports streaming DataFrames."""
        weather_cols = [F.col(name).cast("double") for name in WEATHER_FEATURES]
        readings = self.weather.select(
            F.col("datetime_local").alias(time_col), *weather_cols
        )
        fallback = self.fallback.columns()
        imputed = {name: F.coalesce(name, fallback[name]) for name in WEATHER_FEATURES}
        enriched = skew_aware_join(df, readings, time_col).withColumns(
            {**imputed, **time_of_week_columns(F.col(time_col))}
        )
        return with_holiday_flag(enriched, self.holidays, F.col(time_col))


@dataclass(frozen=True)
class FeatureMatrix:
    """The training ``rows`` and the ``conditions`` used to build the same features for other hours."""

    rows: DataFrame
    conditions: HourlyConditions

    def stored(self) -> "FeatureMatrix":
        """Return a materialized copy of the matrix for reuse across fits.

        Partitions are sorted by hour. Rows from the same hour follow similar paths through every tree, so scoring them
        consecutively improves CPU cache locality.

        Logs a warning for years with no holidays, which are probably missing from the calendar.
        """
        df = materialize(self.rows.sortWithinPartitions("demand_hour", MOMENTUM))
        missing_years = df.select(F.year("demand_hour")).subtract(
            self.conditions.holidays.select(F.year("holiday_date"))
        )
        if years := sorted(year for (year,) in missing_years.collect()):
            logger.warning(
                "The holiday calendar has no date in %s", ", ".join(map(str, years))
            )
        return replace(self, rows=df)


def build_feature_matrix(
    trips: DataFrame, weather: DataFrame, holidays: DataFrame
) -> FeatureMatrix:
    """Build one row per station-hour with traffic, containing the features, the label and ``outbound_volume``.

    Momentum is the mean departure count over the station's previous two rows, regardless of time gaps. Rows are
    range-partitioned by station, so training can aggregate most of them map-side before the shuffle.
    """
    hourly_flows = materialize(station_hours(trips))
    conditions = HourlyConditions(
        weather, holidays, typical_weather(hourly_flows, weather)
    )
    station_window = Window.partitionBy("station_id").orderBy("demand_hour")
    lag_1, lag_2 = (
        F.lag("outbound_volume", offset).over(station_window) for offset in (1, 2)
    )
    momentum = F.zeroifnull((lag_1 + F.coalesce(lag_2, lag_1)) / 2)
    with_momentum = spread(
        hourly_flows, ["station_id"], hourly_flows.count(), ranged=True
    ).withColumn(MOMENTUM, momentum)
    features_df = conditions.describe(with_momentum, "demand_hour")
    columns = [
        "station_id",
        "demand_hour",
        *CALENDAR_FEATURES,
        MOMENTUM,
        *WEATHER_FEATURES,
        LABEL,
        "outbound_volume",
    ]
    return FeatureMatrix(features_df.select(*columns), conditions)


def typical_weather(hourly_flows: DataFrame, weather: DataFrame) -> Weather:
    """Return zero precipitation and the exact median temperature and wind speed across all station-hours.

    Each median is computed over one row per hour, weighted by its station count, and is 0 if there are no readings.
    """
    observed = (
        hourly_flows.groupBy(F.col("demand_hour").alias("datetime_local"))
        .count()
        .join(weather, "datetime_local")
    )

    def weighted_median(name: str) -> Column:
        return F.zeroifnull(
            F.percentile(F.col(name).cast("double"), 0.5, F.col("count"))
        )

    temperature, wind = observed.agg(
        weighted_median("temperature_celsius"), weighted_median("wind_speed_kmh")
    ).first()
    return Weather(temperature, 0.0, wind)
