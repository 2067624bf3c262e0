"""Business rule expressions for bike deficits, revenue, rebalancing moves and report labels."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.config import ARCHETYPE_NET, CRITICAL_NET, LIGHT_RAIN_MAX_MM, RIDE_PRICE
from docktide.schemas import MONEY

# The dashboard depends on these exact label values.
SOURCE = "High-Risk Source (Drains)"
SINK = "High-Risk Sink (Overflows)"
SELF_BALANCING = "Self-Balancing (Stable)"
DRY = "Clear / Dry"
LIGHT_RAIN = "Light Rain"
HEAVY_RAIN = "Heavy Rain"
CRITICAL_DRAIN = "Critical Drain"
CRITICAL_OVERFLOW = "Critical Overflow"
STABLE = "Stable"


def deficit(net: Column) -> Column:
    """Return the net outflow of bikes: the absolute value of a negative net change, otherwise 0."""
    return F.when(net < 0, -net).otherwise(0)


def surplus(net: Column) -> Column:
    """Return the net inflow of bikes: the net change if positive, otherwise 0."""
    return F.when(net > 0, net).otherwise(0)


def revenue(bikes: Column, price: Decimal = RIDE_PRICE) -> Column:
    """Compute the revenue from one ride per bike, exact to the cent."""
    return (bikes * F.lit(price)).cast(MONEY)


def is_rebalancing_move(start_station: Column, previous_end_station: Column) -> Column:
    """Return whether a bike's start station differs from its previous end station. False if either is null."""
    return F.coalesce(start_station != previous_end_station, F.lit(False))


def is_critical(net: Column, limit: int = CRITICAL_NET) -> Column:
    """Return whether an hourly net change reaches the rebalancing threshold in either direction."""
    return (net <= -limit) | (net >= limit)


def risk_category(net: Column, limit: int = CRITICAL_NET) -> Column:
    """Classify an hourly net change by risk. Null is classified as stable."""
    return (
        F.when(net <= -limit, CRITICAL_DRAIN)
        .when(net >= limit, CRITICAL_OVERFLOW)
        .otherwise(STABLE)
    )


def archetype(total_net: Column, limit: int = ARCHETYPE_NET) -> Column:
    """Classify a station as source, sink or self-balancing by its all-time net change."""
    return (
        F.when(total_net <= -limit, SOURCE)
        .when(total_net >= limit, SINK)
        .otherwise(SELF_BALANCING)
    )


def weather_condition(
    precipitation_mm: Column, light_max_mm: Decimal = LIGHT_RAIN_MAX_MM
) -> Column:
    """Classify hourly precipitation. Null and negative readings are classified as heavy rain."""
    return (
        F.when(precipitation_mm == 0, DRY)
        .when(precipitation_mm.between(0, light_max_mm), LIGHT_RAIN)
        .otherwise(HEAVY_RAIN)
    )
