"""Station dimension: placeholder rows, feed upserts, SCD Type 2 history and common projections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide import config, schemas
from docktide.functions import geo
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.runs import with_run_number
from docktide.schemas import STATION_ATTRIBUTES


def select_map_columns(stations: DataFrame) -> DataFrame:
    """Select station ID, name and coordinates using the column names expected by the dashboard maps."""
    return stations.select(
        "station_id",
        F.col("name").alias("station_name"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


def usable_capacities(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``capacity`` for stations with a positive capacity."""
    return stations.where(F.col("capacity") > 0).select("station_id", "capacity")


def stations_with_coordinates(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and location as a ``point`` for stations with valid coordinates."""
    return stations.where(geo.has_valid_location()).select(
        "station_id", geo.point(F.col("lat"), F.col("lon")).alias("point")
    )


def unknown_stations(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station IDs referenced by trips but missing from ``stations``, each with its first ``source_file``."""
    refs = raw_trips.select(
        "source_file",
        F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"),
    )
    first_refs = (
        refs.dropna()
        .distinct()
        .groupBy("station_id")
        .agg(F.min("source_file").alias("source_file"))
    )
    return first_refs.join(stations, "station_id", "left_anti")


def distinct_station_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values across ``columns`` as ``station_id``."""
    return (
        df.select(F.explode(F.array(*columns)).alias("station_id")).dropna().distinct()
    )


def build_placeholder_stations(station_ids: DataFrame) -> DataFrame:
    """Build a placeholder row for each station ID so that trips at decommissioned stations can be retained."""
    defaults = {
        "name": F.lit(config.PLACEHOLDER_NAME),
        "lat": F.lit(config.PLACEHOLDER_LAT),
        "lon": F.lit(config.PLACEHOLDER_LON),
        "capacity": F.lit(config.PLACEHOLDER_CAPACITY),
    }
    return schemas.conform_to_schema(
        station_ids.withColumns(defaults), schemas.STATIONS
    )


def deduplicate_stations(snapshot: DataFrame) -> DataFrame:
    """Deduplicate a snapshot deterministically by ``station_id``, dropping rows with a null ID."""
    sort_order = [F.asc_nulls_last(name) for name in STATION_ATTRIBUTES]
    return deduplicate_by_key(
        snapshot.dropna(subset="station_id"), ["station_id"], sort_order
    )


def merge_stations(stations: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the latest feed entries into ``stations`` and label each row with its ``outcome``.

    Nulls in the feed never overwrite existing values, and stations missing from the feed are retained.
    """
    latest_entries = deduplicate_by_key(
        entries.dropna(subset="station_id"), ["station_id"], [F.desc("recency")]
    )
    target = stations.select(
        "station_id", F.struct(*STATION_ATTRIBUTES).alias("stored")
    )
    source = latest_entries.select(
        "station_id", F.struct(*STATION_ATTRIBUTES).alias("listed")
    )
    merged_cols = [
        F.coalesce(f"listed.{name}", f"stored.{name}").alias(name)
        for name in STATION_ATTRIBUTES
    ]
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*merged_cols), "unchanged")
        .otherwise("updated")
    )
    return target.join(source, "station_id", "full").select(
        "station_id", *merged_cols, outcome.alias("outcome")
    )


def station_history(entries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per station version, valid from its first fetch until the next change."""
    observations = deduplicate_by_key(
        entries.dropna(subset="station_id"),
        ["station_id", "fetched_at"],
        [F.desc("recency")],
    )
    attributes = F.struct(*STATION_ATTRIBUTES)
    versions = (
        with_run_number(
            observations,
            "station_id",
            "fetched_at",
            lambda lag: lag(attributes) == attributes,
        )
        .groupBy(
            "station_id",
            F.col("run_no").cast("int").alias("version_no"),
            *STATION_ATTRIBUTES,
        )
        .agg(F.min("fetched_at").alias("valid_from"))
    )
    version_window = Window.partitionBy("station_id").orderBy("version_no")
    return versions.withColumn("valid_to", F.lead("valid_from").over(version_window))
