"""Export the five CSV feeds consumed by the dashboard."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, partial
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.parallel import run_concurrently
from docktide.plans.flows import hourly_inventory_delta
from docktide.plans.forecasts import forecast_risk_map
from docktide.plans.revenue import loss_by_hour, loss_by_weather, network_scorecard
from docktide.plans.station_behaviour import station_archetypes
from docktide.schemas import MONEY
from docktide.sources.tables import Tables
from docktide.storage.csv_files import read_csv, replace_csv, replace_csv_file
from docktide.storage.scratch import materialize, scratch_scope
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The column summed for each feed's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "scorecard": "total_gross_revenue_loss",
    "temporal": "total_hourly_revenue_loss",
    "archetypes": "total_bikes_lost",
    "weather": "total_weather_revenue_loss",
    "forecast_map": "net_inventory_change",
}

# These feeds have at most 25 rows, and the dashboard opens them by file name. The others scale with network size.
SINGLE_FILE_FEEDS = ("scorecard", "temporal", "weather")


@dataclass(frozen=True)
class FeedExport:
    """Result of a feed export. Metrics and ``rows`` are read back from the output files, and are None on failure."""

    status: str
    row_count: int | None = None
    control_total: Decimal | None = None
    rows: DataFrame | None = None


def export_dashboard_feeds(
    source: Warehouse | Tables,
    output_folder: str,
    feeds: Collection[str] = tuple(CONTROL_COLUMNS),
) -> dict[str, FeedExport]:
    """Overwrite ``feeds`` in ``output_folder``, writing small feeds as ``<feed>.csv`` and the rest as subfolders.

    A failed feed is reported without stopping the other exports.
    """
    get_cached_delta = cache(
        lambda: materialize(hourly_inventory_delta(source.trips()))
    )
    lock = Lock()

    def get_delta() -> DataFrame:
        """Return the hourly inventory delta shared by four feeds, materializing it once on first use."""
        with lock:
            return get_cached_delta()

    report_builders = {
        "scorecard": lambda: network_scorecard(
            source.trips(), source.stations(), get_delta()
        ),
        "temporal": lambda: _to_single_sorted_partition(
            loss_by_hour(get_delta()), CONTROL_COLUMNS["temporal"]
        ),
        "archetypes": lambda: station_archetypes(get_delta(), source.stations()),
        "weather": lambda: _to_single_sorted_partition(
            loss_by_weather(get_delta(), source.weather()), CONTROL_COLUMNS["weather"]
        ),
        "forecast_map": lambda: forecast_risk_map(
            source.forecasts(), source.stations()
        ),
    }
    export_tasks = [
        partial(_export_feed, feed, report_builders[feed], output_folder)
        for feed in feeds
    ]
    with scratch_scope(source.spark):
        return dict(
            zip(feeds, run_concurrently(source.spark, export_tasks), strict=True)
        )


def _to_single_sorted_partition(report: DataFrame, loss_column: str) -> DataFrame:
    """Sort a small report (at most 25 rows) by descending loss in one partition, so it is written as one file."""
    return report.repartition(1).sortWithinPartitions(
        F.desc(loss_column), report.columns[0]
    )


def _export_feed(
    feed: str, build_report: Callable[[], DataFrame], output_folder: str
) -> FeedExport:
    is_single_file = feed in SINGLE_FILE_FEEDS
    path = (
        f"{output_folder}/{feed}.csv" if is_single_file else f"{output_folder}/{feed}"
    )
    try:
        report_df = build_report()
        (replace_csv_file if is_single_file else replace_csv)(report_df, path)
        exported_df = read_csv(report_df.sparkSession, path, report_df.schema)
        row_count, control_total = exported_df.agg(
            F.count("*"), F.sum(CONTROL_COLUMNS[feed]).cast(MONEY)
        ).first()
    except (PySparkException, Py4JJavaError, OSError):
        logger.exception("Feed %s failed", feed)
        return FeedExport("failed")
    logger.info("Exported feed %s with %d rows", feed, row_count)
    return FeedExport("exported", row_count, control_total, exported_df)
