"""Reload one year of weather readings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.config import WEATHER_YEAR
from docktide.sources.weather import parse_readings, select_readings_for_year
from docktide.storage.scratch import materialize
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_weather_year(
    warehouse: Warehouse, downloads: DataFrame, year: int = WEATHER_YEAR
) -> None:
    """Overwrite all readings for ``year`` with those in the monthly ``downloads``. Other years are unaffected.

    A month whose download failed ends up empty. Lines without a valid timestamp in ``year`` are rejected.
    """
    failures = downloads.where(F.col("http_status") != 200).select(
        "source_file", "http_status"
    )
    for source_file, http_status in failures.toLocalIterator():
        logger.warning(
            "Skipped weather download %s: HTTP status %d", source_file, http_status
        )
    warehouse.replace_weather_year(
        select_readings_for_year(materialize(parse_readings(downloads)), year), year
    )
