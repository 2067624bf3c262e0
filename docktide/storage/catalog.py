"""Expose the warehouse to SQL analysts through external tables and the views defined in ``views/``.

Views are stored as SQL text and resolved at query time, so they always reflect the underlying tables.
"""

from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from docktide import config
from docktide.functions import flow

# Listed in dependency order.
VIEWS = (
    "hourly_inventory_delta",
    "asset_trajectories",
    "network_scorecard",
    "loss_by_hour",
    "station_archetypes",
    "loss_by_weather",
)


def qualified_name(database: str, relation: str) -> str:
    """Return the quoted, database-qualified name of a table or view."""
    return f"{_quote_identifier(database)}.{_quote_identifier(relation)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def create_table(
    spark: SparkSession, database: str, table: str, schema: StructType, location: str
) -> None:
    """Create an external table over all Parquet files under a directory, if it does not exist.

    Dropping the table leaves the files in place. It has exactly the given schema, with no partition columns inferred
    from subdirectory names. An ``INSERT`` writes to the root directory.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name(database, table)} ({schema.toDDL()}) "
        f"USING parquet OPTIONS (recursiveFileLookup = true) LOCATION {_quote_literal(location)}"
    )


def refresh_table(spark: SparkSession, database: str, table: str) -> None:
    """Refresh cached metadata to pick up files written directly to the table's directory."""
    spark.catalog.refreshTable(qualified_name(database, table))


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace all views."""
    for view in VIEWS:
        template = (
            resources.files(__package__)
            .joinpath("views", f"{view}.sql")
            .read_text(encoding="utf-8")
        )
        query = template.format(
            database=_quote_identifier(database),
            config=config,
            labels=flow,
            max_group_rows=config.max_group_rows(spark),
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(database, view)} AS\n{query}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
