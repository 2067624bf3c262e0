"""Read the station feed: JSON documents, fetched per district, that list stations under ``data.stations``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions.parsing import rounded_number, whole_number
from docktide.sources.landed_files import read_documents
from docktide.sources.tables import is_parquet_table

USABLE = "usable"
FAILED = "failed"
MALFORMED = "malformed"

# Parse entries individually and read numbers as strings, so a bad value does not affect other fields or entries.
_ENVELOPE_SCHEMA = "array<struct<data: struct<stations: array<string>>, seal: string>>"
_ENTRY_SCHEMA = (
    "station_id string, name variant, lat string, lon string, capacity string"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_station_fetches(spark: SparkSession, location: str) -> DataFrame:
    """Read station fetches from a Parquet table or from the ``*.json`` files under a directory.

    For files, each subdirectory is one district and the modification time is used as the fetch time.
    """
    if is_parquet_table(location):
        # Near-identical fetches compress so well that one input split is too much work for a task, so rebalance.
        return (
            spark.read.schema(schemas.STATION_FETCHES)
            .parquet(location)
            .hint("rebalance", "feed_id")
        )
    district_dir = F.regexp_replace("source_file", "[^/]+$", "")
    id_columns = {
        "feed_id": F.xxhash64("source_file"),
        "district_id": F.xxhash64(district_dir),
    }
    return schemas.conform_to_schema(
        read_documents(spark, location, ".json").withColumns(id_columns),
        schemas.STATION_FETCHES,
    )


def parse_documents(fetches: DataFrame) -> DataFrame:
    """Assign each fetch a ``status`` and, if it is ``usable``, extract its ``entries`` as JSON strings."""
    # from_json ignores trailing content, so wrap the body in an array that ends with a sentinel. Trailing content then
    # adds elements or breaks parsing. The sentinel is the body's hash, so a body cannot forge it to end the array early.
    sentinel = F.sha2("body", 256)
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    envelope = F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    parsed_df = fetches.select("*", F.explode(F.array(envelope)).alias("envelope"))
    entries = F.get("envelope", 0)["data"]["stations"]
    is_single_document = (F.size("envelope") == 2) & (
        F.get("envelope", 1)["seal"] == sentinel
    )
    is_usable = is_single_document & entries.isNotNull()
    status = (
        F.when(F.col("http_status") != 200, FAILED)
        .when(is_usable, USABLE)
        .otherwise(MALFORMED)
    )
    return parsed_df.select(
        "feed_id",
        "district_id",
        "fetched_at",
        status.alias("status"),
        F.when(status == USABLE, entries).alias("entries"),
    )


def get_latest_documents(fetches: DataFrame) -> DataFrame:
    """Return the latest document and the number of ``fetches`` for each district and status.

    Grouping by status ensures that a failed fetch never supersedes an earlier usable one.
    """
    latest = F.max_by(
        F.struct("feed_id", "fetched_at", "entries"), F.struct("fetched_at", "feed_id")
    )
    return (
        parse_documents(fetches)
        .groupBy("district_id", "status")
        .agg(F.count("*").alias("fetches"), latest.alias("latest"))
        .select("district_id", "status", "fetches", "latest.*")
    )


def parse_station_entries(documents: DataFrame) -> DataFrame:
    """Parse each station entry of the usable documents into a typed row.

    ``recency`` is higher for entries in later documents and, within a document, for earlier entries.
    """
    entries_df = documents.select(
        "feed_id", "fetched_at", F.posexplode("entries").alias("entry_no", "entry")
    )
    parsed_df = entries_df.select(
        "*",
        F.inline_outer(
            F.array(F.from_json("entry", _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )
    parsers = {
        "station_id": whole_number,
        "lat": rounded_number,
        "lon": rounded_number,
        "capacity": whole_number,
    }
    numeric_columns = {
        name: parse(F.col(name), schemas.STATIONS[name].dataType)
        for name, parse in parsers.items()
    }
    return parsed_df.withColumns(
        {**numeric_columns, "name": _extract_station_name(F.col("name"))}
    ).select(
        *schemas.STATIONS.names,
        "fetched_at",
        F.struct(
            "fetched_at", "feed_id", (-F.col("entry_no")).alias("earliness")
        ).alias("recency"),
    )


def _extract_station_name(name: Column) -> Column:
    """Extract the name from a string (older documents) or a list of ``{text, language}`` (newer documents)."""
    value = F.coalesce(F.try_variant_get(name, "$[0].text", "variant"), name)
    return F.when(
        F.schema_of_variant(value) == "STRING",
        F.nullif(value.cast("string"), F.lit("")),
    )
