"""Join helpers that broadcast after a size check and otherwise use salting to handle skewed keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from docktide.config import (
    max_broadcast_bytes,
    max_broadcast_rows,
    max_group_rows,
    get_setting,
)
from docktide.storage.scratch import materialize_with_metrics


def size_aggregates(df: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for the row count (``rows``) and estimated in-memory size (``bytes``)."""
    return {
        "rows": F.count("*"),
        "bytes": F.zeroifnull(F.sum(_estimate_bytes(F.struct("*"), df.schema))),
    }


def is_broadcastable_size(spark: SparkSession, size: Mapping[str, int]) -> bool:
    """Return whether the metrics from :func:`size_aggregates` are within the broadcast limits."""
    return size["rows"] <= max_broadcast_rows(spark) and size[
        "bytes"
    ] <= max_broadcast_bytes(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` can be broadcast. Use :func:`materialize_with_broadcast_check` if it is costly to compute."""
    size = df.agg(
        *[agg_expr.alias(name) for name, agg_expr in size_aggregates(df).items()]
    ).first()
    return is_broadcastable_size(df.sparkSession, size.asDict())


def materialize_with_broadcast_check(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it can be broadcast, in a single pass."""
    materialized_df, size = materialize_with_metrics(df, **size_aggregates(df))
    return materialized_df, is_broadcastable_size(df.sparkSession, size)


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    small: bool | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Join a potentially skewed ``fact_df`` to a ``lookup_df`` that has few rows per key.

    A small lookup table is broadcast, so the facts are not shuffled. A large one is replicated once per salt to
    distribute hot keys across tasks. In batch queries, adaptive query execution (AQE) splits them further; streaming
    queries use more salts instead. If the lookup table has one row per key and ``frequency`` names a column with
    that key's fact count, only hot keys are replicated, with one salt per shuffle partition.
    ``how`` is ``"left"`` or ``"inner"``. Pass ``small`` if the size has already been checked.
    """
    spark = lookup_df.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df) if small is None else small:
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if frequency:
        is_hot_key = F.col(frequency) > max_group_rows(spark)
        num_salts = F.when(is_hot_key, num_partitions).otherwise(1)
        fact_df = skew_aware_join(
            fact_df,
            lookup_df.where(is_hot_key).select(*join_keys, frequency),
            join_keys,
        )
        fact_df = fact_df.withColumn("_salts", num_salts).drop(frequency)
    else:
        num_salts = F.lit(
            get_setting(
                spark,
                "joinSalts",
                max(8, math.isqrt(num_partitions)) if fact_df.isStreaming else 8,
            )
        )
        fact_df = fact_df.withColumn("_salts", num_salts)
    salted_df = fact_df.withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    ).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def restrict(df: DataFrame, keys_df: DataFrame, small: bool | None = None) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``.

    A small key set is broadcast. A large one uses a shuffle join, where AQE handles skewed keys.
    """
    small = fits_broadcast(keys_df) if small is None else small
    return df.join(
        F.broadcast(keys_df) if small else keys_df, keys_df.columns, "left_semi"
    )


def build_pruning_filter(
    keys_df: DataFrame, column: str, max_in_values: int = 200
) -> Column:
    """Build a file-pruning predicate that matches every value of ``column`` in ``keys_df``.

    Uses an IN list for up to ``max_in_values`` distinct values, and a min/max range otherwise.
    """
    values = [
        value
        for (value,) in keys_df.select(column)
        .distinct()
        .limit(max_in_values + 1)
        .collect()
    ]
    if len(values) <= max_in_values:
        return F.col(column).isin(values)
    return F.col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return the incoming rows whose ``key`` is not in ``existing_df``, and their count.

    ``key`` must be numeric and unique in ``incoming_df``. A batch is usually tiny compared with the table, so a plain
    anti join would needlessly shuffle every existing key. Instead, the table is scanned once within the batch's key
    range to find the few keys that already exist.
    """
    key_size_aggs = {"rows": F.count("*"), "bytes": 16 * F.count("*")}
    incoming_df, key_stats = materialize_with_metrics(
        incoming_df, low=F.min(key), high=F.max(key), **key_size_aggs
    )
    keys_in_range = existing_df.select(key).where(
        F.col(key).between(F.lit(key_stats["low"]), F.lit(key_stats["high"]))
    )
    matched_keys = restrict(
        keys_in_range,
        incoming_df.select(key),
        is_broadcastable_size(incoming_df.sparkSession, key_stats),
    )
    matched_keys, match_stats = materialize_with_metrics(
        matched_keys.distinct(), rows=F.count("*")
    )
    return (
        incoming_df.join(matched_keys, key, "left_anti"),
        key_stats["rows"] - match_stats["rows"],
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union combines metrics from several sources without an outer or cross join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(8),
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return 8 + F.zeroifnull(F.octet_length(value.cast("string")))
    return F.lit(8)
