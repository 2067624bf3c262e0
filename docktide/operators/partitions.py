"""Repartitioning that keeps partition sizes bounded as a table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from docktide.config import max_task_rows


def spread(
    df: DataFrame, keys: Sequence[str], row_count: int, ranged: bool = False
) -> DataFrame:
    """Repartition about ``row_count`` rows into bounded partitions, ahead of an aggregation or window on ``keys``.

    This replaces that step's own shuffle. By default, Spark sizes partitions by compressed bytes and caps their
    number, and with high-cardinality keys it holds nearly all of a partition's rows in memory. There is no map-side
    aggregation before this shuffle, so the keys should not be heavily skewed. Set ``ranged`` to use range
    partitioning, which requires an extra scan of ``df``.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / max_task_rows(spark))
    repartition = df.repartitionByRange if ranged else df.repartition
    return (
        repartition(max(num_partitions, spark.sparkContext.defaultParallelism), *keys)
        if num_partitions > 1
        else df
    )
