"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, preserving all columns.

    Spark applies a rank limit on both sides of the shuffle, so each task emits one row per key and a key
    with millions of duplicates does not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
