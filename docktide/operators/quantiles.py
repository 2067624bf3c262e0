"""Exact quantiles from value counts.

Rows are first counted per distinct value, which allows map-side aggregation and distributes a large group across
all tasks. Only the counts are sorted and, unlike ``percentile``, nothing is buffered in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.operators.sequences import OrderedGroups, sum_before


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and distinct value, including null, as columns ``value`` and ``rows``."""
    return df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count("*").alias("rows")
    )


def exact_quantiles(
    counts: DataFrame, by: Sequence[str] = (), **levels: float
) -> DataFrame:
    """Aggregate :func:`value_counts` output into a ``rows`` total and one quantile per named level for each group.

    Level p is interpolated linearly at position ``p * (n - 1)`` of the n non-null values, and is null if
    there are none. Without ``by``, the result always has exactly one row, and ``counts`` should be materialized.
    """
    weight = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    if by:
        window = Window.partitionBy(*by).orderBy("value")
        total_weight = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        ranked = counts.withColumns(
            {"below": F.sum(weight).over(window) - weight, "size": total_weight}
        )
    else:
        ordered_counts = OrderedGroups.overall(counts, ["value"])
        total_weight = ordered_counts.rows().agg(F.sum(weight)).scalar()
        ranked = (
            ordered_counts.look_back(below=sum_before(weight))
            .rows()
            .withColumn("size", total_weight)
        )

    def interpolate_quantile(level: float) -> Column:
        position = level * (F.col("size") - 1)
        lower, upper = (
            F.max(F.when(F.col("below") <= rank, F.col("value").cast("double")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    quantiles = [
        interpolate_quantile(level).alias(name) for name, level in levels.items()
    ]
    return ranked.groupBy(*by).agg(F.sum("rows").alias("rows"), *quantiles)
