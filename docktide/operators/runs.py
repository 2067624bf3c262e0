"""Grouping of consecutive rows into runs (gaps and islands)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_run_number(
    df: DataFrame,
    key: str,
    time_col: str,
    continues_run: Callable[[Callable[[Column | str], Column]], Column],
) -> DataFrame:
    """Add ``run_no``, which numbers each key's runs starting at 1.

    ``continues_run`` receives a lag function and returns a condition that is true when a row continues the previous
    row's run. Rows must be unique per key and time, so that the time range bounds the size of each window partition.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    is_same_run = continues_run(lambda column: F.lag(column).over(window))
    flagged_df = df.withColumn("_opens_run", F.when(is_same_run, 0).otherwise(1))
    return flagged_df.withColumn("run_no", F.sum("_opens_run").over(window)).drop(
        "_opens_run"
    )
