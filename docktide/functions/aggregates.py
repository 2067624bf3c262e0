"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def totals(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(column).alias(column) for column in columns]
