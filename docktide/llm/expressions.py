"""Helpers for building per-row array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a lambda in ``body`` references it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap ``columns`` in a generator expression so that selecting it evaluates each exactly once per row.

    Catalyst inlines a regular column's expression into downstream filters, including their lambdas, where it would be
    re-evaluated for every element. A generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride is O(n log n), whereas appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))
    return F.aggregate(levels, values, scan_step)
