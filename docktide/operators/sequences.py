"""Skew-tolerant window functions over the preceding rows of ordered groups.

A window sends each group to one task. That works for a typical bike but does not scale to all trips with a null
bike id or to the entire table. Such groups are split into consecutive slices by range partitioning.
Each slice is windowed independently and reduced to one summary row, and the summaries propagate the result across
slice boundaries. The output is identical to that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.config import max_group_rows
from docktide.operators.joins import (
    skew_aware_join,
    materialize_with_broadcast_check,
    union_by_name,
)
from docktide.operators.partitions import spread
from docktide.storage.scratch import materialize

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class LookBack:
    """A window calculation over preceding rows whose partial results can be merged across slices."""

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null_in_slice(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col("_place")))


def previous_row(*columns: str) -> LookBack:
    """Get the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return LookBack(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        _last_non_null_in_slice,
        F.coalesce,
    )


def last_before(value: Column) -> LookBack:
    """Get the last non-null ``value`` in the preceding rows."""
    return LookBack(
        value,
        lambda value, window: F.last(value, True).over(_preceding_rows(window)),
        _last_non_null_in_slice,
        F.coalesce,
    )


def max_before(value: Column) -> LookBack:
    """Get the maximum ``value`` in the preceding rows."""
    return LookBack(
        value,
        lambda value, window: F.max(value).over(_preceding_rows(window)),
        F.max,
        F.greatest,
    )


def sum_before(value: Column) -> LookBack:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""

    def scan(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(_preceding_rows(window)), F.lit(0))

    return LookBack(
        value, scan, F.sum, lambda slice_sum, prefix_sum: slice_sum + prefix_sum
    )


def _slice(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into sorted slices of similar size, adding ``_slice`` and an increasing ``_place``.

    Range boundaries are sampled, so the result is materialized: recomputing it could change them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.withColumn("_slice", F.shiftright("_place", _ROW_BITS))


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row number by ``order``, without moving all rows to a single partition."""
    sliced_df = _slice(df, order)
    slice_counts = sliced_df.groupBy("_slice").count()
    offset = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets = slice_counts.select("_slice", offset.alias("_offset"))
    position = F.col("_offset") + F.col("_place") % (1 << _ROW_BITS)
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return sliced_df.join(F.broadcast(offsets), "_slice").select(
        *df.columns, position.alias(output_col)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, with regular groups in ``whole`` and oversized ones range-partitioned in ``sliced``."""

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def per_key(cls, df: DataFrame, key: str, order: Sequence[Column | str]) -> Self:
        """Create one ordered group per ``key``, including null. Scans the key column once to find large groups."""
        # Wrap the key in a struct to make the join null-safe.
        group_key = F.struct(key).alias("_group")
        hot_keys = (
            df.groupBy(key)
            .count()
            .where(F.col("count") > max_group_rows(df.sparkSession))
        )
        hot_keys, can_broadcast = materialize_with_broadcast_check(
            hot_keys.select(group_key, F.lit(True).alias("_large"))
        )
        row_count = df.count()
        if hot_keys.isEmpty():
            return cls((key,), tuple(order), spread(df, [key], row_count), None)
        flagged_df = skew_aware_join(
            df.select("*", group_key), hot_keys, "_group", small=can_broadcast
        )
        regular_df, oversized_df = (
            flagged_df.where(condition).drop("_group", "_large")
            for condition in ("_large IS NULL", "_large")
        )
        return cls(
            (key,),
            tuple(order),
            spread(regular_df, [key], row_count),
            _slice(oversized_df, [key, *order]),
        )

    @classmethod
    def overall(cls, df: DataFrame, order: Sequence[Column | str]) -> Self:
        """Treat all rows as one ordered group. ``df`` is read more than once, so materialize it first if costly."""
        if df.count() <= max_group_rows(df.sparkSession):
            return cls((), tuple(order), df, None)
        return cls((), tuple(order), None, _slice(df, order))

    def look_back(self, **columns: LookBack) -> Self:
        """Add columns computed over each row's preceding rows. Calls can be chained."""
        whole = sliced = None
        if self.whole is not None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            whole = self.whole.withColumns(
                {name: spec.scan(spec.value, window) for name, spec in columns.items()}
            )
        if self.sliced is not None:
            sliced = self._look_across_slices(columns)
        return replace(self, whole=whole, sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return union_by_name(
            *[
                df.drop("_slice", "_place")
                for df in (self.whole, self.sliced)
                if df is not None
            ]
        )

    def _look_across_slices(self, columns: dict[str, LookBack]) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe.
        keyed_df = self.sliced.withColumn("_piece", F.struct(*self.keys, "_slice"))
        summaries = keyed_df.groupBy(*self.keys, "_slice").agg(
            *[spec.summarize(spec.value).alias(name) for name, spec in columns.items()]
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        prefix_aggs = summaries.select(
            F.struct(*self.keys, "_slice").alias("_piece"),
            F.struct(
                *[
                    spec.scan(F.col(name), group_window).alias(name)
                    for name, spec in columns.items()
                ]
            ).alias("_carried"),
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy("_place")
        merged_cols = {
            name: spec.merge(
                spec.scan(spec.value, slice_window), F.col("_carried")[name]
            )
            for name, spec in columns.items()
        }
        return (
            skew_aware_join(keyed_df, materialize(prefix_aggs), "_piece")
            .withColumns(merged_cols)
            .drop("_piece", "_carried")
        )
