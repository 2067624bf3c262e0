"""Test the generic DataFrame operators against plain Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docktide.operators.components import connected_components
from docktide.operators.dedupe import deduplicate_by_key
from docktide.operators.joins import skew_aware_join
from docktide.operators.quantiles import exact_quantiles, value_counts
from docktide.operators.sequences import (
    OrderedGroups,
    last_before,
    max_before,
    previous_row,
    sum_before,
    with_position,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted


@pytest.mark.parametrize("large_groups", [[None], [1], [None, 1]])
def test_look_back_across_slices_matches_sequential_scan(
    spark, as_if_large, large_groups
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([*large_groups, rng.randrange(2, 60)]),
            step,
            rng.choice([None, None, rng.randrange(-9, 9)]),
        )
        for step in range(600)
    ]
    value_col = F.col("value")
    groups = OrderedGroups.per_key(
        create_df(spark, "key long, step long, value long", rows[::-1]), "key", ["step"]
    )
    slices_df = groups.sliced.select("key", "_slice").distinct()
    assert slices_df.count() > slices_df.select("key").distinct().count()

    expected, history = [], defaultdict(list)
    for key, step, current in rows:
        non_null = [value for value in history[key] if value is not None]
        expected.append(
            (
                step,
                (history[key] or [None])[-1],
                (non_null or [None])[-1],
                max(non_null, default=None),
                sum(non_null),
            )
        )
        history[key].append(current)
    result = groups.look_back(
        previous=previous_row("value"),
        last=last_before(value_col),
        most=max_before(value_col),
        total=sum_before(value_col),
    )
    assert (
        collect_sorted(result.rows(), "step", "previous.value", "last", "most", "total")
        == expected
    )


def test_small_groups_are_not_sliced(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 7)
    assert OrderedGroups.per_key(df, "key", ["id"]).sliced is None


def test_positions_have_no_gaps_across_slices(spark, as_if_large):
    numbered_df = with_position(spark.range(1000), [F.desc("id")])
    assert collect_sorted(numbered_df) == [
        (row_id, 999 - row_id) for row_id in range(1000)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-(2**31), 2**31 - 1) | st.just(5), min_size=1),
        min_size=4,
    )
)
def test_quantiles_interpolate_like_numpy(spark, groups):
    df = create_df(
        spark,
        "key int, x int",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    for key, size, *actual in collect_sorted(
        exact_quantiles(value_counts(df, "x", ["key"]), ["key"], a=0.25, b=0.5, c=0.75)
    ):
        non_null = [value for value in groups[key] if value is not None]
        assert size == len(groups[key])
        assert actual == (
            list(np.quantile(non_null, [0.25, 0.5, 0.75])) if non_null else [None] * 3
        )


def test_deduplicate_by_key_drops_duplicates_before_shuffle(spark):
    deduplicated_df = deduplicate_by_key(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df) == [(998, 0), (999, 1)]


def test_skew_aware_join_salts_instead_of_broadcasting_large_table(spark, as_if_large):
    facts = [(key,) for key in [1] * 50 + [2, 3, None]]
    lookup_df = create_df(spark, "key long, label string", [(1, "hot"), (2, "b")])
    joined_df = skew_aware_join(create_df(spark, "key long", facts), lookup_df, "key")
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == sort_rows(
        [(1, "hot")] * 50 + [(2, "b"), (3, None), (None, None)]
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(299)] + [(300, n) for n in range(300, 399)]
    components_df = connected_components(
        spark.range(400).toDF("node"), create_df(spark, "src long, dst long", edges)
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted(summary_df) == [(0, 299, 300), (300, 398, 99), (399, 399, 1)]


def test_skew_aware_join_with_frequencies_salts_only_hot_key(spark, as_if_large):
    facts_df = spark.range(0, 3000, numPartitions=12).selectExpr(
        "if(id % 3 > 0, id, 0) AS key"
    )
    lookup_df = facts_df.groupBy("key").count().where("key < 2000")
    joined_df = skew_aware_join(facts_df, lookup_df, "key", frequency="count")
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", "left")
    )
    partitions_per_key_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .select("key", "task")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert collect_sorted(partitions_per_key_df.where("count > 1"), "key") == [(0,)]
