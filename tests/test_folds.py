"""Tests for validation fold assignment, using synthetic data."""

import pytest

from docktide.modeling import validation
from docktide.storage.scratch import materialize
from tests.support import collect_sorted


def create_keyed_df(spark, num_rows, num_keys):
    """Create a materialized DataFrame that can include null keys and duplicate rows."""
    return materialize(
        spark.range(num_rows).selectExpr(
            f"nullif(id % 70 % {num_keys}, 1) AS key", "id % 70 AS rank"
        )
    )


@pytest.mark.parametrize(
    ("size", "keys"), [(0, 1), (3, 2), (90, 1), (90, 2), (101, 35)]
)
def test_count_based_folds_match_position_based_folds(spark, as_if_large, size, keys):
    df = create_keyed_df(spark, size, keys)
    order_cols = ["key", "rank"]
    assert collect_sorted(validation.assign_folds(df, order_cols)) == collect_sorted(
        validation.with_position_and_fold(df, order_cols), *order_cols, "fold"
    )


def test_only_fold_boundary_keys_are_materialized(spark):
    df = create_keyed_df(spark, 700, 35)
    new_files = set(validation.assign_folds(df, ["key", "rank"]).inputFiles()) - set(
        df.inputFiles()
    )
    assert spark.read.schema("rank long").parquet(*new_files).dropna().count() == 3 * 20
