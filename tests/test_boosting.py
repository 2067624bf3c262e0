"""Tests for gradient boosting and feature binning, using synthetic data."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from docktide.modeling import boosting, cells, model
from docktide.modeling.model import ModelSettings
from tests.support import count_jobs, create_df, collect_sorted

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "id % 31 AS a", "id % 7 AS b", "id % 11 / 4 AS c"
    )
    return features_df.withColumn(
        "label", F.expr("sin(a / 5) * b + c * c + pmod(hash(id), 1000) / 1000")
    )


def fit(train_df, **settings):
    return model.fit_flow_model(train_df, ModelSettings(**settings), FEATURES, "label")


def score_with_mllib(df, trees, depth):
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    return (
        GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=0.05, maxBins=256)
        .fit(assembled_df)
        .transform(assembled_df)
    )


def collect_predictions(scored_df):
    return dict(collect_sorted(scored_df, "id", "prediction"))


def mean_squared_error(scored_df):
    return scored_df.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]


def test_fit_runs_about_one_job_per_tree_and_cleans_up_checkpoints(spark, rows):
    fit(rows, trees=1, depth=1)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    fitted_model, num_jobs = count_jobs(spark, lambda: fit(rows, trees=30, depth=8))
    assert num_jobs < 30 + 2 * 8 + 30
    assert [tree.depth for tree in fitted_model.stages[-1].trees] == [8] * 30
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


@pytest.mark.parametrize(("trees", "depth"), [(2, 4), (5, 1), (2, 0)])
def test_predictions_match_mllib_when_trees_are_trained_sequentially(
    rows, trees, depth
):
    actual = collect_predictions(
        model.predict(fit(rows, trees=trees, depth=depth), rows)
    )
    assert actual == pytest.approx(
        collect_predictions(score_with_mllib(rows, trees, depth))
    )


def test_pipelined_training_matches_sequential_accuracy_regardless_of_task_count(
    rows, monkeypatch
):
    baseline_df = model.predict(fit(rows, trees=12, depth=4), rows)
    assert mean_squared_error(baseline_df) < 1.05 * mean_squared_error(
        score_with_mllib(rows, 12, 4)
    )
    monkeypatch.setattr(boosting, "_TASK_CELLS", 400)
    monkeypatch.setattr(boosting, "_SWEEP_CELLS", 150)
    monkeypatch.setattr(boosting, "_REDUCE_FAN_IN", 3)
    assert collect_predictions(
        model.predict(fit(rows, trees=12, depth=4), rows)
    ) == pytest.approx(collect_predictions(baseline_df))


def test_every_leaf_respects_min_leaf_share(rows):
    leaf_counts_df = (
        model.predict(fit(rows, trees=1, min_leaf_share=0.1), rows)
        .groupBy("prediction")
        .count()
    )
    assert leaf_counts_df.count() > 4 and min(
        collect_sorted(leaf_counts_df, "count")
    ) >= (300,)


def test_binning_is_equal_frequency_and_uses_all_bins_for_skewed_data(spark):
    df = spark.range(100).selectExpr(
        "id AS even", "greatest(id, 90) AS skewed", "id % 2 AS few", "7 AS constant"
    )
    expected = {
        "even": [24.5, 49.5, 74.5],
        "skewed": [90.5, 91.5, 92.5],
        "few": [0.5],
        "constant": [],
    }
    assert cells.find_split_thresholds(df, df.columns, 4) == expected


def test_cell_aggregation_counts_every_row_with_inclusive_upper_bounds(spark):
    df = create_df(spark, "x double, y double", [(0.0, 1.0), (1.5, 3.0), (2.0, 8.0)])
    assert collect_sorted(
        cells.aggregate_weighted_cells(df, cells.build_bucketizer({"x": [1.5]}), "y")
    ) == [(0, 2, 2), (1, 8, 1)]


def test_cells_differing_only_in_first_feature_are_packed_into_runs(rows):
    bucketizer = cells.build_bucketizer(
        cells.find_split_thresholds(rows, FEATURES, 256)
    )
    bin_counts = dict(zip(bucketizer.getOutputCols(), (31, 7, 11)))
    (block,) = boosting._build_blocks(
        cells.aggregate_weighted_cells(rows, bucketizer, "label"), bin_counts
    ).collect()
    assert (len(block.root().node), len(block.weights), block.weights.sum()) == (
        7 * 11,
        31 * 7 * 11,
        3000,
    )


@pytest.mark.parametrize("stations", [256, 300])
def test_sparse_runs_match_per_cell_predictions(spark, monkeypatch, stations):
    features_df = spark.range(9000).selectExpr(
        "id", f"pmod(hash(id), {stations}) AS a", "id % 24 AS b", "id % 13 AS c"
    )
    df = features_df.withColumn(
        "label", F.expr("sin(a / 9) * b + c + pmod(hash(id, 1), 100000) / 100000")
    )
    run_predictions = collect_predictions(
        model.predict(fit(df, trees=5, depth=5, bins=stations), df)
    )
    monkeypatch.setattr(boosting, "_MIN_RUN_CELLS", stations + 1)
    assert run_predictions == pytest.approx(
        collect_predictions(model.predict(fit(df, trees=5, depth=5, bins=stations), df))
    )


def make_packed_cells(num_stations, num_hours):
    """Pack the same cells into a run block and a per-cell block, each with one tree initialized."""
    labels = np.random.default_rng(5).normal(size=(num_hours, num_stations))
    bin_counts = [num_stations, num_hours]
    runs = [
        (hour, range(num_stations), [1 + hour % 3] * num_stations, labels[hour])
        for hour in range(num_hours)
    ]
    cell_rows = [
        (station, hour, weight, label)
        for hour, *run in runs
        for station, weight, label in zip(*run)
    ]
    blocks = [
        *boosting._pack_runs(runs, bin_counts),
        *boosting._pack_cells(cell_rows, bin_counts),
    ]
    return [
        boosting._advance_level(block, [], completed=False, begun=True)
        for block in blocks
    ]


def make_stump(feature, last_left_bin):
    split = np.array([feature]), np.uint8([last_left_bin]), np.ones(1), np.uint8([0])
    return boosting.Level(*split, weight=np.ones(2), value=np.array([-0.25, 0.5]))


def test_shallow_trees_share_a_single_pass_over_cells(monkeypatch):
    levels = [
        make_stump(0, 3),
        make_stump(1, 70),
        make_stump(0, 11),
        make_stump(1, 150),
    ]
    bin_counts = [20, 200]
    run_block, cell_block = (
        block._replace(places=[block.children(level, block.root()) for level in levels])
        for block in make_packed_cells(*bin_counts)
    )
    sweep_calls = []
    original_sweep = boosting._RunBlock._sweep
    node_values = [level.value for level in levels]
    monkeypatch.setattr(
        boosting._RunBlock,
        "_sweep",
        lambda *args: sweep_calls.append(1) or original_sweep(*args),
    )
    assert run_block.sums(node_values, bin_counts) == pytest.approx(
        cell_block.sums(node_values, bin_counts)
    )
    assert len(sweep_calls) == 1


@pytest.mark.parametrize(
    ("feature", "last_left_bin"), [(0, 0), (0, 7), (0, 19), (1, 70)]
)
def test_runs_are_rebuilt_only_for_splits_on_first_feature(feature, last_left_bin):
    (run_block, cell_block), level = make_packed_cells(20, 200), make_stump(
        feature, last_left_bin
    )
    segments = run_block.children(level, run_block.root())
    assert list(run_block.per_cell(np.arange(2), segments)) == list(
        cell_block.children(level, cell_block.root())
    )
    assert (segments.start is run_block.starts) == (feature != 0)
