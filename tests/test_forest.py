"""Tests for random forest training, using synthetic data."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from docktide.modeling import boosting, model
from tests.support import collect_sorted


def test_large_forest_trains_on_cells_weighted_by_row_count(
    spark, small_tasks, monkeypatch
):
    input_stats = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, cells_df):
        input_stats.extend(
            collect_sorted(cells_df.selectExpr("count(*)", "sum(weight)"))
        )
        return original_fit(estimator, cells_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    df = spark.range(4000).selectExpr(
        "id AS a", "id % 2 AS b", "int(id >= 1000 AND id % 4 = 1) AS happened"
    )
    forest = RandomForestRegressor(
        numTrees=2, maxBins=4, featureSubsetStrategy="all", bootstrap=False
    )
    scored_df = model.predict(model.fit_trees(forest, df, ["a", "b"], "happened"), df)
    assert input_stats == [(4 * 2, 4000)]
    expected = {a: 0.5 * (a >= 1000 and a % 2) for a in range(4000)}
    assert dict(collect_sorted(scored_df, "a", "prediction")) == pytest.approx(expected)


@pytest.fixture
def many_cells(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "id % 31 AS a", "id % 7 AS b", "id % 11 / 4 AS c"
    )
    return features_df.selectExpr(
        "*", "sin(a / 5) * b + c * c + pmod(hash(id), 1000) / 1000 AS y"
    )


def test_forest_on_many_cells_aggregates_by_run_and_matches_mllib(
    many_cells, request, monkeypatch
):
    forest = RandomForestRegressor(
        numTrees=3, maxDepth=4, featureSubsetStrategy="all", bootstrap=False
    )

    def fit_and_predict():
        fitted_model = model.fit_trees(forest, many_cells, ["a", "b", "c"], "y")
        return dict(
            collect_sorted(model.predict(fitted_model, many_cells), "id", "prediction")
        )

    expected = fit_and_predict()
    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("the cells were scanned one by one"),
    )
    monkeypatch.setattr(boosting, "_FOREST_NODES", 8, raising=False)
    assert fit_and_predict() == pytest.approx(expected)


def test_forest_on_many_cells_samples_features_deterministically_from_seed(
    many_cells, small_tasks
):
    forest = RandomForestRegressor(
        numTrees=20, maxDepth=1, featureSubsetStrategy="0.3", bootstrap=False, seed=42
    )
    fitted_models = [
        model.fit_trees(
            forest, many_cells.repartition(num_partitions), ["a", "b", "c"], "y"
        )
        for num_partitions in (1, 5)
    ]
    first, second = (
        [
            tree.featureImportances.toArray().argmax()
            for tree in fitted_model.stages[-1].trees
        ]
        for fitted_model in fitted_models
    )
    assert first == second and set(first) == {0, 1, 2}
