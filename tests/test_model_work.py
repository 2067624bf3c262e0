"""Tests for computation reuse and partitioning in the model jobs, using synthetic trips."""

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from docktide import schemas
from docktide.jobs.forecast import deploy_scenario_forecast
from docktide.modeling import cells, model, outlook, scenarios, validation
from docktide.modeling.features import (
    CALENDAR_FEATURES,
    FEATURES,
    MOMENTUM,
    build_feature_matrix,
)
from tests.support import make_timestamp, create_df, collect_sorted, make_trip

SETTINGS = model.ModelSettings(trees=2, depth=2)
NUM_STATIONS = 25


@pytest.fixture(scope="module")
def trips(spark):
    return create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(
                n, n % NUM_STATIONS, make_timestamp(n // 11), n * n % NUM_STATIONS
            )
            for n in range(500)
        ],
    )


@pytest.fixture(scope="module")
def matrix(spark, trips):
    return build_feature_matrix(
        trips,
        create_df(spark, schemas.WEATHER, []),
        create_df(spark, schemas.HOLIDAYS, []),
    ).stored()


def test_deployed_forecast_partitions_are_sized_by_forecast_horizon(
    matrix, trips, warehouse, small_tasks, monkeypatch
):
    partition_sizes = []
    original_with_forecast = scenarios.with_forecast

    def spy_with_forecast(fitted_model, grid_df):
        partition_sizes.extend(
            size
            for _, size in collect_sorted(
                grid_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return original_with_forecast(fitted_model, grid_df)

    monkeypatch.setattr(scenarios, "with_forecast", spy_with_forecast)
    model.save_model(
        warehouse.spark,
        model.fit_flow_model(matrix.rows, SETTINGS),
        warehouse.model_folder,
    )
    deploy_scenario_forecast(warehouse, warehouse.model_folder, history=trips)
    assert (
        warehouse.forecasts().count() == sum(partition_sizes) == 72 * NUM_STATIONS
        and max(partition_sizes) <= 72 * 5
    )


@pytest.fixture
def binnings(monkeypatch):
    """Record each DataFrame passed to ``Bucketizer.transform``."""
    input_dfs = []
    original_transform = Bucketizer.transform
    monkeypatch.setattr(
        Bucketizer,
        "transform",
        lambda bucketizer, df: input_dfs.append(df)
        or original_transform(bucketizer, df),
    )
    return input_dfs


def reference_fit_mae(matrix, *fit_args):
    folds_df = validation.assign_folds(matrix.rows, validation.TIME_ORDER)
    scored_df = model.predict(
        model.fit_flow_model(folds_df.where("fold < 3"), *fit_args),
        folds_df.where("fold = 3"),
    )
    return scored_df.agg(validation.mean_absolute_error()).first()[0]


def test_tuning_trials_reuse_binned_features(matrix, binnings, tmp_path):
    mae_by_depth = dict(
        collect_sorted(
            validation.tune(matrix.rows, str(tmp_path), SETTINGS, (1, 2), (0.1,)),
            "max_depth",
            "mae",
        )
    )
    assert len(binnings) == 1
    assert mae_by_depth[2] == pytest.approx(reference_fit_mae(matrix, SETTINGS))


def test_ablation_fits_reuse_binned_features(matrix, binnings):
    mae_by_group = dict(
        collect_sorted(
            validation.feature_group_ablation(matrix.rows, SETTINGS), "left_out", "mae"
        )
    )
    assert len(binnings) == 1
    features = [name for name in FEATURES if name not in CALENDAR_FEATURES]
    assert mae_by_group["calendar"] == pytest.approx(
        reference_fit_mae(matrix, SETTINGS, features)
    )


def test_departure_and_net_flow_models_reuse_binned_features(matrix, binnings):
    assert (
        outlook.forecast_next_day(matrix, SETTINGS, hours=2).count() == 2 * NUM_STATIONS
    )
    assert len(binnings) == 1


def test_forecast_applies_each_model_once_and_matches_per_step_predictions(
    matrix, monkeypatch
):
    applied_models = []
    settings = model.ModelSettings(trees=2, depth=6)
    monkeypatch.setattr(
        outlook,
        "predict",
        lambda fitted_model, *args: applied_models.append(fitted_model)
        or model.predict(fitted_model, *args),
    )
    forecast_df = outlook.forecast_next_day(matrix, settings)
    assert len(applied_models) == 2
    rescored_rows = model.predict(
        applied_models[0], matrix.conditions.describe(forecast_df, "forecast_datetime")
    ).collect()
    assert (
        len(rescored_rows) == 24 * NUM_STATIONS
        and len({row[MOMENTUM] for row in rescored_rows}) > 3
    )
    assert [row.predicted_outbound for row in rescored_rows] == [
        max(row.prediction, 0) for row in rescored_rows
    ]


@pytest.mark.parametrize("cuts", [[], [1.0], [0.5, 1.0, 2.5, 4.0]])
def test_bin_index_counts_thresholds_below_value(spark, cuts):
    actual = collect_sorted(
        spark.range(12).select(
            "id", cells.bin_index(F.col("id") / 2, cuts).alias("bin")
        )
    )
    assert actual == [
        (n, sum(threshold < n / 2 for threshold in cuts)) for n in range(12)
    ]
