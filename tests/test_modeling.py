"""Model tests on a synthetic commuter network with a known daily demand pattern."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from docktide import schemas
from docktide.modeling import model, scenarios, stockouts, validation
from docktide.modeling.clusters import cluster_station_profiles
from docktide.modeling.features import (
    FEATURES,
    LABEL,
    MOMENTUM,
    HourlyConditions,
    build_feature_matrix,
)
from docktide.modeling.validation import mean_absolute_error
from docktide.queries import forecasting, streams
from docktide.queries.inputs import load_flow_features
from docktide.queries.reports import station_baseline
from docktide.sources.tables import Tables
from tests.support import (
    make_timestamp,
    create_df,
    collect_sorted,
    make_station,
    make_trip,
    write_tables,
)

HOMES = (1, 2, 3)
OFFICES = (11, 12, 13)
PARKS = (21, 22)
NUM_DAYS = 28


@pytest.fixture(scope="module")
def commuter_dir(tmp_path_factory):
    """Write tables with daily home-to-office trips at 08:00, returns at 17:00 and park round trips at noon.

    There are fewer bikes than evening trips, so every bike ends the day at a home station.
    """
    rng = random.Random(9)
    rides = [(None, make_timestamp(9), 1), (1, None, 11)]
    for day in range(NUM_DAYS):
        for home, office in zip(HOMES, OFFICES):
            rides += [(home, make_timestamp(24 * day + 8), office)] * rng.randint(
                11, 14
            )
            rides += [(office, make_timestamp(24 * day + 17), home)] * rng.randint(
                11, 14
            )
        rides += [(park, make_timestamp(24 * day + 12), park) for park in PARKS]
    even_hours = range(0, 24 * NUM_DAYS, 2)
    readings = [
        (
            make_timestamp(hour),
            Decimal(rng.randrange(30)),
            None,
            rng.randrange(40),
            None,
        )
        for hour in even_hours
    ]
    tables = {
        "fact_trips": [
            make_trip(trip_id, *ride, bike=trip_id % 30)
            for trip_id, ride in enumerate(rides)
        ],
        "dim_stations": [
            make_station(station_id, capacity=10)
            for station_id in HOMES + OFFICES + PARKS
        ],
        "dim_weather": readings,
        "holiday_calendar": [],
        "fact_forecasts": [
            (make_timestamp(hour), station_id, None)
            for hour in (8, 17, 9000)
            for station_id in (1, 11, 99)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("commuters"), tables)


@pytest.fixture(scope="module")
def matrix(spark, commuter_dir):
    return load_flow_features(spark, commuter_dir).rows


@pytest.fixture(scope="module")
def settings(spark):
    return model.ModelSettings.from_session(spark)


@pytest.fixture(scope="module")
def fitted(matrix, settings):
    return model.fit_flow_model(matrix, settings)


def test_default_settings():
    assert model.ModelSettings() == model.ModelSettings(
        trees=200, depth=8, learning_rate=0.1, seed=42
    )
    assert (model.ModelSettings.bins, model.ModelSettings.min_leaf_share) == (256, 0)


@pytest.mark.parametrize(
    ("rows", "folds"), [(10, [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]), (3, [0, 0, 0])]
)
def test_folds_are_equal_sized_with_remainder_in_first_fold(spark, rows, folds):
    assert [
        row[2]
        for row in collect_sorted(
            validation.with_position_and_fold(spark.range(rows), ["id"])
        )
    ] == folds


def test_fit_task_count_scales_with_rows_and_bounds_task_size():
    assert [
        model.num_fit_tasks(num_rows) for num_rows in (1, 60_000, 10**8, 10**11)
    ] == [1, 4, 159, 50_000]


def test_aggregating_training_rows_preserves_weights(spark, settings):
    train_df = create_df(
        spark,
        f"station_id long, hour_of_day int, {LABEL} long",
        [(1, 8, 0)] * 9 + [(1, 8, 10), (1, 9, 4)],
    )
    scored_df = model.predict(
        model.fit_flow_model(train_df, settings, ["station_id", "hour_of_day"]),
        train_df,
    )
    assert dict(
        collect_sorted(scored_df, "hour_of_day", "prediction")
    ) == pytest.approx({8: 1, 9: 4})


def test_training_logs_fold_errors_and_ranks_features(
    spark, commuter_dir, matrix, caplog
):
    caplog.set_level("INFO", "docktide")
    ranking = forecasting.train_flow_model(spark, commuter_dir).collect()
    importances = {row.feature: row.importance_pct for row in ranking}
    assert set(importances) == set(FEATURES) and list(importances.values()) == sorted(
        importances.values(), reverse=True
    )
    assert (
        sum(importances.values()) == pytest.approx(100, abs=0.05)
        and importances["station_id"] + importances["hour_of_day"] > 50
    )
    assert importances["is_holiday"] == importances["precipitation_mm"] == 0
    assert {row.training_rows for row in ranking} == {matrix.count()}
    assert caplog.text.count("mean absolute error") == 3


def test_cross_validation_sizes_and_baselines(spark, commuter_dir, matrix):
    labels = np.array(
        [row[2] for row in collect_sorted(matrix, "station_id", "demand_hour", LABEL)]
    )
    fold_size = len(labels) // 4
    actual = collect_sorted(forecasting.cross_validate_flow_model(spark, commuter_dir))
    assert [row[:3] for row in actual] == [
        (fold, len(labels) - (4 - fold) * fold_size, fold_size) for fold in (1, 2, 3)
    ]
    for _, train_size, _, baseline_mae, mae in actual:
        assert baseline_mae == pytest.approx(
            abs(
                labels[train_size : train_size + fold_size] - labels[:train_size].mean()
            ).mean()
        )
        assert 0 <= mae < math.inf


def test_backtest_beats_baseline_without_label_leakage(
    spark, commuter_dir, matrix, settings
):
    backtest_df = forecasting.backtest_flow_model(spark, commuter_dir)
    mae, baseline_mae = backtest_df.agg(
        mean_absolute_error(), mean_absolute_error("baseline")
    ).first()
    assert backtest_df.count() == matrix.count() // 4 * 3 and mae < baseline_mae / 2
    is_last_week = (
        F.col("demand_hour").cast("date") >= make_timestamp(24 * (NUM_DAYS - 7)).date()
    )
    perturbed_df = validation.backtest(
        matrix.withColumn(LABEL, F.when(is_last_week, 999).otherwise(F.col(LABEL))),
        settings,
    )
    columns = ["station_id", "demand_hour", "prediction"]
    assert collect_sorted(perturbed_df, *columns) == collect_sorted(
        backtest_df, *columns
    )


def test_reloaded_model_matches_fitted_model_predictions(
    spark, commuter_dir, matrix, fitted
):
    scored_df = forecasting.score_station_hours(spark, commuter_dir)
    columns = ["station_id", "demand_hour", "prediction"]
    assert collect_sorted(scored_df, *columns) == collect_sorted(
        model.predict(fitted, matrix), *columns
    )
    assert scored_df.agg(F.avg(F.col("residual") ** 2) < F.var_pop(LABEL) / 10).first()[
        0
    ]


def test_tuning_saves_model_with_lowest_mae(matrix, settings, tmp_path):
    trials = (
        validation.tune(matrix, str(tmp_path), settings)
        .orderBy("mae", "max_depth", "learning_rate")
        .collect()
    )
    assert [trial.chosen for trial in trials] == [True, False, False, False]
    holdout_df = validation.with_position_and_fold(matrix, validation.TIME_ORDER).where(
        "fold = 3"
    )
    saved_mae = (
        model.predict(model.load_model(str(tmp_path)), holdout_df)
        .agg(mean_absolute_error())
        .first()[0]
    )
    assert (
        saved_mae == pytest.approx(trials[0].mae) and saved_mae < trials[0].baseline_mae
    )


def test_ablation_ranks_calendar_features_above_weather(spark, commuter_dir):
    actual = {
        row.left_out: row
        for row in forecasting.feature_group_ablation(spark, commuter_dir).collect()
    }
    assert [
        actual[group].features_used
        for group in ("none", "calendar", "weather", "momentum")
    ] == [9, 5, 6, 8]
    assert (
        actual["calendar"].mae_increase > actual["weather"].mae_increase
        and actual["none"].mae_increase == 0
    )


def test_deficit_probabilities_beat_the_base_rate(spark, commuter_dir):
    result_df = forecasting.predict_deficit_probability(spark, commuter_dir)
    had_deficit, base_rate, probability = np.array(
        collect_sorted(result_df, "had_deficit", "base_rate", "probability")
    ).T
    assert 0 <= probability.min() <= probability.max() <= 1
    assert ((probability - had_deficit) ** 2).mean() < (
        (base_rate - had_deficit) ** 2
    ).mean() / 2


def test_deficit_probability_with_one_class_is_the_base_rate(matrix):
    result_df = validation.deficit_probability(matrix.withColumn(LABEL, F.lit(-1)))
    assert set(collect_sorted(result_df, "base_rate", "probability")) == {(1.0, 1.0)}


def test_forecasts_are_rounded_half_to_even(spark):
    identity_model = PipelineModel(
        [SQLTransformer(statement="SELECT *, x AS prediction FROM __THIS__")]
    )
    expected = {-9.5: -10, -8.5: -8, 9.5: 10, 10.5: 10}
    assert (
        dict(
            collect_sorted(
                scenarios.with_forecast(
                    identity_model,
                    create_df(spark, "x double", [(x,) for x in expected]),
                )
            )
        )
        == expected
    )


def test_deployed_forecast_overwrites_previous_and_matches_scenario_comparison(
    spark, commuter_dir
):
    deployed = collect_sorted(forecasting.deploy_scenario_forecast(spark, commuter_dir))
    assert len(deployed) == 72 * 8 and deployed[0][0].date() == scenarios.DEFAULT_START
    assert all(
        net_flow < 0
        for timestamp, station_id, net_flow in deployed
        if timestamp.hour == 8 and station_id in HOMES
    )
    comparison = forecasting.compare_weather_scenarios(spark, commuter_dir).collect()
    assert len(comparison) == 3 * 8 and {row.scored_hours for row in comparison} == {72}
    for row in (row for row in comparison if row.scenario == "heatwave"):
        deficits = [
            -net_flow
            for _, station_id, net_flow in deployed
            if station_id == row.station_id and net_flow < 0
        ]
        assert (row.deficit_bikes, row.revenue_at_risk) == (
            sum(deficits),
            sum(deficits) * Decimal("4.50"),
        )
        assert row.drain_hours == sum(deficit >= 10 for deficit in deficits)


def test_next_day_momentum_is_mean_of_previous_two_steps(spark, commuter_dir, matrix):
    steps = forecasting.forecast_next_day(spark, commuter_dir).orderBy("step").collect()
    history = collect_sorted(matrix, "demand_hour", "station_id", "outbound_volume")
    series = {
        station_id: [row[2] for row in history if row[1] == station_id]
        for station_id in HOMES + OFFICES + PARKS
    }
    assert len(steps) == 24 * len(series)
    for row in steps:
        assert row.forecast_datetime == history[-1][0] + timedelta(hours=row.step)
        assert row[MOMENTUM] == pytest.approx(np.mean(series[row.station_id][-2:]))
        assert row.predicted_outbound >= 0 and math.isfinite(row.predicted_net)
        series[row.station_id].append(row.predicted_outbound)


def test_projected_stock_is_clamped_to_capacity_and_low_stock_has_stockout_risk(spark):
    net_flows = {1: [-3.0, -4.0, 6.0, 7.0, -2.0], 2: [0.0] * 5, 3: [0.0] * 5}
    expected_flows = [
        (station_id, make_timestamp(hour), net, 1.0)
        for station_id in net_flows
        for hour, net in enumerate(net_flows[station_id])
    ]
    schema = "station_id long, forecast_datetime timestamp_ntz, expected_net double, expected_traffic double"
    projected_df = stockouts.project_stock(
        create_df(spark, schema, expected_flows[::-1]),
        create_df(spark, "station_id long, docked long", [(1, 5), (2, 1)]),
        create_df(
            spark,
            schemas.STATIONS,
            [
                make_station(1, capacity=10),
                make_station(2, capacity=30),
                make_station(3, capacity=0),
            ],
        ),
    )
    volatile_station, steady_station = projected_df.orderBy("station_id").collect()
    assert volatile_station[:-2] == (
        1,
        10,
        5,
        0,
        False,
        False,
        make_timestamp(1),
        make_timestamp(3),
        1,
        1,
        2.0,
        3.0,
        8.0,
    )
    assert volatile_station.empty_risk > 0.9 and volatile_station.full_risk > 0.9
    assert steady_station.first_empty_hour is None and steady_station.full_risk < 0.001
    assert steady_station.empty_risk == pytest.approx(
        NormalDist(1, math.sqrt(5)).cdf(0.5), abs=0.01
    )


def test_forecast_demand_drops_in_rainy_hours(spark):
    rng = random.Random(3)
    rain_flags = [rng.random() < 0.3 for _ in range(24 * NUM_DAYS + 24)]
    weather = [
        (make_timestamp(hour), None, Decimal(5 * is_rainy), None, None)
        for hour, is_rainy in enumerate(rain_flags)
    ]
    history = [
        (1, make_timestamp(hour), 0, 2 if is_rainy else 10, 0)
        for hour, is_rainy in enumerate(rain_flags[:-24])
    ]
    holidays_df = create_df(spark, schemas.HOLIDAYS, [])
    conditions = HourlyConditions(
        create_df(spark, schemas.WEATHER, weather), holidays_df, scenarios.HEATWAVE
    )
    result_df = stockouts.forecast_demand_levels(
        create_df(spark, schemas.STATION_HOURS, history),
        conditions,
        make_timestamp(),
        make_timestamp(24 * NUM_DAYS),
        24,
    )
    levels = np.array(
        [row[1] for row in collect_sorted(result_df, "forecast_datetime", "level")]
    )
    rain_mask = np.array(rain_flags[-24:])
    assert levels[rain_mask].max() < 0.5 and levels[~rain_mask].min() > 1


def test_forecasts_empty_home_and_full_office_stations_at_next_morning_peak(
    spark, commuter_dir
):
    actual = {
        row.station_id: row
        for row in forecasting.forecast_stockouts(spark, commuter_dir).collect()
    }
    peak_hour = make_timestamp(24 * NUM_DAYS + 8)
    assert {actual[home].first_empty_hour for home in HOMES} == {peak_hour}
    assert {actual[office].first_full_hour for office in OFFICES} == {peak_hour}
    assert {actual[park].first_full_hour for park in PARKS} == {None}


def test_streamed_scores_equal_batch_scores(spark, commuter_dir, fitted):
    tables = Tables(spark, commuter_dir)
    requests_df = tables.forecasts().select("forecast_datetime", "station_id")
    requests_df = requests_df.join(
        station_baseline(spark, commuter_dir).toDF("station_id", MOMENTUM),
        "station_id",
        "left",
    )
    conditions = HourlyConditions(
        tables.weather(), tables.holidays(), scenarios.HEATWAVE
    )
    batch_df = scenarios.with_forecast(
        fitted, conditions.describe(requests_df.fillna(0), "forecast_datetime")
    )
    streamed_df = streams.stream_rescore_forecasts(spark, commuter_dir)
    assert collect_sorted(streamed_df) == collect_sorted(batch_df, *streamed_df.columns)
    assert collect_sorted(streamed_df)[-1][:6] == (
        make_timestamp(9000),
        99,
        0,
        32,
        0,
        5,
    )


def test_clusters_are_numbered_by_morning_balance(spark, commuter_dir):
    result_df = forecasting.cluster_station_profiles(spark, commuter_dir)
    expected = {
        station_id: cluster_id
        for cluster_id, station_ids in enumerate([HOMES, PARKS, OFFICES])
        for station_id in station_ids
    }
    assert dict(collect_sorted(result_df, "station_id", "cluster_id")) == expected
    assert max(collect_sorted(result_df, "centre_distance"))[0] < 0.05


def test_two_distinct_profiles_give_two_clusters(spark):
    trips_df = create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(1, 1, make_timestamp(8), 2),
            make_trip(2, 3, make_timestamp(8), 2),
            make_trip(3, 4, make_timestamp(24 * 5), 5),
        ],
    )
    assert collect_sorted(cluster_station_profiles(trips_df)) == [
        (1, 1, -1, 0, 0),
        (2, 2, 1, 1, 0),
        (3, 1, -1, 0, 0),
    ]


def test_model_separates_adjacent_low_volume_stations_with_opposite_flows(
    spark, settings
):
    high_volume_rows = [
        (station_id, hour % 24, hour // 24 % 2 * 2 - 1)
        for station_id in (1, 2, 3, 4, 5, 8, 9, 10)
        for hour in range(4800)
    ]
    train_df = create_df(
        spark,
        f"station_id long, hour_of_day int, {LABEL} long",
        high_volume_rows + [(6, 8, -12), (7, 8, 12)] * 5,
    )
    fitted_models = [
        model.fit_flow_model(
            train_df.repartition(num_partitions),
            settings,
            ["station_id", "hour_of_day"],
        )
        for num_partitions in (1, 7)
    ]
    morning_df = train_df.where("hour_of_day = 8")
    predictions = [
        collect_sorted(
            model.predict(fitted_model, morning_df), "station_id", "prediction"
        )
        for fitted_model in fitted_models
    ]
    assert predictions[0] == predictions[1]
    assert [
        dict(predictions[0])[station_id] for station_id in (5, 6, 7)
    ] == pytest.approx([0, -12, 12], abs=0.1)


def test_year_without_holidays_logs_warning(spark, caplog):
    trips_df = create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(1, 1, make_timestamp(), 2),
            make_trip(2, 1, make_timestamp(9000), 2),
        ],
    )
    holidays_df = create_df(
        spark, schemas.HOLIDAYS, [(make_timestamp().date(), "Day off")]
    )
    build_feature_matrix(
        trips_df, create_df(spark, schemas.WEATHER, []), holidays_df
    ).stored()
    assert "has no date in 2026" in caplog.text


def test_stockout_forecast_covers_stations_with_docks_and_ignores_outlier_timestamps(
    spark, commuter_dir
):
    tables = Tables(spark, commuter_dir)
    outliers_df = create_df(
        spark,
        schemas.TRIPS,
        [
            make_trip(-1, 1, make_timestamp(9000), 11, bike=99),
            make_trip(-2, 1, make_timestamp(-9000), 11, bike=98),
        ],
    )
    stations_df = tables.stations().union(
        create_df(
            spark, schemas.STATIONS, [make_station(50), make_station(51, capacity=0)]
        )
    )
    observed_stock_df = create_df(
        spark, "station_id long, docked long", [(1, 14), (21, 0)]
    )
    baseline_df, with_outliers_df = (
        stockouts.forecast_stockouts(
            trips_df,
            stations_df,
            tables.weather(),
            tables.holidays(),
            opening_stock=observed_stock_df,
        )
        for trips_df in (tables.trips(), tables.trips().union(outliers_df))
    )
    columns = [
        "station_id",
        "opening_stock",
        "beyond_docks",
        "stock_observed",
        "already_empty",
        "first_empty_hour",
    ]
    actual = collect_sorted(with_outliers_df, *columns)
    assert actual == collect_sorted(baseline_df, *columns) and [
        row[0] for row in actual
    ] == [*HOMES, *OFFICES, *PARKS, 50]
    assert set(collect_sorted(with_outliers_df, "forecast_start")) == {
        (make_timestamp(24 * (NUM_DAYS - 1) + 18),)
    }
    assert {
        (1, 10, 4, True, False, make_timestamp(24 * NUM_DAYS + 8)),
        (21, 0, 0, True, True, None),
    } < set(actual)
    assert actual[-1] == (50, 0, 0, False, True, None)


def test_opening_stock_uses_latest_valid_reading_and_ignores_stale_readings(spark):
    readings = [
        (1, make_timestamp(28), 7, 3),
        (1, make_timestamp(29), 5, 5),
        (1, make_timestamp(30), -1, 0),
        (1, make_timestamp(31), 9, 1),
        (2, make_timestamp(1), 4, 6),
    ]
    assert collect_sorted(
        stockouts.get_latest_observed_stock(
            create_df(spark, schemas.STATION_STATUS, readings), make_timestamp(30)
        )
    ) == [(1, 5)]
