"""Feature engineering, validation and forecasting queries for the flow model.

Models are fitted with :meth:`docktide.modeling.model.ModelSettings.from_session`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs import forecast as forecast_jobs
from docktide.modeling import clusters, outlook, scenarios, stockouts, validation
from docktide.modeling.features import LABEL, build_feature_matrix
from docktide.modeling.model import ModelSettings, fit_flow_model, load_model, predict
from docktide.plans.flows import station_hours
from docktide.queries.inputs import (
    load_flow_features,
    train_and_save_model,
    create_scratch_warehouse,
)
from docktide.queries.reports import station_baseline
from docktide.sources.tables import Tables
from docktide.storage.scratch import create_scratch_dir


def flow_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's nine features and label for every station-hour with trips."""
    tables = Tables(spark, data_dir)
    return build_feature_matrix(
        tables.trips(), tables.weather(), tables.holidays()
    ).rows.drop("outbound_volume")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station-hour a row index and validation fold, in both station order and time order."""
    return validation.expanding_folds(station_hours(Tables(spark, data_dir).trips()))


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows for every station and hour of a three-day heatwave scenario."""
    return scenarios.build_scenario_grid(station_baseline(spark, data_dir))


def train_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, fit and save the model, and rank its features by importance."""
    features_df = load_flow_features(spark, data_dir).rows
    return forecast_jobs.train_flow_model(
        features_df, create_scratch_dir(spark), ModelSettings.from_session(spark)
    )


def cross_validate_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model error on three expanding-window folds in station order."""
    return validation.cross_validate(
        load_flow_features(spark, data_dir).rows, ModelSettings.from_session(spark)
    )


def backtest_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model by predicting later hours using only earlier data."""
    return validation.backtest(
        load_flow_features(spark, data_dir).rows, ModelSettings.from_session(spark)
    )


def tune_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate, validating on the latest 25% of station-hours, and save the best model."""
    return validation.tune(
        load_flow_features(spark, data_dir).rows,
        create_scratch_dir(spark),
        ModelSettings.from_session(spark),
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in model error when the calendar, weather or momentum features are removed."""
    return validation.feature_group_ablation(
        load_flow_features(spark, data_dir).rows, ModelSettings.from_session(spark)
    )


def score_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual for every historical station-hour, using a saved and reloaded model."""
    features_df = load_flow_features(spark, data_dir).rows
    residual = (F.col(LABEL) - F.col("prediction")).alias("residual")
    predictions_df = predict(load_model(train_and_save_model(features_df)), features_df)
    return predictions_df.select(
        "station_id", "demand_hour", LABEL, "prediction", residual
    )


def deploy_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the forecast table with a saved model's three-day heatwave forecast and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_forecasts")
    model_dir = train_and_save_model(load_flow_features(spark, data_dir).rows)
    forecast_jobs.deploy_scenario_forecast(
        warehouse, model_dir, history=Tables(spark, data_dir).trips()
    )
    return warehouse.forecasts()


def compare_weather_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's risk across heatwave, rain and cold scenarios using the same model."""
    model = fit_flow_model(
        load_flow_features(spark, data_dir).rows, ModelSettings.from_session(spark)
    )
    return scenarios.compare_scenarios(model, station_baseline(spark, data_dir))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 24 hours per station, feeding predicted departures into the momentum feature."""
    return outlook.forecast_next_day(
        load_flow_features(spark, data_dir), ModelSettings.from_session(spark)
    )


def forecast_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each station will be empty or full in the 72 hours after the latest station status observation.

    If there are no observations, the forecast starts after the last trip and uses each bike's last known station.
    """
    tables = Tables(spark, data_dir)
    _, forecast_start = stockouts.find_active_period(
        tables.station_status(), "observed_at"
    ) or (None, None)
    opening_stock = forecast_start and stockouts.get_latest_observed_stock(
        tables.station_status(), forecast_start
    )
    input_dfs = tables.trips(), tables.stations(), tables.weather(), tables.holidays()
    return stockouts.forecast_stockouts(*input_dfs, forecast_start, opening_stock)


def predict_deficit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a net bike outflow for the latest 25% of station-hours."""
    return validation.deficit_probability(load_flow_features(spark, data_dir).rows)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their weekday flow profile."""
    return clusters.cluster_station_profiles(Tables(spark, data_dir).trips())
