"""Train the flow model and write its forecast. The two jobs share only the saved model."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import HOURS_PER_DAY
from docktide.modeling import model, scenarios, validation
from docktide.modeling.features import Weather
from docktide.modeling.model import ModelSettings
from docktide.operators.partitions import spread
from docktide.parallel import run_concurrently
from docktide.plans.flows import hourly_inventory_delta, station_baseline
from docktide.storage.scratch import materialize, scratch_scope
from docktide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def train_flow_model(
    training_df: DataFrame, model_folder: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Log the cross-validation error, save a model fitted on all rows, and return its feature importances."""
    folds, final_model = run_concurrently(
        training_df.sparkSession,
        [
            lambda: validation.cross_validate(training_df, settings).collect(),
            lambda: model.fit_flow_model(training_df, settings),
        ],
    )
    for fold in folds:
        logger.info(
            "Fold %d: mean absolute error %.2f bikes, baseline %.2f",
            fold.fold,
            fold.mae,
            fold.baseline_mae,
        )
    model.save_model(training_df.sparkSession, final_model, model_folder)
    return model.feature_importance(training_df.sparkSession, final_model).select(
        "feature",
        F.lit(training_df.count()).cast("bigint").alias("training_rows"),
        "importance_pct",
    )


def deploy_scenario_forecast(
    warehouse: Warehouse,
    model_folder: str,
    start: date = scenarios.DEFAULT_START,
    days: int = scenarios.DEFAULT_DAYS,
    weather: Weather = scenarios.HEATWAVE,
    history: DataFrame | None = None,
) -> None:
    """Overwrite the forecast table with the saved model's predictions for a what-if scenario.

    Scores every station in ``history``, which defaults to the warehouse's trips.
    """
    baseline = station_baseline(
        hourly_inventory_delta(warehouse.trips() if history is None else history)
    )
    with scratch_scope(warehouse.spark):
        # Partition for the expanded row count: Spark would size tasks before each station explodes into hourly rows.
        baseline = materialize(baseline)
        stations = spread(
            baseline, ["station_id"], baseline.count() * days * HOURS_PER_DAY
        )
        grid = scenarios.build_scenario_grid(stations, start, days, weather)
        warehouse.replace_forecasts(
            scenarios.with_forecast(model.load_model(model_folder), grid)
        )
