"""Model evaluation on held-out data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.modeling.cells import bin_rows
from docktide.modeling.features import (
    CALENDAR_FEATURES,
    FEATURES,
    LABEL,
    MOMENTUM,
    WEATHER_FEATURES,
)
from docktide.modeling.model import (
    ModelSettings,
    fit_flow_model,
    fit_trees,
    predict,
    save_model,
)
from docktide.operators.joins import (
    skew_aware_join,
    materialize_with_broadcast_check,
    union_by_name,
)
from docktide.operators.sequences import OrderedGroups, sum_before, with_position
from docktide.parallel import run_concurrently
from docktide.storage.scratch import materialize

# Station-ordered folds mostly test unseen stations. Only time-ordered folds measure forecast accuracy.
STATION_ORDER = ("station_id", "demand_hour")
TIME_ORDER = ("demand_hour", "station_id")

FOLDS = 3
FEATURE_GROUPS = {
    "none": (),
    "calendar": CALENDAR_FEATURES,
    "weather": WEATHER_FEATURES,
    "momentum": (MOMENTUM,),
}


def with_position_and_fold(
    rows: DataFrame, order_by: Sequence[str], num_folds: int = FOLDS, prefix: str = ""
) -> DataFrame:
    """Add each row's ``position`` when sorted by ``order_by`` and its test ``fold`` (0 for training-only rows).

    Rows are split into ``num_folds + 1`` equal parts, with the remainder going to the first. Fold i trains on
    all preceding parts.
    """
    indexed = with_position(rows, order_by, f"{prefix}position")
    return indexed.withColumn(
        f"{prefix}fold",
        _fold_for_position(F.col(f"{prefix}position"), indexed.count(), num_folds),
    )


def assign_folds(
    rows: DataFrame, order_by: Sequence[str], num_folds: int = FOLDS
) -> DataFrame:
    """Add the same ``fold`` as :func:`with_position_and_fold` without sorting or copying all the materialized ``rows``.

    Row counts per leading ``order_by`` key determine the fold of nearly all rows. Only keys that span a fold boundary
    need row numbers.
    """
    key, row_count = order_by[0], rows.count()
    key_counts = materialize(rows.groupBy(key).agg(F.count("*").alias("_size")))
    key_ranges = (
        OrderedGroups.overall(key_counts, [key])
        .look_back(_first=sum_before(F.col("_size")))
        .rows()
    )
    first_fold, last_fold = (
        _fold_for_position(F.col("_first") + offset, row_count, num_folds)
        for offset in (0, F.col("_size") - 1)
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(key).alias("_group")
    key_ranges, can_broadcast = materialize_with_broadcast_check(
        key_ranges.select(
            join_key,
            "_first",
            F.when(first_fold == last_fold, first_fold).alias("fold"),
        )
    )
    keyed_rows = rows.select("*", join_key)
    single_fold_rows = skew_aware_join(
        keyed_rows,
        key_ranges.where("fold IS NOT NULL"),
        "_group",
        "inner",
        small=can_broadcast,
    )
    boundary_rows = skew_aware_join(
        keyed_rows, key_ranges.where("fold IS NULL"), "_group", "inner", small=True
    )
    position = (
        F.col("_first")
        + F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        - 1
    )
    boundary_rows = materialize(
        boundary_rows.withColumn(
            "fold", _fold_for_position(position, row_count, num_folds)
        )
    )
    return union_by_name(single_fold_rows, boundary_rows).drop("_group", "_first")


def _fold_for_position(position: Column, row_count: int, num_folds: int) -> Column:
    test_size = row_count // (num_folds + 1)
    return sum(
        (position >= row_count - i * test_size).cast("int")
        for i in range(1, num_folds + 1)
    )


def expanding_folds(station_hours: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return each station-hour's position and fold in both station order and time order."""
    station_folds = with_position_and_fold(
        station_hours.select(*STATION_ORDER), STATION_ORDER, num_folds, "station_"
    )
    return with_position_and_fold(station_folds, TIME_ORDER, num_folds, "time_")


def mean_absolute_error(
    prediction_col: str = "prediction", label: str = LABEL
) -> Column:
    """Return the mean absolute difference between two columns."""
    return F.avg(F.abs(F.col(label) - F.col(prediction_col)))


def _train_test_split(
    rows_with_folds: DataFrame, fold: int, label: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Return a fold's train and test sets, adding ``train_rows`` and the training mean ``baseline`` to the test set."""
    train = rows_with_folds.where(F.col("fold") < fold)
    train_size, label_mean = train.agg(F.count("*"), F.avg(label)).first()
    train_stats = {
        "train_rows": F.lit(train_size).cast("bigint"),
        "baseline": F.lit(label_mean).cast("double"),
    }
    return train, rows_with_folds.where(F.col("fold") == fold).withColumns(train_stats)


def _split_last_fold(
    matrix: DataFrame, label: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    return _train_test_split(assign_folds(matrix, TIME_ORDER), FOLDS, label)


def _compute_error_metrics(scored: DataFrame, *group_cols: str) -> DataFrame:
    return scored.groupBy(*group_cols, "train_rows").agg(
        F.count("*").alias("test_rows"),
        mean_absolute_error("baseline").alias("baseline_mae"),
        mean_absolute_error().alias("mae"),
    )


def predict_out_of_fold(
    matrix: DataFrame,
    settings: ModelSettings,
    order_by: Sequence[str],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Score each fold's test rows with a separate model trained on all preceding rows."""
    rows_with_folds = assign_folds(matrix, order_by, num_folds)

    def score_fold(fold: int) -> DataFrame:
        train, test = _train_test_split(rows_with_folds, fold)
        return predict(fit_flow_model(train, settings), test)

    return union_by_name(
        *run_concurrently(
            matrix.sparkSession,
            [partial(score_fold, fold) for fold in range(1, num_folds + 1)],
        )
    )


def cross_validate(
    matrix: DataFrame,
    settings: ModelSettings = ModelSettings(),
    order_by: Sequence[str] = STATION_ORDER,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return row counts, model MAE and training-mean baseline MAE for each expanding-window fold."""
    return _compute_error_metrics(
        predict_out_of_fold(matrix, settings, order_by, num_folds), "fold"
    ).orderBy("fold")


def backtest(matrix: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Return time-ordered out-of-fold predictions for the latest 75% of station-hours."""
    scored = predict_out_of_fold(matrix, settings, TIME_ORDER)
    return scored.select(*STATION_ORDER, "fold", LABEL, "baseline", "prediction")


def tune(
    matrix: DataFrame,
    model_dir: str,
    settings: ModelSettings = ModelSettings(),
    depths: Sequence[int] = (4, 8),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Grid-search depth and learning rate, validating on the latest 25% of rows, and save the best model.

    Ties are broken by lower depth, then lower learning rate.
    """
    train, test = _split_last_fold(matrix)
    trials = [
        replace(settings, depth=depth, learning_rate=rate)
        for depth, rate in product(depths, learning_rates)
    ]
    binned = bin_rows(train, FEATURES, [LABEL], settings.bins)
    models = run_concurrently(
        matrix.sparkSession,
        [partial(fit_flow_model, binned, trial) for trial in trials],
    )
    scored = [
        predict(models[trial_id], test).withColumns(
            {
                "trial": F.lit(trial_id),
                "max_depth": F.lit(trial.depth),
                "learning_rate": F.lit(trial.learning_rate).cast("decimal(3,2)"),
            }
        )
        for trial_id, trial in enumerate(trials)
    ]
    metrics = materialize(
        _compute_error_metrics(
            union_by_name(*scored), "trial", "max_depth", "learning_rate"
        )
    )
    best_trial_id = metrics.agg(
        F.min_by("trial", F.struct("mae", "max_depth", "learning_rate"))
    ).first()[0]
    if best_trial_id is not None:
        save_model(matrix.sparkSession, models[best_trial_id], model_dir)
    return metrics.withColumn("chosen", F.col("trial") == F.lit(best_trial_id)).drop(
        "trial"
    )


def feature_group_ablation(
    matrix: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Measure the MAE increase on the latest 25% of rows when the model is retrained without each feature group."""
    train, test = _split_last_fold(matrix)
    binned = bin_rows(train, FEATURES, [LABEL], settings.bins)

    def score_without_group(group: str) -> DataFrame:
        features = [name for name in FEATURES if name not in FEATURE_GROUPS[group]]
        scored = predict(fit_flow_model(binned, settings, features), test)
        return scored.withColumns(
            {"left_out": F.lit(group), "features_used": F.lit(len(features))}
        )

    scored = run_concurrently(
        matrix.sparkSession,
        [partial(score_without_group, group) for group in FEATURE_GROUPS],
    )
    metrics = materialize(
        _compute_error_metrics(
            union_by_name(*scored), "left_out", "features_used"
        ).drop("train_rows", "baseline_mae")
    )
    full_model_mae = metrics.where(F.col("left_out") == "none").select("mae").scalar()
    return metrics.withColumn("mae_increase", F.col("mae") - full_model_mae)


def deficit_probability(
    matrix: DataFrame, settings: ModelSettings = ModelSettings(trees=20, depth=10)
) -> DataFrame:
    """Predict the probability of net outflow for the latest 25% of station-hours, training on the earlier rows.

    A regression forest on a 0/1 label averages observed frequencies, so it needs no calibration.
    """
    labelled = matrix.withColumn("had_deficit", (F.col(LABEL) < 0).cast("int"))
    train, test = _split_last_fold(labelled, "had_deficit")
    forest = RandomForestRegressor(
        numTrees=settings.trees,
        featureSubsetStrategy="0.7",
        bootstrap=False,
        **settings.tree_params(),
    )
    probability = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return predict(fit_trees(forest, train, FEATURES, "had_deficit"), test).select(
        *STATION_ORDER,
        "had_deficit",
        F.col("baseline").alias("base_rate"),
        probability.alias("probability"),
    )
