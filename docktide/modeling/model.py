"""A single gradient-boosted tree model shared by all stations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.config import max_task_rows, get_setting
from docktide.modeling import boosting
from docktide.modeling.cells import (
    BinnedRows,
    bin_rows,
    build_bucketizer,
    zero_row_if_empty,
    find_split_thresholds,
    aggregate_weighted_cells,
)
from docktide.modeling.ensemble import as_mllib_model
from docktide.modeling.features import FEATURES, LABEL
from docktide.storage import files
from docktide.storage.scratch import materialize, scratch_scope

# Pickle the boosting module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(boosting)

# Estimated rows that cost as much to scan as merging one task's histograms, and the maximum rows cached per task.
_HISTOGRAM_ROWS = 4000
_MAX_TASK_ROWS = 2_000_000


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the tree ensemble.

    ``bins`` limits the candidate split thresholds per feature; raise it to the number of stations if a tree must be
    able to isolate any station. ``min_leaf_share`` is the minimum fraction of training rows per leaf. ``seed`` controls
    random forest feature sampling; boosting is deterministic.
    """

    trees: int = 200
    depth: int = 8
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 256
    min_leaf_share: float = 0.0

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ModelSettings":
        """Read settings from ``spark.docktide.model.*``, falling back to the defaults."""
        return cls(
            get_setting(spark, "model.trees", cls.trees),
            get_setting(spark, "model.depth", cls.depth),
            get_setting(spark, "model.learningRate", cls.learning_rate),
            get_setting(spark, "model.seed", cls.seed),
            get_setting(spark, "model.bins", cls.bins),
            get_setting(spark, "model.minLeafShare", cls.min_leaf_share),
        )

    def tree_params(self) -> dict[str, int | float]:
        """Return the per-tree settings as MLlib parameters."""
        return {
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minWeightFractionPerNode": self.min_leaf_share,
            "seed": self.seed,
        }


def fit_flow_model(
    rows: DataFrame | BinnedRows,
    settings: ModelSettings = ModelSettings(),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> PipelineModel:
    """Fit boosted regression trees on all ``rows`` with squared-error loss. For empty input, the model predicts 0.

    Multiple fits can reuse one :func:`bin_rows` result, in which case its bin count overrides ``settings.bins``.
    """
    if (
        settings.trees < 1
        or settings.depth < 0
        or settings.bins < 2
        or not 0 < settings.learning_rate <= 2
    ):
        raise ValueError(f"cannot fit a model with {settings}")
    is_binned = isinstance(rows, BinnedRows)
    spark = (rows.totals if is_binned else rows).sparkSession
    with scratch_scope(spark):
        binned = rows if is_binned else bin_rows(rows, features, [label], settings.bins)
        cells = binned.cells(features, label)
        thresholds = [binned.thresholds[name] for name in features]
        bin_counts = _bin_counts(features, thresholds)
        trees = boosting.fit_boosted_trees(
            cells,
            bin_counts,
            settings.trees,
            settings.depth,
            settings.learning_rate,
            settings.min_leaf_share,
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PipelineModel([assembler, as_mllib_model(spark, trees, thresholds)])


def _bin_counts(
    features: Sequence[str], thresholds: Sequence[Sequence[float]]
) -> dict[str, int]:
    return {
        f"{name}_bin": len(splits) + 1
        for name, splits in zip(features, thresholds, strict=True)
    }


def fit_trees(
    estimator: RandomForestRegressor,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
) -> PipelineModel:
    """Fit a tree ensemble on all ``rows``. The result is reproducible on any cluster.

    Rows with identical features are aggregated into one weighted row with their mean label, which preserves the
    squared-error gain of every split. Inputs above the per-task row limit are binned first, using thresholds from the
    full dataset instead of MLlib's sample. Each tree level then scans the non-empty cells (bin combinations), whose
    count grows far more slowly than the row count. If the cells also exceed the limit, a plain forest aggregates them
    in batches, as boosting does. For empty input, the model predicts 0.
    """
    spark = rows.sparkSession
    rows = zero_row_if_empty(rows, *features, label)
    with scratch_scope(spark):
        if rows.count() <= max_task_rows(spark):
            weighted_rows = rows.groupBy(*features).agg(
                F.avg(label).alias("label"), F.count("*").alias("weight")
            )
            return PipelineModel(
                _fit_in_mllib(estimator, materialize(weighted_rows), features)
            )
        thresholds = find_split_thresholds(rows, features, estimator.getMaxBins())
        bucketizer = build_bucketizer(thresholds)
        cells = materialize(aggregate_weighted_cells(rows, bucketizer, label))
        if cells.count() > max_task_rows(spark) and _is_plain_forest(estimator):
            return PipelineModel(
                _fit_in_runs(estimator, cells, features, list(thresholds.values()))
            )
        return PipelineModel(
            [bucketizer, *_fit_in_mllib(estimator, cells, bucketizer.getOutputCols())]
        )


def _fit_in_mllib(
    forest: RandomForestRegressor, cells: DataFrame, features: Sequence[str]
) -> list[Transformer]:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    sorted_cells = cells.repartition(
        num_fit_tasks(cells.count()), *features
    ).sortWithinPartitions(*features)
    return [
        assembler,
        forest.copy().setWeightCol("weight").fit(assembler.transform(sorted_cells)),
    ]


def _fit_in_runs(
    forest: RandomForestRegressor,
    cells: DataFrame,
    features: Sequence[str],
    thresholds: Sequence[Sequence[float]],
) -> list[Transformer]:
    size_params = (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinWeightFractionPerNode(),
    )
    sampling_params = (
        _features_per_node(forest, len(features)),
        forest.getSeed() % 2**64,
    )
    trees = boosting.grow_forest(
        cells, _bin_counts(features, thresholds), *size_params, *sampling_params
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return [assembler, as_mllib_model(cells.sparkSession, trees, thresholds, mean=True)]


def _is_plain_forest(forest: RandomForestRegressor) -> bool:
    """Return whether the forest uses no row sampling and limits tree growth only by depth and leaf weight."""
    uses_sampling = forest.getBootstrap() or forest.getSubsamplingRate() < 1
    return (
        not uses_sampling
        and forest.getMinInstancesPerNode() == 1
        and forest.getMinInfoGain() == 0
    )


def _features_per_node(forest: RandomForestRegressor, features: int) -> int:
    """Resolve the forest's ``featureSubsetStrategy`` to a number of features per node."""
    subset_sizes = {
        "all": features,
        "onethird": features / 3,
        "sqrt": math.sqrt(features),
        "log2": math.log2(features),
    }
    subset_sizes["auto"] = subset_sizes[
        "all" if forest.getNumTrees() == 1 else "onethird"
    ]
    strategy = forest.getFeatureSubsetStrategy().lower()
    if strategy.isdigit():
        return int(strategy)
    return max(
        1,
        math.ceil(
            subset_sizes[strategy]
            if strategy in subset_sizes
            else float(strategy) * features
        ),
    )


def num_fit_tasks(rows: int) -> int:
    """Return the number of tasks per training pass.

    MLlib samples thresholds per task, so this must not depend on the available cores. Each task sends fixed-size
    histograms for every level of every tree. More tasks increase that overhead but reduce scan time, so the optimal
    task count scales with the square root of the row count.
    """
    return math.ceil(max(math.sqrt(rows / _HISTOGRAM_ROWS), rows / _MAX_TASK_ROWS))


def predict(
    model: PipelineModel, rows: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's unrounded prediction to ``rows``. Supports streaming DataFrames."""
    return model.transform(rows).select(
        *rows.columns, F.col("prediction").alias(output_col)
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's percentage of the model's total split gain, in descending order."""
    assembler, ensemble = model.stages
    importances = [
        F.struct(
            F.lit(name).alias("feature"),
            F.bround(F.lit(100 * float(importance)), 2).alias("importance_pct"),
        )
        for name, importance in zip(
            assembler.getInputCols(), ensemble.featureImportances.toArray(), strict=True
        )
    ]
    return (
        spark.range(1)
        .select(F.inline(F.array(*importances)))
        .orderBy(F.desc("importance_pct"), "feature")
    )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model for other applications to load, replacing any previous version."""
    with files.publishing(spark, f"{model_dir}/current", replace=True) as staging_path:
        model.save(staging_path)


def load_model(model_dir: str) -> PipelineModel:
    """Load the most recently saved model from ``model_dir``."""
    files.recover_interrupted_swaps(SparkSession.active(), model_dir)
    return PipelineModel.load(f"{model_dir}/current")
