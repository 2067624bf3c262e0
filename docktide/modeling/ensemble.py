"""Fitted trees as an MLlib model, so that MLlib scores, saves and explains them."""

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from docktide.modeling.boosting import Level
from docktide.storage import files
from docktide.storage.scratch import create_scratch_dir, scratch_scope

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_LEAF_FIELDS = (-1.0, -1, -1, (-1, [], -1))


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Sequence[Level]],
    thresholds: Sequence[Sequence[float]],
    mean: bool = False,
) -> GBTRegressionModel | RandomForestRegressionModel:
    """The sum or ``mean`` of ``trees`` over raw feature values. MLlib takes ready-made trees only in its saved form."""
    ensemble, own = (
        (RandomForestRegressionModel, {"numTrees": len(trees)})
        if mean
        else (GBTRegressionModel, {})
    )

    def metadata(kind: str, **settings: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
        }
        params = {
            "paramMap": {"impurity": "variance", **settings},
            "defaultParamMap": {},
        }
        sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
        return json.dumps(
            {
                **identity,
                "timestamp": 0,
                "sparkVersion": spark.version,
                **params,
                **sizes,
            }
        )

    described = [
        (number, metadata("DecisionTreeRegressionModel"), 1.0)
        for number in range(len(trees))
    ]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _iter_node_rows(tree, thresholds)
    ]
    with scratch_scope(spark):
        folder = create_scratch_dir(spark)
        files.write_text(
            spark, f"{folder}/metadata/part-00000", metadata(ensemble.__name__, **own)
        )
        spark.createDataFrame(described, _TREES_SCHEMA).write.parquet(
            f"{folder}/treesMetadata"
        )
        spark.createDataFrame(nodes, _NODES_SCHEMA, verifySchema=False).write.parquet(
            f"{folder}/data"
        )
        return ensemble.load(folder)


def _iter_node_rows(
    tree: Sequence[Level], thresholds: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    """A tree's nodes, numbered from the root down, with the weights and gains behind feature importances."""
    outcomes = {0: (0.0, float(tree[0].weight.sum()))}
    splits = {}
    parents = [0]
    for level in tree:
        children = []
        for parent, feature, last_left_bin, gain in zip(
            parents, level.feature, level.last_left_bin, level.gain
        ):
            if gain:
                pair = [2 * len(splits) + 1, 2 * len(splits) + 2]
                splits[parent] = (
                    float(gain),
                    *pair,
                    (int(feature), [thresholds[feature][last_left_bin]], -1),
                )
            children += pair if gain else [parent]
        outcomes.update(
            zip(children, zip(level.value.tolist(), level.weight.tolist()), strict=True)
        )
        parents = children
    for node, (value, weight) in outcomes.items():
        yield node, value, 0.0, [weight, weight * value, weight * value**2], int(
            weight
        ), *splits.get(node, _LEAF_FIELDS)
