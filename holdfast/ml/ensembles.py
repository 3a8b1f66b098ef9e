"""Handing trees that were grown on binned rows to MLlib, which scores, saves and loads them."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from holdfast.ml.histograms import NO_SPLIT, Level, variance_reduction
from holdfast.sources.scratch import short_lived, create_staging_folder
from holdfast.sources.tables import create_local_table

M = TypeVar("M", bound=Model)

_CLASSIFICATION_TREE = "classification.DecisionTreeClassificationModel"
_REGRESSION_TREE = "regression.DecisionTreeRegressionModel"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
# A leaf's gain, children and split.
_LEAF = -1.0, -1, -1, (-1, [], -1)


@dataclass
class Tree:
    """The splits of each depth, the totals of the nodes below the last, and the tree's weight."""

    levels: list[Level] = field(default_factory=list)
    totals: np.ndarray | None = None
    weight: float = 1.0

    def open_nodes(self) -> np.ndarray:
        """Which nodes below the last level came of a split, and so may be split again."""
        return (
            np.repeat(self.levels[-1][1] != NO_SPLIT, 2)
            if self.levels
            else np.ones(1, bool)
        )


def to_mllib_model(
    spark: SparkSession,
    model_class: type[M],
    estimator: Estimator,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    voting: bool = False,
) -> M:
    """The model of regression trees, or of ``voting`` ones, by way of MLlib's saved form."""

    def metadata(name: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": len(thresholds),
                "numClasses": 2,
                "numTrees": len(trees),
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    whole = metadata(f"classification.{model_class.__name__}", params)
    each = metadata(_CLASSIFICATION_TREE if voting else _REGRESSION_TREE, {})
    weights = [(i, each, tree.weight) for i, tree in enumerate(trees)]
    nodes = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _flatten_tree(tree, thresholds, voting)
    ]
    with short_lived(spark):
        folder = create_staging_folder(spark)
        create_local_table(spark, "value string", [(whole,)]).coalesce(1).write.text(
            f"{folder}/metadata"
        )
        create_local_table(spark, _TREES_SCHEMA, weights).write.parquet(
            f"{folder}/treesMetadata"
        )
        create_local_table(spark, _NODES_SCHEMA, nodes).write.parquet(f"{folder}/data")
        return model_class.read().session(spark).load(folder)


def _flatten_tree(
    tree: Tree, thresholds: Sequence[np.ndarray], voting: bool
) -> list[tuple]:
    """A tree's nodes in pre-order. As in MLlib, two leaves that predict the same become one.

    Choosing splits needs no squared targets, so a regression tree's impurities are unknown (NaN).
    """

    def below(depth: int, node: int, number: int) -> tuple[complex, list[tuple]]:
        if depth == len(tree.levels):
            total = complex(tree.totals[node])
            return total, [(number, *summary(total), *_LEAF)]
        column, cut = (int(part[node]) for part in tree.levels[depth])
        if cut == NO_SPLIT:
            return below(depth + 1, 2 * node, number)
        left_total, left = below(depth + 1, 2 * node, number + 1)
        right_total, right = below(depth + 1, 2 * node + 1, number + 1 + len(left))
        total = left_total + right_total
        if (
            len(left) == len(right) == 1
            and summary(left_total)[0] == summary(right_total)[0]
        ):
            return total, [(number, *summary(total), *_LEAF)]
        children = number + 1, number + 1 + len(left)
        split = column, [float(thresholds[column][cut])], -1
        # The Gini impurity of two classes is twice the variance of their labels.
        lowered = (2 if voting else 1) * variance_reduction(left_total, right_total)
        return total, [
            (number, *summary(total), lowered, *children, split),
            *left,
            *right,
        ]

    def summary(total: complex) -> tuple[float, float, list[float], int]:
        n = total.real
        mean = total.imag / max(total.real, 1)
        if voting:
            return (
                float(mean > 0.5),
                2 * mean * (1 - mean),
                [n - total.imag, total.imag],
                int(n),
            )
        return mean, math.nan, [n, total.imag, math.nan], int(n)

    return below(0, 0, 0)[1]
