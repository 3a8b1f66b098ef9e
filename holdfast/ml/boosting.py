"""Gradient-boosted trees for large tables: MLlib's algorithm on binned blocks, not row objects.

Each tree level runs one Spark job to aggregate histograms. Only the smaller sibling's histogram is
computed; the other is derived by subtracting it from the parent's.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from holdfast.ml.binned import CACHE_STORAGE_LEVEL, BinnedRows
from holdfast.ml.ensembles import Tree, to_mllib_model
from holdfast.ml.histograms import find_best_splits, route_to_nodes, residual_histogram

PARAMS = frozenset(
    {"maxIter", "maxDepth", "stepSize", "maxBins", "seed", "cacheNodeIds"}
)
MIN_ROWS = 1_000_000
MIN_TASK_ROWS = 400_000

_ROUNDS_PER_CHECKPOINT = 20
# Above this many tasks, histograms are partially aggregated on the executors with treeReduce.
_MAX_COLLECTED_TASKS = 48


def fit(
    spark: SparkSession, estimator: GBTClassifier, rows: BinnedRows
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss, using the estimator's values for ``PARAMS``."""
    trees: list[Tree] = []
    state = rows.blocks.map(lambda block: (block, None))
    cached_rdds = []
    try:
        for iteration in range(estimator.getMaxIter()):
            if trees:
                state = _update_margins(state, trees[-1]).persist(CACHE_STORAGE_LEVEL)
                cached_rdds.append(state)
                if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                    state.checkpoint()
            weight = estimator.getStepSize() if trees else 1.0
            trees.append(_grow_tree(state, rows.sizes, estimator.getMaxDepth(), weight))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for state in cached_rdds:
            state.unpersist()
    return to_mllib_model(
        spark, GBTClassificationModel, estimator, trees, rows.thresholds
    )


def _update_margins(state: RDD, tree: Tree) -> RDD:
    """Add the tree's weighted predictions to each block's margins."""
    levels = tree.levels
    leaf_values = tree.weight * (tree.totals.imag / np.maximum(tree.totals.real, 1))

    def update_block(
        pair: tuple[np.ndarray, np.ndarray | None],
    ) -> tuple[np.ndarray, np.ndarray]:
        block, margins = pair
        return block, leaf_values.take(route_to_nodes(block, levels)) + (
            0 if margins is None else margins
        )

    return state.map(update_block)


def _grow_tree(state: RDD, sizes: Sequence[int], max_depth: int, weight: float) -> Tree:
    def compute_histogram(node_mask: np.ndarray) -> np.ndarray:
        partition_fn = partial(
            residual_histogram, levels=tuple(tree.levels), wanted=node_mask, sizes=sizes
        )
        return reduce_fn(state.mapPartitions(partition_fn), np.add)

    reduce_fn = (
        RDD.reduce
        if state.getNumPartitions() <= _MAX_COLLECTED_TASKS
        else RDD.treeReduce
    )
    tree = Tree(weight=weight)
    histogram = compute_histogram(tree.open_nodes())
    while True:
        level, tree.totals = find_best_splits(histogram)
        tree.levels.append(level)
        if len(tree.levels) == max_depth or not tree.open_nodes().any():
            return tree
        left_is_smaller = tree.totals.real[::2] <= tree.totals.real[1::2]
        is_smaller = np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()
        smaller_hist = compute_histogram(is_smaller)
        larger_hist = histogram - smaller_hist
        histogram = np.empty((len(is_smaller), *smaller_hist.shape[1:]), complex)
        # Zero out empty bins to remove floating-point error from the subtraction.
        histogram[is_smaller], histogram[~is_smaller] = smaller_hist, larger_hist * (
            larger_hist.real > 0
        )
