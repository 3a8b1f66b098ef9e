"""Random forests for large tables, using MLlib's algorithm on binned blocks instead of row objects.

Each Spark job grows all trees by one level. No per-row state is stored for a tree: each task
regenerates the tree's bootstrap sample from its seed and routes the rows through its current levels.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from holdfast.ml.binned import BinnedRows
from holdfast.ml.ensembles import Tree, to_mllib_model
from holdfast.ml.histograms import Level, find_best_splits, build_class_histogram

PARAMS = frozenset(
    {"numTrees", "maxDepth", "featureSubsetStrategy", "maxBins", "seed", "cacheNodeIds"}
)
# A forest needs few Spark jobs, so binning pays off at a lower row count than for boosting.
MIN_ROWS = 400_000
MIN_TASK_ROWS = 100_000


def fit(
    spark: SparkSession, estimator: RandomForestClassifier, rows: BinnedRows
) -> RandomForestClassificationModel:
    """Fit a forest using Gini impurity, Poisson bootstrapping and sqrt(n) features per node."""
    (n_features, n_bins), seed = rows.shape, estimator.getSeed() % 2**64
    trees = [Tree() for _ in range(estimator.getNumTrees())]
    rng = np.random.default_rng(seed)
    features_per_node = math.ceil(math.sqrt(n_features))
    for depth in range(estimator.getMaxDepth()):
        feature_subsets = {
            tree_id: rng.random((2**depth, n_features)).argsort()[:, :features_per_node]
            for tree_id, tree in enumerate(trees)
            if tree.open_nodes().any()
        }
        if not feature_subsets:
            break
        for tree_id, level, totals in _find_next_splits(
            rows.blocks, trees, feature_subsets, n_bins, seed
        ).collect():
            trees[tree_id].levels.append(level)
            trees[tree_id].totals = totals
    model_class = RandomForestClassificationModel
    return to_mllib_model(
        spark, model_class, estimator, trees, rows.thresholds, voting=True
    )


def _find_next_splits(
    blocks: RDD,
    trees: list[Tree],
    feature_subsets: dict[int, np.ndarray],
    n_bins: int,
    seed: int,
) -> RDD:
    """Find the best split within each node's feature subset, for every tree still growing."""
    levels = {tree_id: trees[tree_id].levels for tree_id in feature_subsets}
    is_open = {tree_id: trees[tree_id].open_nodes() for tree_id in feature_subsets}

    def build_histograms(
        partition_id: int, partition: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition = list(partition)
        for tree_id, features in feature_subsets.items():
            rng = np.random.default_rng([seed, 1 + tree_id, partition_id])
            yield tree_id, build_class_histogram(
                partition, levels[tree_id], features, n_bins, rng
            )

    def select_splits(
        tree_histogram: tuple[int, np.ndarray],
    ) -> tuple[int, Level, np.ndarray]:
        tree_id, (negatives, positives) = tree_histogram
        (subset_indices, split_bins), totals = find_best_splits(
            negatives + positives * (1 + 1j), is_open[tree_id]
        )
        return (
            tree_id,
            (
                feature_subsets[tree_id][np.arange(len(split_bins)), subset_indices],
                split_bins,
            ),
            totals,
        )

    histograms = blocks.mapPartitionsWithIndex(build_histograms)
    n_partitions = min(len(trees), 2 * blocks.getNumPartitions())
    return histograms.reduceByKey(partial(np.add, dtype=np.int64), n_partitions).map(
        select_splits
    )
