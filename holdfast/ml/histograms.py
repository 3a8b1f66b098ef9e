"""Executor-side tree training: route binned rows through a tree and aggregate by node and bin.

Histograms are indexed by node, feature and bin. Each cell is a complex number, so that one pass
accumulates both the total row weight (real part) and the sum of the targets (imaginary part).

The module is pickled by value with the tasks, so executors need NumPy but not this package.
"""

import math
import sys
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
# No bin index exceeds this value, so all rows of an unsplit node go to the left child.
NO_SPLIT = MAX_BINS - 1

# Split feature and last left-side bin of each node at one depth. Node n has children 2n and 2n+1.
Level = tuple[np.ndarray, np.ndarray]

# Smaller gains are rounding errors.
_MIN_GAIN = 1e-16
# For this many top levels, one whole-column comparison per node is faster than a lookup per row.
_COMPARED_LEVELS = 5
# Features are bundled only while their joint histogram fits in the CPU cache.
_MAX_JOINT_CELLS = 1 << 14
# Maps a random 16-bit value to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)


def route_to_nodes(
    block: np.ndarray, levels: Sequence[Level], row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the node reached by each row of a block, optionally restricted to ``row_indices``."""
    n_rows = block.shape[1]
    nodes = np.zeros(n_rows, np.uint8)
    for features, split_bins in levels[:_COMPARED_LEVELS]:
        goes_right = np.zeros(n_rows, bool)
        for node, (feature, split_bin) in enumerate(
            zip(features.tolist(), split_bins.tolist())
        ):
            if split_bin != NO_SPLIT:
                goes_right |= (nodes == node) & (block[feature] > split_bin)
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    nodes = (
        nodes if row_indices is None else _take_unchecked(nodes, row_indices)
    ).astype(np.intp)
    for features, split_bins in levels[_COMPARED_LEVELS:]:
        flat_indices = _take_unchecked(features * n_rows, nodes)
        flat_indices += np.arange(n_rows) if row_indices is None else row_indices
        goes_right = _take_unchecked(block, flat_indices) > _take_unchecked(
            split_bins, nodes
        )
        nodes += nodes
        nodes += goes_right
    return nodes


def find_best_splits(
    histogram: np.ndarray, is_open: np.ndarray | bool = True
) -> tuple[Level, np.ndarray]:
    """Return the splits that maximise variance reduction, and the totals of their child nodes.

    For 0/1 targets, these splits also minimise Gini impurity. Ties go to the first candidate.
    """
    left = histogram.cumsum(axis=2, dtype=complex)
    right = (left[:, :, -1:] - left).reshape(len(left), -1)
    left = left.reshape(right.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(
            (left.real > 0) & (right.real > 0), variance_reduction(left, right), 0
        )
    best = np.arange(len(gains)), gains.argmax(axis=1)
    features, split_bins = np.divmod(best[1], histogram.shape[2])
    is_split = is_open & (gains[best] > _MIN_GAIN)
    totals = np.where(is_split, [left[best], right[best]], [left[:, -1], right[:, -1]])
    return (
        features,
        np.where(is_split, split_bins, NO_SPLIT).astype(np.uint8),
    ), totals.T.ravel()


def variance_reduction(
    left: np.ndarray | complex, right: np.ndarray | complex
) -> np.ndarray | float:
    """Compute a split's variance reduction from the totals of its left and right children."""
    mean_diff = left.imag / left.real - right.imag / right.real
    return left.real * right.real * (mean_diff / (left.real + right.real)) ** 2


def bundle_features(sizes: Sequence[int], n_nodes: int) -> list[list[int]]:
    """Group features into bundles with few enough bin combinations to share a joint histogram."""
    bundles: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        for bundle in bundles:
            if (
                n_nodes * math.prod(sizes[i] for i in (*bundle, feature))
                <= _MAX_JOINT_CELLS
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def residual_histogram(
    blocks: Iterable[tuple[np.ndarray, np.ndarray | None]],
    levels: Sequence[Level],
    wanted: np.ndarray,
    sizes: Sequence[int],
) -> list[np.ndarray]:
    """Build one histogram for the nodes in the ``wanted`` mask from ``(block, margins)`` pairs.

    The target is the negative gradient of the log loss or, without margins, the label as -1 or 1.
    Rows are added once per bundle (see :func:`bundle_features`); ``sizes`` holds the bin counts.
    """
    n_nodes = int(wanted.sum())
    bundles = bundle_features(sizes, n_nodes)
    joint_hists = [
        np.zeros(n_nodes * math.prod(sizes[i] for i in members), complex)
        for members in bundles
    ]
    node_indices = (wanted.cumsum() - 1).astype(
        np.min_scalar_type(max(map(len, joint_hists)))
    )
    for block, margins in blocks:
        nodes = route_to_nodes(block, levels)
        if levels:
            row_indices = np.flatnonzero(_take_unchecked(wanted, nodes))
            block = _take_unchecked(block, row_indices, axis=1)
            nodes = _take_unchecked(nodes, row_indices)
            margins = None if margins is None else _take_unchecked(margins, row_indices)
        signs = 2.0 * block[-1] - 1
        row_stats = np.ones(len(nodes), complex)
        with np.errstate(over="ignore"):
            row_stats.imag = signs * (
                1 if margins is None else 4 / (1 + np.exp(2 * signs * margins))
            )
        base_indices = _take_unchecked(node_indices, nodes)
        for joint_hist, bundle in zip(joint_hists, bundles):
            flat_indices = base_indices
            for feature in bundle:
                flat_indices = flat_indices * sizes[feature]
                flat_indices += block[feature]
            np.add.at(joint_hist, flat_indices.astype(np.intp), row_stats)

    histogram = np.zeros((n_nodes, len(sizes), max(sizes)), complex)
    for joint_hist, bundle in zip(joint_hists, bundles):
        for feature in bundle:
            by_bin = joint_hist.reshape(n_nodes, sizes[feature], -1)
            histogram[:, feature, : sizes[feature]], joint_hist = by_bin.sum(
                axis=2
            ), by_bin.sum(axis=1)
    return [histogram]


def build_class_histogram(
    blocks: Iterable[np.ndarray],
    levels: Sequence[Level],
    feature_subsets: np.ndarray,
    n_bins: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Count the rows of a bootstrap sample by class, node, feature in the node's subset, and bin."""
    histogram = np.zeros(
        (feature_subsets.shape[1], len(feature_subsets) * 2 * n_bins), np.int32
    )
    for block in blocks:
        n_rows = block.shape[1]
        sample_counts = _take_unchecked(
            _POISSON_LOOKUP,
            rng.bit_generator.random_raw(n_rows // 4 + 1).view(np.uint16)[:n_rows],
        )
        row_indices = np.flatnonzero(sample_counts > 0)
        nodes = route_to_nodes(block, levels, row_indices)
        weights = _take_unchecked(sample_counts, row_indices).astype(np.int32)
        offsets = (2 * nodes + _take_unchecked(block[-1], row_indices)) * n_bins
        for counts, features in zip(histogram, feature_subsets.T):
            flat_indices = _take_unchecked(features * n_rows, nodes)
            flat_indices += row_indices
            np.add.at(
                counts,
                np.add(offsets, _take_unchecked(block, flat_indices), out=flat_indices),
                weights,
            )
    return histogram.reshape(-1, len(feature_subsets), 2, n_bins).transpose(2, 1, 0, 3)


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at indices known to be in range, skipping NumPy's bounds check."""
    return values.take(indices, axis, mode="wrap")
