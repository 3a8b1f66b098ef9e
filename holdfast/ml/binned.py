"""Training data binned to one byte per feature, in blocks executors can cache and scan quickly."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import SEED
from holdfast.ml.splits import LABEL
from holdfast.sources.scratch import get_scratch_root

# Blocks are read hundreds of times, so they are cached uncompressed.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_BLOCK_ROWS = 1 << 16
_MAX_CELLS_PER_TASK = 60_000_000
_MIN_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BinnedRows:
    """The full training set, with each value replaced by its bin index (thresholds below it).

    Attributes:
        blocks: Byte matrices with one column per example, one row per feature and a final row of
            labels.
        thresholds: Candidate split thresholds for each feature, in ascending order.
    """

    blocks: RDD
    thresholds: list[np.ndarray]

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [len(edges) + 1 for edges in self.thresholds]

    @property
    def shape(self) -> tuple[int, int]:
        """The number of features and the maximum number of bins per feature."""
        return len(self.thresholds), max(self.sizes)


@contextmanager
def binned(
    train: DataFrame, id_column: str, n_rows: int, bins: int, min_task_rows: int
) -> Iterator[BinnedRows]:
    """Bin and cache about ``n_rows`` labelled rows with a ``features`` array, using up to 256 bins.

    As in MLlib, thresholds are computed from a bounded sample and applied to every row. Rows are
    sampled, partitioned and sorted by id, so the result is independent of the storage layout.
    """
    rows = train.select(
        F.xxhash64(id_column).alias("key"), "features", F.col(LABEL).cast("byte")
    )
    sample = _sample_features(rows, n_rows, max(bins * bins, _MIN_SAMPLE_ROWS))
    thresholds = [_compute_bin_thresholds(values, bins) for values in sample.T]
    row_width = len(thresholds) + 1
    block_rows = _BLOCK_ROWS

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), row_width - 1)
            )
            cells = np.empty((len(batch), row_width), np.uint8)
            for i, edges in enumerate(thresholds):
                cells[:, i] = np.searchsorted(edges, values[:, i])
            cells[:, -1] = batch[2].to_numpy()
            buffers = [None, pa.py_buffer(cells)]
            packed = pa.Array.from_buffers(pa.binary(row_width), len(batch), buffers)
            yield pa.record_batch(
                [batch["key"], packed.cast(pa.binary())], ["key", "cells"]
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_bytes = b"".join(
            b"".join(batch[0].to_numpy(zero_copy_only=False)) for batch in batches
        )
        cells = np.frombuffer(partition_bytes, np.uint8).reshape(-1, row_width)
        for start in range(0, len(cells), block_rows):
            yield pa.record_batch(
                {"block": [cells[start : start + block_rows].T.tobytes()]}
            )

    cores = train.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows * row_width / _MAX_CELLS_PER_TASK)
    n_partitions = max(
        min_partitions,
        min(
            math.ceil(min_partitions / cores) * cores, math.ceil(n_rows / min_task_rows)
        ),
    )
    blocks = (
        rows.mapInArrow(encode_rows, "key long, cells binary")
        .repartition(n_partitions, "key", "cells")
        .sortWithinPartitions("key", "cells")
        .select("cells")
        .mapInArrow(pack_blocks, "block binary")
        .rdd.map(lambda row: np.frombuffer(row.block, np.uint8).reshape(row_width, -1))
        .persist(CACHE_STORAGE_LEVEL)
    )
    try:
        get_scratch_root(train.sparkSession)
        blocks.checkpoint()
        blocks.count()
        yield BinnedRows(blocks, thresholds)
    finally:
        blocks.unpersist()


def _sample_features(rows: DataFrame, n_rows: int, size: int) -> np.ndarray:
    """Sample about ``size`` feature vectors by key, or randomly if the keys are too skewed."""
    size = min(size, n_rows)
    key_sample = (
        rows.where(F.pmod("key", F.lit(n_rows)) < size).orderBy("key").limit(2 * size)
    )
    sample = key_sample.select("features").toArrow()
    if not size / 2 < len(sample) < 2 * size:
        sample = rows.select("features").sample(size / n_rows, SEED).toArrow()
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )


def _compute_bin_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints of adjacent values that give roughly equal-frequency bins, as in MLlib."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    target_count = stride = len(sample) / bins
    split_indices = []
    for i, (current_count, next_count) in enumerate(pairwise(counts.cumsum().tolist())):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(i)
            target_count += stride
    return midpoints[split_indices]
