"""Data skew detection: find the heavy keys that have too many rows for one task.

Sampling only determines how work is partitioned. Results never depend on which rows are sampled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.hashing import SEED
from holdfast.settings import min_segment_rows, max_task_rows
from holdfast.sources.scratch import materialize

# Approximate cap on the segment count; segment size grows with the table to stay within it. This
# bounds the boundary sample and every table that has one row per segment or per heavy key.
MAX_SEGMENTS = 100_000
SAMPLES_PER_SEGMENT = 64
# A key with up to this many segments' worth of rows is not worth splitting.
HEAVY_KEY_MIN_SEGMENTS = 5


@dataclass(frozen=True)
class SkewProfile:
    """Parameters for splitting a table's heavy keys into segments.

    Attributes:
        segment_rows: The target number of rows per segment.
        most_segments: The estimated number of segments for the largest key.
        sample_rate: The fraction of rows to sample to find heavy keys and segment boundaries.
    """

    segment_rows: int
    most_segments: int
    sample_rate: float

    @property
    def samples_per_segment(self) -> int:
        """The expected number of sampled rows per segment."""
        return round(self.segment_rows * self.sample_rate)

    @property
    def heavy_samples(self) -> int:
        """The sampled row count above which a key is considered heavy."""
        return HEAVY_KEY_MIN_SEGMENTS * self.samples_per_segment


def initial_sample_rate(
    spark: SparkSession, samples_per_segment: int = SAMPLES_PER_SEGMENT
) -> float:
    """Return the fraction to sample before the table size is known; never below ``sample_rate``."""
    return min(1.0, samples_per_segment / min_segment_rows(spark))


def measure_skew(rows: DataFrame, keys: Sequence[str]) -> SkewProfile | None:
    """Estimate skew in one pass over the key columns. Return ``None`` if no key is heavy."""
    _, skew = estimate_size_and_skew(
        rows.select(*keys).sample(initial_sample_rate(rows.sparkSession), SEED), keys
    )
    return skew


def estimate_size_and_skew(
    sample: DataFrame,
    keys: Sequence[str],
    samples_per_segment: int = SAMPLES_PER_SEGMENT,
) -> tuple[int, SkewProfile | None]:
    """Estimate a table's row count and skew from a sample drawn at :func:`initial_sample_rate`."""
    min_rows = min_segment_rows(sample.sparkSession)
    sample_rate = initial_sample_rate(sample.sparkSession, samples_per_segment)
    key_counts = sample.groupBy(*keys).agg(F.count("*").alias("_size"))
    [(sample_count, max_key_count)] = key_counts.agg(
        F.sum("_size"), F.max("_size")
    ).collect()
    if sample_count is None:
        return 0, None
    n_rows = round(sample_count / sample_rate)
    segment_rows = max(min_rows, math.ceil(sample_count / sample_rate / MAX_SEGMENTS))
    max_key_segments = math.ceil(max_key_count / sample_rate / segment_rows)
    if max_key_segments <= HEAVY_KEY_MIN_SEGMENTS:
        return n_rows, None
    return n_rows, SkewProfile(
        segment_rows, max_key_segments, min(1.0, samples_per_segment / segment_rows)
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``n_rows`` to limit task size.

    A table that fits in one task is returned unchanged, so the session's settings apply.
    """
    n_tasks = math.ceil(n_rows / max_task_rows(rows.sparkSession))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)
        if n_tasks > 1
        else rows
    )


def materialize_segments(segments: DataFrame) -> DataFrame:
    """Materialize a sample-derived segment table so every stage and retry reads the same data.

    The size is checked here, which makes the result safe to broadcast.
    """
    materialized = materialize(segments)
    if materialized.count() > 2 * MAX_SEGMENTS:
        raise RuntimeError("The input grew while its heavy keys were being measured")
    return materialized


def find_heavy_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return each ``_heavy_key`` and its segment count (``_pieces``), or ``None`` if not skewed."""
    skew = measure_skew(rows, [key])
    if skew is None:
        return None
    sample_count = F.col("count")
    sample = rows.select(F.col(key).alias("_heavy_key")).sample(skew.sample_rate, SEED)
    heavy_keys = (
        sample.groupBy("_heavy_key").count().where(sample_count > skew.heavy_samples)
    )
    n_segments = F.ceil(sample_count / skew.samples_per_segment)
    return materialize_segments(
        heavy_keys.select("_heavy_key", n_segments.alias("_pieces"))
    )
