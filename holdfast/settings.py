"""Business parameters for features, and tuning options read from the Spark configuration."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

SEGMENT_ROWS_KEY = "spark.holdfast.segmentRows"
BROADCAST_BYTES_KEY = "spark.holdfast.broadcastBytes"
MIN_BUCKETS_KEY = "spark.holdfast.minBuckets"
BINNED_ROWS_KEY = "spark.holdfast.binnedRows"
TASK_ROWS_KEY = "spark.holdfast.taskRows"


@dataclass(frozen=True)
class FeatureSettings:
    """Parameters for computing customer features.

    Attributes:
        as_of: Reference timestamp for recency features.
        short_window: Number of rows in the short moving average.
        long_window: Number of rows in the long moving average.
        risk_days: Minimum days of inactivity before a transaction to flag it as a churn risk.
        level_width: Range of cumulative spend covered by each spend level.
        top_level: The highest spend level, which has no upper bound.
    """

    as_of: datetime = datetime(2024, 3, 1)
    short_window: int = 3
    long_window: int = 6
    risk_days: int = 28
    level_width: float = 100.0
    top_level: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.short_window <= self.long_window:
            raise ValueError("Expected 1 <= short_window <= long_window")
        if self.level_width <= 0:
            raise ValueError("level_width must be positive")


DEFAULT_SETTINGS = FeatureSettings()


def min_segment_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per segment when splitting a skewed key."""
    return int(spark.conf.get(SEGMENT_ROWS_KEY, "10000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task sorts for window functions."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def min_binned_rows(spark: SparkSession, default: int) -> int:
    """Return the minimum training row count at which trees are trained on binned blocks."""
    return max(1, int(spark.conf.get(BINNED_ROWS_KEY, str(default))))


def min_buckets(spark: SparkSession) -> int:
    """Return the minimum bucket count for a new table, defaulting to one per shuffle partition."""
    return int(
        spark.conf.get(MIN_BUCKETS_KEY, spark.conf.get("spark.sql.shuffle.partitions"))
    )
