"""Deterministic train/test splits that do not depend on partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.hashing import (
    SEED,
    TEST_FRACTION,
    seeded_md5,
    is_held_out,
    get_split_name,
)
from holdfast.functions.numeric import is_binary_label, sum_or_zero

LABEL = "churn"
# Hex digits added to the prefix in each pass of the exact split; a pass collects up to 4,096 counts.
_DIGITS_PER_PASS = 3
_DIGEST_LENGTH = 32
_MAX_CANDIDATES = 10_000


def labelled(rows: DataFrame) -> DataFrame:
    """Return the rows with a valid training label (0 or 1)."""
    return rows.where(is_binary_label(LABEL))


def set_aside(rows: DataFrame) -> DataFrame:
    """Return the rows whose label is null or neither 0 nor 1."""
    return rows.where(~is_binary_label(LABEL).eqNullSafe(True))


def undecided(rows: DataFrame) -> DataFrame:
    """Return the rows with a null label, whose outcome is not yet known."""
    return rows.where(F.isnull(LABEL))


def with_split(
    rows: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, set to ``test`` for about ``test_fraction`` of keys, without an extra pass."""
    return rows.withColumn(
        "split", get_split_name(is_held_out(key, test_fraction, seed))
    )


def with_exact_split(
    rows: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, set to ``test`` for exactly ``test_fraction`` of the rows, rounded up.

    The test rows are those whose unique ``key`` has the lowest digest. The cutoff is found by
    counting rows per digest prefix instead of by a global sort, so the rows are never shuffled.
    """
    sort_key = F.struct(seeded_md5(key, seed).alias("digest"), F.col(key).alias("key"))
    candidates = rows.select(sort_key.alias("place")).select("place.*")
    n_remaining = None
    for prefix_length in range(
        _DIGITS_PER_PASS, _DIGEST_LENGTH + _DIGITS_PER_PASS, _DIGITS_PER_PASS
    ):
        buckets = sorted(
            candidates.groupBy(F.substring("digest", 1, prefix_length))
            .count()
            .collect()
        )
        if n_remaining is None:
            n_remaining = math.ceil(
                sum(size for _, size in buckets) * Fraction(str(test_fraction))
            )
        if n_remaining == 0:
            return rows.withColumn("split", get_split_name(F.lit(False)))
        for prefix, size in buckets:
            if n_remaining <= size:
                break
            n_remaining -= size
        candidates = candidates.where(F.col("digest").startswith(prefix))
        if size <= _MAX_CANDIDATES:
            break
    cutoff_digest, cutoff_key = candidates.orderBy("digest", "key").take(n_remaining)[
        -1
    ]
    cutoff = F.struct(
        F.lit(cutoff_digest).alias("digest"), F.lit(cutoff_key).alias("key")
    )
    return rows.withColumn("split", get_split_name(sort_key <= cutoff))


def sample_rows(
    rows: DataFrame, key: str, size: int, seed: int | str = "explain"
) -> DataFrame:
    """Draw a seeded sample, numbered in ``pick``. A smaller sample is a prefix of a larger one."""
    sort_keys = [seeded_md5(key, seed), F.col(key)]
    sample_df = rows.orderBy(*sort_keys).limit(size)
    return sample_df.withColumn("pick", F.row_number().over(Window.orderBy(*sort_keys)))


def audit_split_leakage(activity: DataFrame) -> DataFrame:
    """Report size, class balance and customer overlap for row-level and customer-level splits."""
    held_out = F.col("held_out")
    churned = F.col(LABEL) == 1
    customer_counts = (
        labelled(activity)
        .where("customer_id IS NOT NULL")
        .withColumn("held_out", is_held_out("row_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(churned).alias("churned"),
            F.count_if(held_out).alias("row_test_rows"),
            F.count_if(held_out & churned).alias("row_test_churned"),
        )
        .withColumn("moves", is_held_out("customer_id").cast("int"))
        .selectExpr(
            "*",
            "moves * rows AS customer_test_rows",
            "moves * churned AS customer_test_churned",
        )
    )

    split_stats = []
    for scheme in ("row", "customer"):
        test_rows = F.col(f"{scheme}_test_rows")
        test_churned = F.col(f"{scheme}_test_churned")
        train_rows = F.col("rows") - test_rows
        train_churned = F.col("churned") - test_churned
        in_both_splits = (test_rows > 0) & (train_rows > 0)
        counts = {
            "train": (train_rows, train_churned),
            "test": (test_rows, test_churned),
        }
        for split, (n_rows, n_churned) in counts.items():
            split_stats.append(
                F.struct(
                    F.lit(scheme).alias("scheme"),
                    F.lit(split).alias("split"),
                    sum_or_zero(n_rows).alias("n_rows"),
                    F.count_if(n_rows > 0).alias("customers"),
                    F.try_divide(F.sum(n_churned), F.sum(n_rows)).alias("churn_rate"),
                    F.count_if(in_both_splits).alias("shared_customers"),
                    sum_or_zero(F.when(in_both_splits, n_rows)).alias("shared_rows"),
                )
            )
    return customer_counts.agg(F.array(*split_stats).alias("sides")).select(
        F.inline("sides")
    )
