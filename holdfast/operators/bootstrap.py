"""Bootstrap confidence intervals for accuracy and F1, resampled at the customer level."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import SEED
from holdfast.functions.measures import OUTCOMES
from holdfast.kernels import poisson_counts
from holdfast.operators.metrics import confusion_counts, with_summary_metrics


def compute_bootstrap_intervals(
    scores: DataFrame,
    replicates: int = 4000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's exact accuracy and F1, with Poisson bootstrap percentile intervals.

    Each replicate gives every customer a Poisson(1) weight, which needs no coordination between
    tasks. Customers with identical confusion counts are interchangeable, so a group of m gets one
    Poisson(m) weight. The number of draws therefore scales with the distinct confusion counts, not
    the log size. A customer that dominates the log makes the distribution multimodal, which
    requires many replicates.
    """
    valid_df = scores.dropna(subset="customer_id")
    customer_counts_df = confusion_counts(valid_df, ["model_name", "customer_id"])
    # Repartition explicitly: each row explodes into thousands, which Spark's task sizing cannot see.
    parallelism = scores.sparkSession.sparkContext.defaultParallelism
    grouped_df = (
        customer_counts_df.groupBy("model_name", *OUTCOMES)
        .count()
        .repartition(parallelism, *OUTCOMES)
    )

    @F.arrow_udf("array<bigint>")
    def draw_weights(means: pa.Array, seeds: pa.Array) -> pa.Array:
        return poisson_counts(means, seeds, replicates)

    # Replicate 0 gives every customer a weight of 1, which yields the exact metrics.
    draws = draw_weights("count", F.xxhash64(F.lit(seed), *OUTCOMES))
    weights = F.posexplode(F.concat(F.array("count"), draws)).alias(
        "replicate", "times"
    )
    resampled_df = (
        grouped_df.select("model_name", *OUTCOMES, weights)
        .where("times > 0")
        .groupBy("model_name", "replicate")
        .agg(
            F.sum("times").alias("customers"),
            *[F.sum(F.col(name) * F.col("times")).alias(name) for name in OUTCOMES],
        )
    )

    is_exact = F.col("replicate") == 0
    tail_probability = (1 - confidence) / 2
    aggregates = [F.max(F.when(is_exact, F.col("customers"))).alias("customers")]
    for name in ("accuracy", "f1"):
        resampled_metric = F.when(~is_exact, F.col(name))
        aggregates += [
            F.max(F.when(is_exact, F.col(name))).alias(name),
            F.percentile(resampled_metric, tail_probability).alias(f"{name}_low"),
            F.percentile(resampled_metric, 1 - tail_probability).alias(f"{name}_high"),
        ]
    return with_summary_metrics(resampled_df).groupBy("model_name").agg(*aggregates)
