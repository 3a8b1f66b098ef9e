"""Synthetic dataset of random features in which only ``x3`` determines the label."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.classifiers import BOOSTED, FOREST

FEATURE_COLUMNS = [f"x{i}" for i in range(14)]
FAST_LEARNERS = [
    BOOSTED.with_params(maxIter=3, maxDepth=3),
    FOREST.with_params(numTrees=30, maxDepth=6),
]


def make_synthetic_churn_df(spark: SparkSession) -> DataFrame:
    """Generate 3,000 rows, labeled as churned where ``x3`` exceeds 0.75."""
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 100000) / 1e5 AS {name}"
        for name in FEATURE_COLUMNS
    ]
    return (
        spark.range(3000)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", "int(x3 > 0.75) AS churn")
    )
