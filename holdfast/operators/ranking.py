"""Evaluation of predicted probabilities: ranking quality, calibration and threshold selection.

The inputs have a ``label`` of 0 or 1 and a ``probability``. The data may be skewed towards one
model, so ranking is distributed across tasks with ``Sequences``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import measures
from holdfast.functions.numeric import ratio_or_zero
from holdfast.operators.metrics import counts_by_threshold
from holdfast.operators.sequences import Sequences, running_count, running_sum
from holdfast.sources.scratch import materialize


def compute_probability_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute log loss, Brier score and exact ROC AUC, counting tied pairs as 0.5."""
    label, p = F.col("label"), F.col("probability")
    label_counts = scores.groupBy(*by, "probability").agg(
        F.count_if(label == 1).alias("ones"), F.count_if(label == 0).alias("zeros")
    )
    ranked = Sequences.of(materialize(label_counts), by, ["probability"]).aggregate(
        running={"zeros_so_far": running_sum("zeros")}
    )

    positives = F.col("ones")
    negatives = F.col("zeros")
    n = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("zeros_so_far") - negatives / 2))
    loss = F.sum(
        positives * measures.log_loss(p) + negatives * measures.log_loss(1 - p)
    )
    return (
        ranked.rows()
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.sum(positives).alias("positives"),
            (loss / n).alias("log_loss"),
            (F.sum(positives * (1 - p) ** 2 + negatives * p**2) / n).alias("brier"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )


def compute_threshold_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 at each whole-percent threshold.

    Probabilities strictly above the threshold are predicted positive. ``best`` marks the highest
    F1, with ties broken by the lowest threshold.
    """
    p = F.col("probability")
    nearest_pct = F.rint(p * 100).cast("int")
    max_exceeded_pct = nearest_pct - (p <= nearest_pct / 100).cast("int")
    curve = counts_by_threshold(scores, max_exceeded_pct, 99, by).select(
        *by,
        F.col("threshold").alias("threshold_pct"),
        F.expr("tp + fp").alias("flagged"),
        "tp",
        ratio_or_zero("tp", F.expr("tp + fp")).alias("precision"),
        ratio_or_zero("tp", F.expr("tp + fn")).alias("recall"),
        measures.churn_f1().alias("f1"),
    )
    f1_window = Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold_pct")
    return curve.withColumn("best", F.row_number().over(f1_window) == 1)


def build_decile_table(
    scores: DataFrame, by: Sequence[str], id_column: str
) -> DataFrame:
    """Compute calibration, lift and cumulative gain per score decile, highest risk first."""
    ranked = Sequences.of(
        materialize(scores), by, [-F.col("probability"), id_column]
    ).aggregate(overall={"entries": F.count("*")}, running={"place": running_count()})
    deciles = (
        ranked.rows()
        .groupBy(*by, F.expr("int(10 * (place - 1) DIV entries) + 1").alias("decile"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label") == 1).alias("churners"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    running_window = Window.partitionBy(*by).orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churn_rate = F.expr("churners / n")
    total_churners = F.sum("churners").over(full_window)
    return deciles.withColumns(
        {
            "churn_rate": churn_rate,
            "lift": F.try_divide(
                churn_rate, total_churners / F.sum("n").over(full_window)
            ),
            "captured": F.try_divide(
                F.sum("churners").over(running_window), total_churners
            ),
        }
    )
