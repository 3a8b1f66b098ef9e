"""Classification metrics. All reports derive from confusion counts computed in a single pass.

``by`` lists the grouping columns that identify a model or slice, and may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import measures
from holdfast.functions.measures import CLASS_NAMES, OUTCOMES
from holdfast.functions.numeric import is_binary_label, ratio_or_zero, sum_or_zero
from holdfast.sources.tables import create_local_table

# Keys of the nested report: its entries, the metrics in each entry, and the top-level metrics.
REPORT_ENTRIES = ("0.0", "1.0", "macro avg", "weighted avg")
REPORT_MEASURES = ("precision", "recall", "f1-score", "support")
SUMMARY_METRICS = ("accuracy", "f1_score")


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` from the ``label`` and ``prediction`` columns."""
    return scores.groupBy(*by).agg(*measures.outcome_counts())


def with_summary_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the churn class's ``f1`` to confusion counts."""
    return counts.withColumns(
        {"accuracy": measures.accuracy(), "f1": measures.churn_f1()}
    )


def summary(counts: DataFrame) -> DataFrame:
    """Add summary metrics, the total count ``n``, ``churners`` and the majority-class baseline."""
    n = measures.total_count()
    return with_summary_metrics(counts).withColumns(
        {
            "n": n,
            "churners": F.expr("tp + fn"),
            "majority_accuracy": ratio_or_zero(F.expr("greatest(tp + fn, tn + fp)"), n),
        }
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion matrix into four labelled rows, including cells with a zero count."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.lit(CLASS_NAMES[actual]).alias("actual_name"),
            F.lit(CLASS_NAMES[predicted]).alias("predicted_name"),
            F.col(name).alias("n"),
        )
        for name, (actual, predicted) in sorted(
            OUTCOMES.items(), key=lambda item: item[1]
        )
    ]
    return counts.select(*by, F.inline(F.array(*cells)))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each of the ``REPORT_ENTRIES``."""
    entries = _report_entries()
    entry_map = F.map_from_arrays(F.lit(list(entries)), F.array(*entries.values()))
    exploded = counts.select(*by, F.explode(entry_map).alias("entry", "measures"))
    return exploded.select(*by, "entry", "measures.*")


def class_breakdown(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per actual class with its confusion counts, metrics and overall accuracy."""
    entries = _report_entries()
    classes = F.array(
        F.struct(
            entries["0.0"].alias("measures"), F.array("tn", "fp").alias("predicted")
        ),
        F.struct(
            entries["1.0"].alias("measures"), F.array("fn", "tp").alias("predicted")
        ),
    )
    exploded = with_summary_metrics(counts).select(
        *by, "accuracy", F.posexplode(classes)
    )
    return exploded.selectExpr(
        *by,
        "pos AS actual",
        "col.measures.support",
        "col.predicted[0] AS predicted_0",
        "col.predicted[1] AS predicted_1",
        "col.measures.precision",
        "col.measures.recall",
        "col.measures.f1",
        "accuracy",
    )


def nested_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the full report as one row of structs, matching the JSON output schema."""
    entry_schema = (
        "struct<" + ", ".join(f"`{metric}`: double" for metric in REPORT_MEASURES) + ">"
    )
    entries = [
        entry.cast(entry_schema).alias(name)
        for name, entry in _report_entries().items()
    ]
    accuracy = measures.accuracy().alias("accuracy")
    f1 = measures.churn_f1().alias("f1_score")
    return counts.select(*by, *entries[:2], accuracy, *entries[2:], f1)


def counts_by_threshold(
    df: DataFrame, level: Column, max_threshold: int, by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts for each ``threshold`` from 1 to ``max_threshold``.

    A row is predicted positive when ``level >= threshold``. Rows are pre-aggregated by level, so
    only that small histogram is exploded across the thresholds. If ``by`` is empty, every threshold
    is reported even for an empty input.
    """
    histogram = df.groupBy(
        *by, "label", F.least(level, F.lit(max_threshold)).alias("level")
    ).count()
    if not by:
        placeholder = create_local_table(
            df.sparkSession, "label int, level int, count bigint", [(0, 0, 0)]
        )
        histogram = histogram.unionByName(placeholder)
    exploded = histogram.withColumn(
        "threshold", F.explode(F.sequence(F.lit(1), F.lit(max_threshold)))
    )
    label = F.col("label")
    prediction = (F.col("level") >= F.col("threshold")).cast("int")
    return exploded.groupBy(*by, "threshold").agg(
        *[
            sum_or_zero(
                F.when((label == actual) & (prediction == predicted), F.col("count"))
            ).alias(name)
            for name, (actual, predicted) in OUTCOMES.items()
        ]
    )


def evaluate_inactivity_rule(features: DataFrame, max_days: int = 120) -> DataFrame:
    """Evaluate "inactive for at least N days" as a ``churn`` predictor for N up to ``max_days``."""
    labelled = features.where(is_binary_label("churn")).withColumnRenamed(
        "churn", "label"
    )
    counts = counts_by_threshold(labelled, F.col("gap_days"), max_days, by=[])
    return with_summary_metrics(counts).withColumnRenamed("threshold", "threshold_days")


def compare_models_pairwise(entries: DataFrame) -> DataFrame:
    """Compare each pair of models on the cases (customer and timestamp) that both scored.

    Each case is reduced to an array with one correctness flag per model, and identical arrays are
    counted. Pairs are generated only per distinct array, so pairing does not grow with the log.
    """
    case_keys = ["customer_id", "scored_at"]
    is_correct = F.col("label") == F.col("prediction")
    pattern_counts = (
        entries.dropna(subset=case_keys)
        .groupBy(*case_keys, "model_name")
        .agg(F.max_by(is_correct, "score_id").alias("is_right"))
        .groupBy(*case_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "is_right"))).alias(
                "verdict"
            )
        )
        .groupBy("verdict")
        .count()
    )
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(verdict) AS (place, a)"
    ).selectExpr("count", "a", "explode(slice(verdict, place + 2, size(verdict))) AS b")
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    outcomes = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    model_columns = [
        F.col("a.model_name").alias("model_a"),
        F.col("b.model_name").alias("model_b"),
    ]
    pair_counts = pairs.groupBy(*model_columns).agg(
        F.sum("count").alias("cases"),
        *[
            sum_or_zero(F.when(condition, F.col("count"))).alias(name)
            for name, condition in outcomes.items()
        ],
    )
    return pair_counts.withColumn(
        "accuracy_gain", F.expr("(only_b_right - only_a_right) / cases")
    )


def _report_entries() -> dict[str, Column]:
    """Build a struct of precision, recall, F1 and support for each of the ``REPORT_ENTRIES``."""

    def class_metrics(
        tp_column: str, fp_column: str, fn_column: str
    ) -> dict[str, Column]:
        return {
            "precision": ratio_or_zero(tp_column, F.expr(f"{tp_column} + {fp_column}")),
            "recall": ratio_or_zero(tp_column, F.expr(f"{tp_column} + {fn_column}")),
            "f1": ratio_or_zero(
                F.expr(f"2 * {tp_column}"), F.expr(f"2 * {tp_column} + fp + fn")
            ),
        }

    def build_entry(metrics: dict[str, Column], support: Column) -> Column:
        fields = [value.alias(name) for name, value in metrics.items()]
        return F.struct(*fields, support.alias("support"))

    stay = class_metrics("tn", "fn", "fp")
    churn = class_metrics("tp", "fp", "fn")
    n_stay = F.expr("tn + fp")
    n_churn = F.expr("tp + fn")
    n = measures.total_count()
    macro = {name: (stay[name] + churn[name]) / 2 for name in stay}
    weighted = {
        name: ratio_or_zero(stay[name] * n_stay + churn[name] * n_churn, n)
        for name in stay
    }
    entries = (
        build_entry(stay, n_stay),
        build_entry(churn, n_churn),
        build_entry(macro, n),
        build_entry(weighted, n),
    )
    return dict(zip(REPORT_ENTRIES, entries))
