"""Jobs that evaluate logged model scores and the inactivity rule against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import metrics, ranking
from holdfast.operators.bootstrap import compute_bootstrap_intervals
from holdfast.operators.calibration import calibrate_after_cutoff
from holdfast.operators.campaign import rank_revenue_at_risk
from holdfast.operators.features import derive_features
from holdfast.operators.plan_moves import with_plan_group_at
from holdfast.operators.score_log import get_class_entries, get_probability_entries
from holdfast.plans.customers import CHURN_WINDOW_START
from holdfast.sources.reports import read_reports, write_reports
from holdfast.sources.scratch import materialize, new_scratch_path
from holdfast.sources.tables import read_table

_BY_MODEL = ["model_name"]


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_cells(_load_confusion_counts(spark, sf_dir), _BY_MODEL)


def accuracy_and_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy and churn-class F1, with a majority-class baseline."""
    summary = metrics.summary(_load_confusion_counts(spark, sf_dir))
    return summary.select("model_name", "n", "accuracy", "f1", "majority_accuracy")


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with macro and weighted means."""
    return metrics.class_report(_load_confusion_counts(spark, sf_dir), _BY_MODEL)


def metrics_json_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a nested JSON report per model and return all metrics read back from the reports."""
    reports_dir = f"{output_dir or new_scratch_path(spark, 'metrics')}/reports"
    write_reports(_load_confusion_counts(spark, sf_dir), reports_dir)
    return read_reports(spark, reports_dir)


def risk_rule_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the inactivity flag as a churn predictor at every threshold up to 120 days."""
    return metrics.evaluate_inactivity_rule(
        derive_features(read_table(spark, sf_dir, "activity"))
    )


def probability_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's log loss, Brier score and ROC AUC."""
    return ranking.compute_probability_metrics(
        _load_probability_entries(spark, sf_dir), _BY_MODEL
    )


def calibrated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate each model's probabilities on earlier outcomes and evaluate them on later ones."""
    return calibrate_after_cutoff(
        read_table(spark, sf_dir, "score_log"), CHURN_WINDOW_START
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per decision threshold and flag each model's best F1."""
    return ranking.compute_threshold_curve(
        _load_probability_entries(spark, sf_dir), _BY_MODEL
    )


def risk_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute calibration, lift and cumulative gain per model and score decile."""
    return ranking.build_decile_table(
        _load_probability_entries(spark, sf_dir), _BY_MODEL, "score_id"
    )


def model_head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models pairwise on shared cases to decide whether one should replace the other."""
    score_log = read_table(spark, sf_dir, "score_log")
    return metrics.compare_models_pairwise(
        get_class_entries(score_log, "customer_id", "scored_at")
    )


def metrics_by_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy and F1 by the customer's plan at scoring time."""
    score_log = read_table(spark, sf_dir, "score_log")
    activity = read_table(spark, sf_dir, "activity")
    entries = materialize(get_class_entries(score_log, "customer_id", "scored_at"))
    entries_with_plan = with_plan_group_at(
        entries, activity, at="scored_at", event_id="score_id"
    )
    summary = metrics.summary(
        metrics.confusion_counts(entries_with_plan, ["model_name", "plan_group"])
    )
    return summary.select("model_name", "plan_group", "n", "churners", "accuracy", "f1")


def metric_confidence_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's accuracy and F1, resampling by customer."""
    return compute_bootstrap_intervals(
        get_class_entries(read_table(spark, sf_dir, "score_log"), "customer_id")
    )


def retention_targets(
    spark: SparkSession, sf_dir: str, model_name: str = "BoostedV2"
) -> DataFrame:
    """Return the top 100 customers per plan by revenue at risk, using the given model's scores."""
    scores = read_table(spark, sf_dir, "score_log").where(
        F.col("model_name") == model_name
    )
    return rank_revenue_at_risk(scores, read_table(spark, sf_dir, "activity"))


def _load_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries = get_class_entries(read_table(spark, sf_dir, "score_log"))
    return metrics.confusion_counts(entries, _BY_MODEL)


def _load_probability_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_probability_entries(read_table(spark, sf_dir, "score_log"))
