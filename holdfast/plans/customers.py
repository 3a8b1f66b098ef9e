"""Jobs that report on the customer base and on the quality of its activity data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import lifecycle, plan_moves, quality
from holdfast.operators.survival import compute_survival_curves
from holdfast.sources.tables import read_table

# The period that churn is measured over: 1 January through 28 February 2024.
CHURN_WINDOW_START = datetime(2024, 1, 1)
CHURN_WINDOW = timedelta(days=59)


def activity_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and invalid values per month to show how much imputation is needed."""
    return quality.count_monthly_quality_issues(read_table(spark, sf_dir, "activity"))


def duplicate_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (customer, date) keys and report whether their rows conflict."""
    return quality.find_duplicate_keys(read_table(spark, sf_dir, "activity"))


def fill_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure imputation error for amounts and plans, by customer history length."""
    return quality.evaluate_imputation(read_table(spark, sf_dir, "activity"))


def churn_window_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label customers who were inactive in the churn window and compare with the supplied label."""
    activity = read_table(spark, sf_dir, "activity")
    return lifecycle.build_inactivity_labels(
        activity, CHURN_WINDOW_START, CHURN_WINDOW_START + CHURN_WINDOW
    )


def plan_transition_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute plan-to-plan transition frequencies between consecutive transactions."""
    return plan_moves.build_transition_matrix(read_table(spark, sf_dir, "activity"))


def plan_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each customer's plan history as validity intervals, giving the true switch count."""
    return plan_moves.build_plan_intervals(read_table(spark, sf_dir, "activity"))


def monthly_customer_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return lifecycle.compute_monthly_flow(read_table(spark, sf_dir, "activity"))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention and revenue by monthly sign-up cohort and tenure month."""
    return lifecycle.compute_cohort_retention(read_table(spark, sf_dir, "activity"))


def tenure_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier survival curve over tenure months for each plan."""
    return compute_survival_curves(read_table(spark, sf_dir, "activity"))


def churn_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute churn rates by current plan and spend level."""
    return lifecycle.compute_segment_churn(read_table(spark, sf_dir, "activity"))


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per plan and month over trailing 1-, 3- and 6-month windows."""
    return lifecycle.estimate_active_customers(read_table(spark, sf_dir, "activity"))
