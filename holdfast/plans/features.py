"""Jobs that clean the activity table and derive features from it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import backtest, profiles
from holdfast.operators.calendar_spend import compute_trailing_spend
from holdfast.operators.cleaning import clean
from holdfast.operators.features import (
    ALL_FEATURES,
    MODEL_INPUTS,
    derive_features,
    latest_features,
    model_features,
)
from holdfast.operators.history import get_orphaned_rows
from holdfast.plans.customers import CHURN_WINDOW_START
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources.scratch import new_scratch_path, overwrite_partitions, save_table
from holdfast.sources.tables import DATA_COLUMNS, read_table


def clean_activity(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Order each customer's history, impute missing values and quarantine rows with no customer."""
    output_dir = output_dir or new_scratch_path(spark, "clean-activity")
    activity = read_table(spark, sf_dir, "activity")
    save_table(get_orphaned_rows(activity), f"{output_dir}/quarantine")
    return clean(activity)


def churn_features(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_SETTINGS.as_of
) -> DataFrame:
    """Build the churn model's feature table, with one row per transaction."""
    return model_features(
        read_table(spark, sf_dir, "activity"), FeatureSettings(as_of=as_of)
    )


def full_feature_table(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned activity with all 29 features, for analysis beyond the model's inputs."""
    output_dir = output_dir or new_scratch_path(spark, "full-features")
    features = derive_features(read_table(spark, sf_dir, "activity"))
    feature_table = features.select("row_id", *DATA_COLUMNS, *ALL_FEATURES)
    return save_table(feature_table, f"{output_dir}/features")


def latest_customer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's latest feature row for scoring."""
    latest = latest_features(read_table(spark, sf_dir, "activity"))
    return latest.select("row_id", "date", *MODEL_INPUTS, "churn")


def transaction_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction amount with the customer's previous amount and the difference."""
    return _select_features(
        spark, sf_dir, "transaction_amount", "prev_transaction", "transaction_trend"
    )


def inactivity_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inactivity gap before each transaction and the resulting churn risk flag."""
    return _select_features(
        spark, sf_dir, "gap_days", "inactive_months", "high_churn_risk"
    )


def recency_and_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's first and last activity dates, recency and tenure per transaction."""
    return _select_features(
        spark,
        sf_dir,
        "first_transaction",
        "last_transaction_date",
        "days_since_last_txn",
        "customer_tenure_days",
        "transaction_gap",
    )


def rolling_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute moving averages over the last three and six transactions, and their difference."""
    return _select_features(
        spark,
        sf_dir,
        "transaction_amount_3m_avg",
        "transaction_amount_6m_avg",
        "transaction_trend_score",
    )


def cumulative_spend_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's cumulative spend and the corresponding spend level."""
    return _select_features(
        spark, sf_dir, "cumulative_transaction", "transaction_level"
    )


def customer_modal_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's most frequent plan, which is used to impute missing plans."""
    return profiles.modal_plans(read_table(spark, sf_dir, "activity"))


def customer_spend_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and coefficient of variation of amounts per customer."""
    return profiles.spend_profile(read_table(spark, sf_dir, "activity"))


def customer_plan_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each customer's first and last plan, number of plans and share of each tier."""
    return profiles.plan_profile(read_table(spark, sf_dir, "activity"))


def point_in_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features using only the history up to and including each transaction."""
    return backtest.compute_point_in_time_features(
        read_table(spark, sf_dir, "activity")
    )


def calendar_rolling_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute average spend over trailing 90- and 180-day windows for each transaction."""
    return compute_trailing_spend(read_table(spark, sf_dir, "activity"))


def monthly_feature_snapshots(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_SETTINGS.as_of,
) -> DataFrame:
    """Write point-in-time customer snapshots for the last 12 month starts up to ``as_of``."""
    path = f"{output_dir or new_scratch_path(spark, 'snapshots')}/snapshots"
    end_month = as_of.year * 12 + as_of.month - 1
    cutoffs = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - 11, end_month + 1)
    ]
    snapshots = backtest.build_snapshots(read_table(spark, sf_dir, "activity"), cutoffs)
    return overwrite_partitions(snapshots, path, "cutoff", cutoffs).where(
        F.col("cutoff").isin(cutoffs)
    )


def lookahead_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model input's historical values that change when later transactions are included."""
    return backtest.audit_lookahead_bias(
        read_table(spark, sf_dir, "activity"), CHURN_WINDOW_START
    )


def _select_features(spark: SparkSession, sf_dir: str, *names: str) -> DataFrame:
    features = derive_features(read_table(spark, sf_dir, "activity"))
    return features.select("row_id", "customer_id", *names)
