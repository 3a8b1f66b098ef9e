"""Jobs that train, compare and apply churn models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml import selection, validation
from holdfast.ml.classifiers import (
    BOOSTED,
    COMPACT_BOOSTED,
    FOREST,
    ChurnModel,
    Learner,
    get_learner,
)
from holdfast.ml.forecast import forecast_inactivity
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.splits import LABEL, labelled, set_aside, undecided, with_split
from holdfast.ml.training import Holdout
from holdfast.operators.features import (
    BEHAVIOUR_INPUTS,
    latest_features,
    model_features,
)
from holdfast.operators.ledger import Ledger
from holdfast.operators.metrics import class_breakdown
from holdfast.plans.customers import CHURN_WINDOW, CHURN_WINDOW_START
from holdfast.sources.scratch import materialize, new_scratch_path, save_table
from holdfast.sources.tables import ACCOUNT_ID, read_table

# The latest month start whose labels are fully observed when the churn window begins.
_TRAINING_CUTOFF = datetime(2023, 11, 1)
# (tree depth, learning rate in percent) pairs.
_BOOSTING_PARAM_GRID = ((3, 10), (3, 30), (6, 10), (6, 30))


def train_churn_model(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    model_type: str = "boosted",
) -> DataFrame:
    """Train a ``model_type`` model on activity features, save it and return test predictions."""
    learner = get_learner(model_type)
    output_dir = output_dir or new_scratch_path(spark, "training")
    activity = read_table(spark, sf_dir, "activity")
    features = materialize(with_split(model_features(activity), "row_id"))
    save_table(set_aside(features).drop("split"), f"{output_dir}/set_aside")
    holdout = Holdout.marked(features, "row_id")
    model = holdout.fit(learner)
    model.save(f"{output_dir}/{model.name}")
    return holdout.predict(model).select("row_id", "label", "probability", "prediction")


def train_boosted_trees(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the default classifier (100 boosted trees) and return test predictions."""
    return train_churn_model(spark, sf_dir, output_dir, "boosted")


def train_random_forest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the alternative classifier (a 100-tree random forest) and return test predictions."""
    return train_churn_model(spark, sf_dir, output_dir, "forest")


def evaluate_models(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    learners: Sequence[Learner] = (BOOSTED, FOREST),
) -> DataFrame:
    """Evaluate each model on held-out accounts and save it with its report and confusion matrix."""
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    holdout = Holdout.of(read_table(spark, sf_dir, "account_profiles"), ACCOUNT_ID)
    confusion_counts = holdout.compare(learners, output_dir)
    return class_breakdown(confusion_counts, ["model_type"])


def score_new_accounts(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    learner: Learner = COMPACT_BOOSTED,
) -> DataFrame:
    """Train on all labelled accounts, then write the saved model's scores for unlabelled ones."""
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    accounts = read_table(spark, sf_dir, "account_profiles")
    labelled_df = labelled(accounts)
    model = ChurnModel.fit(
        labelled_df, Preprocessor.fit(labelled_df, ACCOUNT_ID), learner
    )
    model.save(f"{output_dir}/model")
    scored_df = ChurnModel.load(spark, f"{output_dir}/model").score(undecided(accounts))
    scores = scored_df.select(ACCOUNT_ID, "customer_id", "probability", "prediction")
    return save_table(scores, f"{output_dir}/scores")


def logistic_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return odds ratios from a logistic regression, an interpretable baseline for tree models."""
    holdout = Holdout.of(read_table(spark, sf_dir, "account_profiles"), ACCOUNT_ID)
    return validation.fit_logistic_baseline(holdout)


def boosting_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return train and test log loss for each of 100 boosting rounds to guide early stopping."""
    holdout = Holdout.of(read_table(spark, sf_dir, "account_profiles"), ACCOUNT_ID)
    return validation.compute_learning_curve(holdout)


def cross_validate_models(
    spark: SparkSession, sf_dir: str, learners: Sequence[Learner] = (BOOSTED, FOREST)
) -> DataFrame:
    """Select a model type using five-fold cross-validation split by customer."""
    customers = latest_features(read_table(spark, sf_dir, "activity"))
    return validation.cross_validate(
        customers, "customer_id", BEHAVIOUR_INPUTS, learners
    )


def split_leakage_effect(
    spark: SparkSession, sf_dir: str, learner: Learner = BOOSTED
) -> DataFrame:
    """Measure leakage by comparing an activity model's performance on seen and unseen customers."""
    features = materialize(model_features(read_table(spark, sf_dir, "activity")))
    return validation.evaluate_group_leakage(features, "row_id", "customer_id", learner)


def forecast_churn_window(
    spark: SparkSession, sf_dir: str, learner: Learner = COMPACT_BOOSTED
) -> DataFrame:
    """Predict which active customers become inactive in the churn window, using only prior data."""
    activity = read_table(spark, sf_dir, "activity")
    return forecast_inactivity(
        activity, _TRAINING_CUTOFF, CHURN_WINDOW_START, CHURN_WINDOW, learner
    )


def tune_boosted_trees(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    settings: Sequence[tuple[int, int]] = _BOOSTING_PARAM_GRID,
    learner: Learner = BOOSTED,
) -> DataFrame:
    """Tune tree depth and learning rate on a validation set; save and evaluate the best model."""
    output_dir = output_dir or new_scratch_path(spark, "tuning")
    holdout = Holdout.of(read_table(spark, sf_dir, "account_profiles"), ACCOUNT_ID)
    return selection.tune_boosting(holdout, settings, output_dir, learner)


def retrain_and_promote(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    learner: Learner = BOOSTED,
) -> DataFrame:
    """Merge the feed, retrain, and promote the challenger only if it outperforms the champion."""
    output_dir = output_dir or new_scratch_path(spark, "retraining")
    activity = read_table(spark, sf_dir, "activity")
    ledger = Ledger(f"{output_dir}/ledger", activity)
    ledger.merge(read_table(spark, sf_dir, "activity_feed"))
    old_features, new_features = (
        latest_features(df).select("customer_id", "row_id", *BEHAVIOUR_INPUTS, LABEL)
        for df in (activity, materialize(ledger.rows().select(activity.columns)))
    )
    comparison = selection.run_champion_challenger(
        old_features, new_features, "customer_id", BEHAVIOUR_INPUTS, output_dir, learner
    )
    return comparison.select(
        "customer_id",
        "row_id",
        "label",
        "probability_v1",
        "probability_v2",
        "serving_version",
        "served_probability",
    )
