import hashlib
import inspect
import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from holdfast.functions.hashing import is_held_out
from holdfast.ml import classifiers, selection, validation
from holdfast.ml.classifiers import ChurnModel, get_learner
from holdfast.ml.forecast import forecast_inactivity
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.training import Holdout
from holdfast.plans import features_sql, models, preparation_sql
from holdfast.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.planted import FEATURE_COLUMNS, FAST_LEARNERS, make_synthetic_churn_df
from tests.support import area_under_roc, assert_same_rows, failing_once, run_sql

FAST_BOOSTED = FAST_LEARNERS[0]


def predict_probabilities(holdout, model):
    return holdout.predict(model).select("id", "probability").collect()


def test_get_learner_looks_up_by_name():
    assert get_learner("Forest").params["numTrees"] == 100
    with pytest.raises(ValueError, match="Unknown model type"):
        get_learner("perceptron")


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_model_learns_synthetic_signal_and_round_trips(spark, tmp_path, learner):
    holdout = Holdout.of(make_synthetic_churn_df(spark), "id")
    model = holdout.fit(learner)
    predictions = holdout.predict(model).toPandas()
    assert (predictions.label == predictions.prediction).mean() > 0.97
    assert predictions.probability.between(0, 1).all()

    assert not ChurnModel.is_saved(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    assert_same_rows(
        predict_probabilities(holdout, loaded_model),
        predict_probabilities(holdout, model),
    )


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    churn_df = make_synthetic_churn_df(spark).withColumn(
        "x3", F.expr("if(churn = 1, 'b', 'c')")
    )
    old_holdout, new_holdout = (
        Holdout.of(df, "id") for df in (churn_df, churn_df.replace("c", "a"))
    )
    old_model = old_holdout.fit(FAST_BOOSTED)
    new_model = new_holdout.fit(FAST_BOOSTED)
    old_model.save(str(tmp_path))
    for target, attr_name in ((Preprocessor, "save"), (classifiers, "write_json")):
        with failing_once(target, attr_name, on_call=1, after=True):
            new_model.save(str(tmp_path))
        loaded_model = ChurnModel.load(spark, str(tmp_path))
        assert_same_rows(
            predict_probabilities(old_holdout, loaded_model),
            predict_probabilities(old_holdout, old_model),
        )
    new_model.save(str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    assert_same_rows(
        predict_probabilities(new_holdout, loaded_model),
        predict_probabilities(new_holdout, new_model),
    )


def test_tuning_selects_depth_that_captures_feature_interaction(spark, tmp_path):
    churn_df = make_synthetic_churn_df(spark).withColumn(
        "churn", F.expr("int(x3 > 0.5 AND x4 > 0.5)")
    )
    param_grid = [(2, 30), (1, 30), (2, 10)]
    trials = selection.tune_boosting(
        Holdout.of(churn_df, "id"), param_grid, str(tmp_path), FAST_BOOSTED
    )
    stump, low_learning_rate, best = trials.collect()
    assert [row.chosen for row in (stump, low_learning_rate, best)] == [
        False,
        False,
        True,
    ]
    assert (
        stump.validation_log_loss
        > low_learning_rate.validation_log_loss
        > best.validation_log_loss
    )
    assert low_learning_rate.test_log_loss is None

    digests = [hashlib.md5(f"42:{i}".encode()).hexdigest() for i in range(3000)]
    split_counts = Counter(
        (digest < "33333334") + (digest < "66666667") for digest in digests
    )
    assert (best.n_fit, best.n_validation, best.n_test) == (
        split_counts[0],
        split_counts[1],
        split_counts[2],
    )
    report = json.loads((tmp_path / "boosted_metrics.json").read_text())
    assert report["accuracy"] == best.test_accuracy > 0.97
    assert (
        ChurnModel.load(spark, str(tmp_path / "boosted")).learner.params["maxDepth"]
        == 2
    )


@pytest.mark.parametrize(
    ("old_label", "serving"), [("int(x4 > 0.75)", 2), ("churn", 1)]
)
def test_challenger_is_promoted_only_if_strictly_better(
    spark, tmp_path, old_label, serving
):
    new_df = make_synthetic_churn_df(spark)
    old_df = new_df.withColumn("churn", F.expr(old_label))
    comparison = selection.run_champion_challenger(
        old_df, new_df, "id", FEATURE_COLUMNS, str(tmp_path), FAST_BOOSTED
    ).toPandas()
    assert len(comparison) == new_df.where(is_held_out("id")).count()
    assert set(comparison.serving_version) == {serving}
    assert comparison.served_probability.equals(comparison[f"probability_v{serving}"])
    assert (
        json.loads((tmp_path / "decision.json").read_text())["serving_version"]
        == serving
    )
    assert all(
        ChurnModel.is_saved(spark, str(tmp_path / v / "boosted")) for v in ("v1", "v2")
    )


def test_log_loss_is_clipped_for_confident_misclassifications(spark):
    churn_df = make_synthetic_churn_df(spark).withColumn("x3", F.col("churn"))
    flipped_df = churn_df.withColumn("churn", 1 - F.col("churn"))
    holdout = Holdout(churn_df, flipped_df, Preprocessor.fit(churn_df, "id"))
    with patch.object(GBTClassificationModel, "treeWeights", [50.0]):
        [row] = validation.compute_learning_curve(
            holdout, FAST_BOOSTED.with_params(maxIter=1)
        ).collect()
    assert row.test_log_loss == pytest.approx(-math.log(1e-15))


def test_fit_is_independent_of_test_labels_and_partitioning(spark):
    churn_df = make_synthetic_churn_df(spark)
    flipped_label = F.when(is_held_out("id"), 1 - F.col("churn")).otherwise(
        F.col("churn")
    )
    holdout = Holdout.of(churn_df, "id")
    altered_holdout = Holdout.of(
        churn_df.withColumn("churn", flipped_label).repartition(3), "id"
    )
    expected = predict_probabilities(holdout, holdout.fit(FAST_BOOSTED))
    assert_same_rows(
        predict_probabilities(altered_holdout, altered_holdout.fit(FAST_BOOSTED)),
        expected,
    )


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_fit_handles_single_class_training_data(spark, learner):
    holdout = Holdout.of(make_synthetic_churn_df(spark).where("churn = 0"), "id")
    assert {
        row.prediction for row in holdout.predict(holdout.fit(learner)).collect()
    } == {0}
    assert validation.fit_logistic_baseline(holdout).isEmpty()


def test_training_without_labelled_rows_raises(spark, empty_tables):
    with pytest.raises(ValueError, match="no labelled rows"):
        models.train_boosted_trees(spark, empty_tables)


@pytest.mark.parametrize(
    ("job", "name", "min_area"),
    [
        (models.train_boosted_trees, "boosted", 0.85),
        (models.train_random_forest, "forest", 0.83),
    ],
)
def test_default_models_beat_majority_class_baseline(
    spark, small_tables, tmp_path, job, name, min_area
):
    predictions = job(spark, small_tables, str(tmp_path)).toPandas()
    _, matrix = run_sql(small_tables, preparation_sql.CHURN_DESIGN_MATRIX)
    test_rows = [
        (row_id, label) for row_id, split, _, label in matrix if split == "test"
    ]
    assert sorted(zip(predictions.row_id, predictions.label)) == sorted(test_rows)
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert area_under_roc(predictions.label, predictions.probability) >= min_area
    baseline_accuracy = predictions.label.value_counts(normalize=True).max()
    assert (predictions.label == predictions.prediction).mean() > baseline_accuracy
    assert ChurnModel.load(spark, str(tmp_path / name)).classifier.getNumTrees == 100


def test_evaluation_matches_written_reports(spark, medium_tables, tmp_path):
    rows = models.evaluate_models(spark, medium_tables, str(tmp_path)).collect()
    assert [row[:2] for row in rows] == [
        (m, c) for m in ("boosted", "forest") for c in (0, 1)
    ]
    baseline_accuracy = max(row.support for row in rows) / (
        sum(row.support for row in rows) / 2
    )
    for row in rows:
        report = json.loads((tmp_path / f"{row.model_type}_metrics.json").read_text())
        confusion_matrix = json.loads(
            (tmp_path / f"{row.model_type}_confusion_matrix.json").read_text()
        )
        assert [c["n"] for c in confusion_matrix if c["actual"] == row.actual] == list(
            row[3:5]
        )
        assert row.predicted_0 + row.predicted_1 == row.support
        class_metrics = list(report[f"{row.actual}.0"].values())
        assert class_metrics == [row.precision, row.recall, row.f1, row.support]
        assert report["accuracy"] == row.accuracy >= baseline_accuracy + 0.05
        loaded_model = ChurnModel.load(spark, str(tmp_path / row.model_type))
        assert loaded_model.learner == get_learner(row.model_type)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_all_unlabelled_accounts_are_scored(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    accounts = (
        read_table(spark, tables_dir, "account_profiles")
        .where("churn IS NULL")
        .toPandas()
    )
    scores = models.score_new_accounts(spark, tables_dir).toPandas().merge(accounts)
    assert len(scores) == len(accounts)
    assert scores.probability.between(0, 1).all()
    late_payers = scores[scores.payment_delay > 15]
    prompt_payers = scores[scores.payment_delay < 10]
    assert late_payers.probability.mean() - prompt_payers.probability.mean() >= 0.4


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_logistic_baseline_matches_newton_method_solution(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    columns, rows = run_sql(tables_dir, preparation_sql.SPLIT_AND_SCALE)
    train = np.array([row[2:] for row in rows if row[1] == "train"])
    x = np.c_[train[:, :-1], np.ones(len(train))]
    y = train[:, -1]
    ridge = np.diag([0.01] * 14 + [0])
    weights = np.zeros(15)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    coefficients = models.logistic_baseline(spark, tables_dir).collect()
    assert [row.term for row in coefficients] == [name for name, _ in columns[2:-1]] + [
        "intercept"
    ]
    assert [row.odds_ratio for row in coefficients] == pytest.approx(
        np.exp(weights), rel=1e-6
    )
    assert coefficients[0].n_train == len(y)
    assert coefficients[0].train_log_loss == pytest.approx(
        -np.log(np.where(y, p, 1 - p)).mean()
    )


def test_learning_curve_matches_loss_of_model_with_fewer_iterations(spark):
    holdout = Holdout.of(make_synthetic_churn_df(spark), "id")
    curve = validation.compute_learning_curve(holdout, FAST_BOOSTED).collect()
    predictions = holdout.predict(
        holdout.fit(FAST_BOOSTED.with_params(maxIter=2))
    ).toPandas()
    loss = -np.log(
        np.where(
            predictions.label, predictions.probability, 1 - predictions.probability
        )
    ).mean()
    assert (curve[1].round_no, curve[1].n_test) == (2, len(predictions))
    assert curve[1].test_log_loss == pytest.approx(loss)


def test_learning_curve_flags_best_iteration(spark, medium_tables):
    curve = models.boosting_learning_curve(spark, medium_tables).toPandas()
    assert list(curve.round_no) == list(range(1, 101))
    assert curve.train_log_loss.iloc[-1] < curve.train_log_loss.iloc[0]
    assert list(curve[curve.best].test_log_loss) == [curve.test_log_loss.min()]
    assert curve.test_log_loss.min() < 0.5


def test_cross_validation_tests_each_customer_once_per_learner(spark, medium_tables):
    folds = models.cross_validate_models(spark, medium_tables).toPandas()
    _, customers = run_sql(medium_tables, features_sql.LATEST_CUSTOMER_FEATURES)
    fold_label_counts = Counter(
        (int(hashlib.md5(f"42:{row[2]}".encode()).hexdigest()[:8], 16) % 5, row[-1])
        for row in customers
    )
    assert len(folds) == 10
    for row in folds.itertuples():
        assert row.n_churned == fold_label_counts[row.fold, 1]
        assert (
            row.n_test
            == fold_label_counts[row.fold, 0] + fold_label_counts[row.fold, 1]
        )
    mean_metrics = folds.groupby("model_type")[["accuracy", "f1"]].mean()
    assert mean_metrics.accuracy.min() >= 0.78
    assert list(folds[folds.chosen].model_type) == [mean_metrics.f1.idxmax()] * 5


def test_row_level_split_leakage_inflates_accuracy(spark, tmp_path):
    # Labels are random per customer, so the model cannot generalise to unseen customers.
    rng = random.Random(0)
    labels = {f"C{i}": rng.randint(0, 1) for i in range(150)} | {
        "": 1,
        None: 1,
        "odd": 9,
    }
    rows = [
        (i, customer, None, None, math.nan, None, labels[customer])
        for i, customer in enumerate(list(labels) * 20)
    ]
    tables = write_tables(tmp_path, {"activity": rows})
    unseen, seen = sorted(models.split_leakage_effect(spark, tables).collect())
    assert unseen.n_test + seen.n_test <= 151
    assert seen.accuracy > 0.9 > 0.75 > unseen.accuracy


def test_forecast_covers_active_customers_and_ranks_by_inactivity_risk(
    spark, medium_tables
):
    forecast = models.forecast_churn_window(spark, medium_tables).toPandas()
    _, outcomes = run_sql(
        medium_tables,
        """SELECT customer_id, (NOT bool_or(date >= '2024-01-01' AND date < '2024-02-29'))::INT
        FROM activity WHERE customer_id IS NOT NULL GROUP BY customer_id
        HAVING bool_or(date >= '2023-11-03' AND date < '2024-01-01')""",
    )
    assert sorted(zip(forecast.customer_id, forecast.silent)) == sorted(outcomes)
    assert area_under_roc(forecast.silent, forecast.probability) >= 0.6


def test_forecast_does_not_leak_labels_or_future_data(spark, small_tables):
    def collect_scores(df, train_cutoff=datetime(2023, 11, 1)):
        prediction_cutoff = datetime(2024, 1, 1)
        horizon = timedelta(days=59)
        result = forecast_inactivity(
            df, train_cutoff, prediction_cutoff, horizon, FAST_BOOSTED
        )
        return result.select("customer_id", "probability").collect()

    activity = read_table(spark, small_tables, "activity")
    masked_df = activity.where("year(date) < 2024").withColumn("churn", F.lit(0))
    assert_same_rows(collect_scores(masked_df), collect_scores(activity))
    with pytest.raises(ValueError):
        collect_scores(activity, train_cutoff=datetime(2023, 12, 1))
