"""Tests that trees trained on binned blocks match those trained by MLlib estimators."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.ml import binned, boosting, histograms, selection, validation
from holdfast.ml.classifiers import BOOSTED, FOREST, LEARNERS, ChurnModel, Learner
from holdfast.ml.training import Holdout
from holdfast.plans import models
from holdfast.settings import BINNED_ROWS_KEY
from tests.planted import FEATURE_COLUMNS, make_synthetic_churn_df
from tests.support import (
    area_under_roc,
    assert_same_rows,
    configured,
    get_physical_plan,
)

SMALL_BOOSTED = BOOSTED.with_params(maxIter=5, maxDepth=3)
TINY_BOOSTED = BOOSTED.with_params(maxIter=2, maxDepth=2)
TINY_LEARNERS = [TINY_BOOSTED, FOREST.with_params(numTrees=3, maxDepth=2)]


@contextmanager
def on_bins(spark):
    """Force multi-task, multi-block binned training on small tables and fail on row-based fits."""
    with (
        configured(spark, {BINNED_ROWS_KEY: 1}),
        patch.object(binned, "_BLOCK_ROWS", 500),
        patch.multiple(boosting, _ROUNDS_PER_CHECKPOINT=2, MIN_TASK_ROWS=1000),
        patch("holdfast.ml.forest.MIN_TASK_ROWS", 1000),
        patch.object(
            Learner, "fit", side_effect=AssertionError("fitted on row objects")
        ),
    ):
        yield


@pytest.fixture(scope="module")
def noisy(spark):
    label = F.expr("int(x3 + x4 * x5 + pmod(xxhash64(id), 1000) / 1e3 > 1.3)")
    df = make_synthetic_churn_df(spark).withColumns(
        {"x0": F.lit(1.0), "x4": F.round("x4", 1)}
    )
    return Holdout.of(df.withColumn("churn", label), "id")


def predict_probabilities(holdout, model):
    return holdout.predict(model).select("id", "probability").collect()


def test_binned_boosting_matches_mllib_and_unpersists_blocks(spark, noisy, tmp_path):
    mllib_model = noisy.fit(SMALL_BOOSTED)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with on_bins(spark):
        noisy.fit(SMALL_BOOSTED).save(str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    model = ChurnModel.load(spark, str(tmp_path))
    assert_same_rows(
        predict_probabilities(noisy, model), predict_probabilities(noisy, mllib_model)
    )
    importances = [
        m.classifier.featureImportances.toArray() for m in (model, mllib_model)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_unsupported_params_fall_back_to_mllib():
    assert BOOSTED.suits_bins()
    for params in (
        {"subsamplingRate": 0.5},
        {"maxBins": 300},
        {"maxDepth": 0},
        {"maxDepth": 20},
    ):
        assert not BOOSTED.with_params(**params).suits_bins()


def test_binned_forest_predictions_are_close_to_mllib(spark, noisy, tmp_path):
    learner = FOREST.with_params(maxDepth=7)
    expected = noisy.predict(noisy.fit(learner)).orderBy("id").toPandas()
    # A single forest's probabilities are noisy, so average the reference over several seeds.
    seeded_models = ChurnModel.fit_each(
        noisy.train,
        noisy.preprocessor,
        [learner.with_params(seed=seed) for seed in range(4)],
    )
    predictions = [
        expected,
        *(noisy.predict(m).orderBy("id").toPandas() for m in seeded_models),
    ]
    mean_probability = sum(pdf.probability for pdf in predictions) / len(predictions)
    with on_bins(spark):
        noisy.fit(learner).save(str(tmp_path))
    model = ChurnModel.load(spark, str(tmp_path))
    actual = noisy.predict(model).orderBy("id").toPandas()
    assert model.classifier.getNumTrees == 100
    assert max(tree.depth for tree in model.classifier.trees) == 7
    assert (actual.probability - mean_probability).abs().mean() < 0.03
    aucs = [area_under_roc(pdf.label, pdf.probability) for pdf in (actual, expected)]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.01)


def test_bootstrap_sample_is_consistent_across_tree_levels():
    rng = np.random.default_rng(0)
    block = np.vstack(
        [rng.integers(0, 8, (3, 50_000)), rng.integers(0, 2, 50_000)]
    ).astype("u1")
    levels = [
        (rng.integers(0, 3, 2**d), rng.integers(0, 7, 2**d).astype("u1"))
        for d in range(9)
    ]
    nodes = np.zeros(50_000, int)
    for split_features, thresholds in levels:
        nodes = 2 * nodes + (
            block[split_features[nodes], np.arange(50_000)] > thresholds[nodes]
        )
    assert (histograms.route_to_nodes(block, levels) == nodes).all()

    def build_histogram(depth):
        candidate_features = np.tile([2, 0], (2**depth, 1))
        bootstrap_rng = np.random.default_rng(1)
        return histograms.build_class_histogram(
            [block], levels[:depth], candidate_features, 8, bootstrap_rng
        ).sum(axis=1)

    assert (build_histogram(0) == build_histogram(9)).all()
    assert build_histogram(0)[:, 0].sum() == pytest.approx(50_000, rel=0.02)


def test_binned_learning_curve_ends_at_final_model_loss(spark, noisy):
    predictions = noisy.predict(noisy.fit(SMALL_BOOSTED)).toPandas()
    loss = -np.log(
        np.where(
            predictions.label, predictions.probability, 1 - predictions.probability
        )
    ).mean()
    with on_bins(spark):
        curve = validation.compute_learning_curve(noisy, SMALL_BOOSTED).collect()
    assert [row.round_no for row in curve] == [1, 2, 3, 4, 5]
    assert curve[-1].test_log_loss == pytest.approx(loss, rel=1e-9)


def test_large_activity_table_uses_binned_boosting(spark, awkward_tables, tmp_path):
    with on_bins(spark), patch.dict(LEARNERS, boosted=TINY_BOOSTED):
        predictions = models.train_boosted_trees(
            spark, awkward_tables, str(tmp_path)
        ).toPandas()
    assert len(predictions) and predictions.probability.between(0, 1).all()
    assert ChurnModel.load(spark, str(tmp_path / "boosted")).classifier.treeWeights == [
        1,
        0.3,
    ]


def test_cross_validation_uses_binned_training_for_large_folds(spark):
    with on_bins(spark):
        folds_df = validation.cross_validate(
            make_synthetic_churn_df(spark), "id", FEATURE_COLUMNS, TINY_LEARNERS, 2
        )
    best_metrics = folds_df.where("chosen").toPandas()
    assert best_metrics.n_test.sum() == 3000
    assert best_metrics.accuracy.min() > 0.97


def test_binned_model_comparison_handles_single_class(spark):
    holdout = Holdout.of(make_synthetic_churn_df(spark).where("churn = 0"), "id")
    with on_bins(spark):
        counts = holdout.compare(TINY_LEARNERS).collect()
    assert counts == [
        (name, 0, 0, 0, holdout.test.count()) for name in ("boosted", "forest")
    ]


def test_hyperparameter_tuning_reuses_binned_blocks(spark, tmp_path):
    df = make_synthetic_churn_df(spark).withColumn(
        "churn", F.expr("int(x3 > 0.5 AND x4 > 0.5)")
    )
    holdout = Holdout.of(df, "id")
    param_grid = [(1, 30), (2, 30)]
    with on_bins(spark), patch(
        "holdfast.ml.classifiers.binned", wraps=binned.binned
    ) as binning_spy:
        trials_df = selection.tune_boosting(
            holdout, param_grid, str(tmp_path), TINY_BOOSTED
        )
    assert [row.max_depth for row in trials_df.collect() if row.chosen] == [2]
    # Binning runs once for all trials and once for the refit.
    assert binning_spy.call_count == 2


def test_bundling_low_cardinality_features_keeps_histograms_exact():
    rng = np.random.default_rng(0)
    bin_counts = [256, 2, 256, 5, 1, 40, 3]
    assert len(histograms.bundle_features(bin_counts, 1)) == 2
    block = np.vstack(
        [rng.integers(0, n_bins, 5000) for n_bins in (*bin_counts, 2)]
    ).astype("u1")
    margins = rng.normal(size=5000)
    signs = 2.0 * block[-1] - 1
    values = 1 + 4j * signs / (1 + np.exp(2 * signs * margins))
    levels = [
        (np.full(2**d, d % 2 * 2), rng.integers(0, 256, 2**d, "u1")) for d in range(9)
    ]
    for depth in (0, 3, 9):
        nodes = histograms.route_to_nodes(block, levels[:depth])
        node_mask = np.arange(2**depth) % 2 == 0
        expected = np.zeros((2**depth, len(bin_counts), 256), complex)
        for feature in range(len(bin_counts)):
            np.add.at(expected, (nodes, feature, block[feature]), values)
        [actual] = histograms.residual_histogram(
            [(block, margins)], levels[:depth], node_mask, bin_counts
        )
        np.testing.assert_allclose(actual, expected[node_mask], rtol=1e-12)


def test_training_hashes_ids_only_when_materializing_features(
    spark, awkward_tables, tmp_path
):
    with patch.dict(LEARNERS, boosted=TINY_BOOSTED):
        predictions_df = models.train_boosted_trees(
            spark, awkward_tables, str(tmp_path)
        )
    assert "md5" not in get_physical_plan(predictions_df)
    assert "split" not in spark.read.parquet(str(tmp_path / "set_aside")).columns
    assert (
        len(ChurnModel.load(spark, str(tmp_path / "boosted")).preprocessor.inputs) == 14
    )
