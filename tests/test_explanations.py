import math
from collections import defaultdict

import numpy as np
import pytest
from holdfast.ml.training import Holdout
from holdfast.ml.validation import compute_permutation_importance
from holdfast.plans.common_sql import ACCOUNT_INPUTS
from tests.planted import FEATURE_COLUMNS, FAST_LEARNERS, make_synthetic_churn_df
from tests.support import (
    area_under_roc,
    large_table_settings,
    assert_same_rows,
    configured,
)


@pytest.fixture(scope="module")
def planted(spark):
    holdout = Holdout.of(make_synthetic_churn_df(spark), "id")
    return holdout, holdout.fit(FAST_LEARNERS[0])


def fit_reference_ridge(z, y, weights, alpha):
    """Fit weighted ridge via augmented least squares; return coefficients, then the intercept."""
    sqrt_weights, d = np.sqrt(weights), z.shape[1]
    design = np.vstack(
        [
            np.c_[z, np.ones(len(z))] * sqrt_weights[:, None],
            np.eye(d, d + 1) * alpha**0.5,
        ]
    )
    return np.linalg.lstsq(design, np.r_[y * sqrt_weights, np.zeros(d)])[0]


def fit_reference_surrogates(perturbations):
    samples_by_account = defaultdict(list)
    for _, account_id, changed, probability in perturbations:
        if None not in (account_id, changed, probability) and 0 <= probability <= 1:
            unchanged = [name not in changed for name in ACCOUNT_INPUTS]
            samples_by_account[account_id].append([*unchanged, probability])
    for account_id, samples in samples_by_account.items():
        z = np.array(samples)[:, :-1]
        y = np.array(samples)[:, -1]
        weights = np.exp(-(1 - z).sum(axis=1) / 15.75)
        initial_coefs = fit_reference_ridge(z, y, weights, 0.01)
        top_features = sorted(
            range(14), key=lambda i: (-round(abs(initial_coefs[i]), 9), i)
        )[:10]
        *coefs, intercept = fit_reference_ridge(z[:, top_features], y, weights, 1.0)
        ss_residual = weights @ (y - intercept - z[:, top_features] @ coefs) ** 2
        ss_total = weights @ (y - np.average(y, weights=weights)) ** 2
        r2 = 1 - ss_residual / ss_total if len(set(y)) > 1 else None
        ranked = sorted(
            zip(top_features, coefs),
            key=lambda pair: (-round(abs(pair[1]), 9), pair[0]),
        )
        for rank, (i, coef) in enumerate(ranked, 1):
            yield account_id, rank, ACCOUNT_INPUTS[i], coef, intercept, r2


def test_permuting_informative_feature_drops_auc_to_chance(spark, planted):
    holdout, model = planted
    importances = compute_permutation_importance(model, holdout.test).collect()
    predictions = holdout.predict(model).toPandas()
    [top_row] = [row for row in importances if row.rank == 1]
    assert (top_row.feature, top_row.n_test) == ("x3", len(predictions))
    assert top_row.base_auc == pytest.approx(
        area_under_roc(predictions.label, predictions.probability)
    )
    assert math.isclose(top_row.shuffled_auc, 0.5, abs_tol=0.08)
    with configured(spark, large_table_settings(20)):
        assert_same_rows(
            compute_permutation_importance(model, holdout.test).collect(), importances
        )


def test_importance_is_undefined_without_both_classes(planted):
    holdout, model = planted
    rows = (
        compute_permutation_importance(model, holdout.test.where("churn = 0"))
        .orderBy("rank")
        .collect()
    )
    assert [(row.feature, row.importance) for row in rows] == [
        (name, None) for name in FEATURE_COLUMNS
    ]
