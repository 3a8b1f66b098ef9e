from unittest.mock import patch

from holdfast.ml import selection
from holdfast.ml.classifiers import BOOSTED
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.training import Holdout
from tests.planted import make_synthetic_churn_df


def test_tuning_reuses_preprocessed_data_across_trials(spark, tmp_path):
    holdout = Holdout.of(make_synthetic_churn_df(spark), "id")
    param_grid = [(1, 10), (1, 30), (2, 30)]
    learner = BOOSTED.with_params(maxIter=2)
    with_features = Preprocessor.with_features
    with patch.object(
        Preprocessor, "with_features", autospec=True, side_effect=with_features
    ) as spy:
        trials = selection.tune_boosting(
            holdout, param_grid, str(tmp_path), learner
        ).collect()
    # One call each for the fit, validation, refit and test sets.
    assert spy.call_count == 4
    assert [row.n_fit + row.n_validation + row.n_test for row in trials] == [3000] * 3
    assert trials[1].validation_log_loss < trials[0].validation_log_loss
