"""Model selection: hyperparameter tuning and champion/challenger evaluation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions import measures
from holdfast.functions.hashing import TEST_FRACTION, is_held_out
from holdfast.ml.classifiers import BOOSTED, ChurnModel, Learner
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.splits import LABEL, labelled
from holdfast.ml.training import Holdout, save_model_with_metrics
from holdfast.sources.files import write_json
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_table

_TUNING_SCHEMA = (
    "max_depth int, rate_pct int, n_fit bigint, n_validation bigint, n_test bigint, "
    "validation_log_loss double, chosen boolean, "
    "test_log_loss double, test_accuracy double, test_f1 double"
)


def tune_boosting(
    holdout: Holdout,
    param_grid: Sequence[tuple[int, int]],
    folder: str,
    learner: Learner = BOOSTED,
) -> DataFrame:
    """Search (tree depth, learning rate in percent) pairs; refit, evaluate and save the best model.

    A quarter of the training set is held out to compare candidates by log loss. Ties go to the
    lower depth, then the lower rate. The test set is used only to evaluate the refitted model.
    """
    param_grid = sorted(set(param_grid))
    learners = [
        learner.with_params(maxDepth=depth, stepSize=pct / 100)
        for depth, pct in param_grid
    ]
    is_validation = is_held_out(holdout.preprocessor.id_column, 2 * TEST_FRACTION)
    train_df = holdout.train.where(~is_validation)
    validation_df = holdout.train.where(is_validation)
    models = ChurnModel.fit_each(train_df, holdout.preprocessor, learners)

    spark = validation_df.sparkSession
    prepared_df = materialize(
        holdout.preprocessor.with_features(validation_df).select("features", LABEL)
    )
    scored = [model.score_prepared(prepared_df) for model in models]
    trials = run_concurrently(
        spark, [partial(_evaluate_predictions, df) for df in scored]
    )
    best_index = min(range(len(trials)), key=lambda i: trials[i].log_loss or 0.0)
    best_model = holdout.fit(learners[best_index])
    test_metrics = _evaluate_predictions(best_model.score(holdout.test))
    save_model_with_metrics(best_model, _get_confusion_counts(test_metrics), folder)

    split_sizes = train_df.count(), trials[0].n, test_metrics.n
    test_values = {
        True: (test_metrics.log_loss, test_metrics.accuracy, test_metrics.f1),
        False: (None,) * 3,
    }
    rows = [
        (
            *param_grid[i],
            *split_sizes,
            trial.log_loss,
            i == best_index,
            *test_values[i == best_index],
        )
        for i, trial in enumerate(trials)
    ]
    return create_local_table(spark, _TUNING_SCHEMA, rows)


def run_champion_challenger(
    old_df: DataFrame,
    new_df: DataFrame,
    id_column: str,
    inputs: Sequence[str],
    folder: str,
    learner: Learner = BOOSTED,
) -> DataFrame:
    """Serve a champion fitted on ``old_df``, and promote a challenger fitted on ``new_df`` if better.

    Both are compared by F1 on the ``new_df`` rows whose ids neither was trained on. The models are
    saved under ``v1`` and ``v2``, the result in ``decision.json``, and the selected model under
    ``serving``, which is replaced atomically, so an interrupted run never leaves a mix of the two.

    Returns:
        The test rows with their ``label``, ``probability_v1``, ``probability_v2``,
        ``serving_version`` and the ``served_probability`` of the model reloaded from ``serving``.
    """
    spark = old_df.sparkSession
    held_out = is_held_out(id_column)
    serving_path = f"{folder}/serving"
    old_df, new_df = (materialize(labelled(df)) for df in (old_df, new_df))

    def fit_model(df: DataFrame) -> ChurnModel:
        train_df = df.where(~held_out)
        return ChurnModel.fit(
            train_df, Preprocessor.fit(train_df, id_column, inputs), learner
        )

    models = run_concurrently(
        spark, [partial(fit_model, df) for df in (old_df, new_df)]
    )
    if not ChurnModel.is_saved(spark, serving_path):
        models[0].save(serving_path)

    test_df = new_df.where(held_out)
    evaluations = [_evaluate_predictions(model.score(test_df)) for model in models]
    for version, (model, metrics) in enumerate(zip(models, evaluations), 1):
        save_model_with_metrics(
            model, _get_confusion_counts(metrics), f"{folder}/v{version}"
        )
    best_version = 2 if evaluations[1].f1 > evaluations[0].f1 else 1
    decision = {
        "f1_v1": evaluations[0].f1,
        "f1_v2": evaluations[1].f1,
        "serving_version": best_version,
    }
    write_json(spark, f"{folder}/decision.json", decision)
    models[best_version - 1].save(serving_path)

    probability_columns = "probability_v1", "probability_v2", "served_probability"
    for name, model in zip(
        probability_columns, [*models, ChurnModel.load(spark, serving_path)]
    ):
        test_df = (
            model.score(test_df)
            .withColumnRenamed("probability", name)
            .drop("prediction")
        )
    return test_df.withColumns(
        {"label": F.col(LABEL).cast("int"), "serving_version": F.lit(best_version)}
    )


def _evaluate_predictions(scored: DataFrame) -> Row:
    """Compute confusion counts, ``n``, ``log_loss``, ``accuracy`` and ``f1`` against the labels."""
    true_class_probability = F.expr(f"if({LABEL} = 1, probability, 1 - probability)")
    loss = F.avg(measures.log_loss(true_class_probability)).alias("log_loss")
    counts = scored.agg(*measures.outcome_counts(LABEL), loss)
    return counts.withColumns(
        {
            "n": measures.total_count(),
            "accuracy": measures.accuracy(),
            "f1": measures.churn_f1(),
        }
    ).first()


def _get_confusion_counts(metrics: Row) -> list[int]:
    return [metrics[name] for name in measures.OUTCOMES]
