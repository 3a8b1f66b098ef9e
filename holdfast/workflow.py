"""End-to-end model training, evaluation and explanation from CSV exports or a labelled table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.numeric import named
from holdfast.ml.classifiers import ChurnModel, Learner, fit_classifiers, get_learner
from holdfast.ml.explain import QuartileProfile, explain
from holdfast.ml.preparation import Preprocessor, Scaler
from holdfast.ml.splits import (
    sample_rows,
    labelled,
    set_aside,
    with_exact_split,
    with_split,
)
from holdfast.ml.training import Holdout, save_model_with_metrics
from holdfast.operators.features import MODEL_INPUTS, MODEL_SCHEMA, model_features
from holdfast.operators.metrics import confusion_counts
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources import exports
from holdfast.sources.datasets import read_csv, write_csv
from holdfast.sources.exports import DEFAULT_DIALECT, Dialect
from holdfast.sources.files import is_within_folder
from holdfast.sources.scratch import materialize, save_table

EXAMPLE_ID = "example_id"
# Reserved column names: training adds these, so the input table must not use them.
_ADDED_COLUMNS = {EXAMPLE_ID, "split", "features", "label", "probability", "prediction"}


def validate_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> tuple[DataFrame, DataFrame]:
    """Return the exports' typed rows and rejected lines, writing the latter to ``quarantine``."""
    if is_within_folder(spark, output_dir, input_dir):
        raise ValueError("The output folder must not lie in the folder of exports")
    lines = exports.read_exports(spark, input_dir, dialect)
    return exports.accepted(lines), save_table(
        exports.rejected(lines), f"{output_dir}/quarantine"
    )


def export_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Build features from CSV exports, write them to ``feature_dataset`` as CSV and read them back.

    Invalid lines are written to ``quarantine``. Rerunning overwrites both outputs.
    """
    activity, _ = validate_exports(spark, input_dir, output_dir, dialect)
    write_csv(model_features(activity, settings), f"{output_dir}/feature_dataset")
    return read_csv(spark, f"{output_dir}/feature_dataset", MODEL_SCHEMA)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_type: str | Learner = "boosted",
    settings: FeatureSettings = DEFAULT_SETTINGS,
    dialect: Dialect = DEFAULT_DIALECT,
    explained_rows: int = 1,
) -> DataFrame:
    """Run the full pipeline and return predictions for the test set.

    In addition to the outputs of :func:`export_features`, this writes the model with its encoders,
    imputer and scaler, its report and confusion matrix, the ``predictions``, and ``explanations``
    for a random sample of test rows. ``top_feature`` is set on the sampled rows only.
    """
    learner = get_learner(model_type) if isinstance(model_type, str) else model_type
    activity, _ = validate_exports(spark, input_dir, output_dir, dialect)
    features = materialize(with_split(model_features(activity, settings), "row_id"))
    holdout = Holdout.marked(features, "row_id", MODEL_INPUTS)
    (predictions, explanations), _ = run_concurrently(
        spark,
        [
            lambda: _train(
                holdout, learner, output_dir, explained_rows, ["customer_id"]
            ),
            lambda: write_csv(features.drop("split"), f"{output_dir}/feature_dataset"),
        ],
    )
    top_features = explanations.where("rank = 1").select(
        "row_id", F.col("feature").alias("top_feature")
    )
    return predictions.join(top_features, "row_id", "left")


def train_on_table(
    df: DataFrame,
    output_dir: str,
    model_type: str | Learner = "boosted",
    explained_rows: int = 1,
) -> DataFrame:
    """Train, evaluate and explain a model on any table with a ``churn`` column.

    All other columns are features and keep their names. No ID column is required: rows are assigned
    IDs on read and saved as ``examples``, and a random 20% (rounded up) is held out for testing.
    Rows without a 0 or 1 label are written to ``set_aside``. Other outputs match :func:`run`.

    Returns:
        The labelled rows with their ``example_id`` and ``split``. Test rows also have
        ``probability`` and ``prediction``, and explained rows have ``top_features``.
    """
    learner = get_learner(model_type) if isinstance(model_type, str) else model_type
    if conflicts := _ADDED_COLUMNS & {name.lower() for name in df.columns}:
        raise ValueError(
            f"Rename these columns, which training adds: {', '.join(sorted(conflicts))}"
        )
    save_table(set_aside(df), f"{output_dir}/set_aside")
    labelled_with_ids = labelled(df).withColumn(
        EXAMPLE_ID, F.monotonically_increasing_id()
    )
    examples = save_table(labelled_with_ids, f"{output_dir}/examples")

    split_examples = with_exact_split(examples, EXAMPLE_ID)
    train, test = (
        split_examples.where(F.col("split") == split) for split in ("train", "test")
    )
    holdout = Holdout(train, test, Preprocessor.fit(examples, EXAMPLE_ID))
    predictions, explanations = _train(holdout, learner, output_dir, explained_rows)

    ranked = F.sort_array(F.collect_list(F.struct("rank", "feature")))
    top_features = explanations.groupBy(EXAMPLE_ID).agg(
        ranked["feature"].alias("top_features")
    )
    scored_examples = split_examples.join(predictions.drop("label"), EXAMPLE_ID, "left")
    return scored_examples.join(top_features, EXAMPLE_ID, "left")


def _train(
    holdout: Holdout,
    learner: Learner,
    output_dir: str,
    explained_rows: int,
    shown: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a model, then write and return its ``predictions`` and ``explanations``."""
    id_column = holdout.preprocessor.id_column
    feature_columns = holdout.preprocessor.inputs
    # Materialize once: the classifier, profile and scaler each make several passes over this data.
    train = materialize(holdout.prepared_train())
    features = train.withColumn("features", F.array(*map(named, feature_columns)))
    [classifier], profile, scaler = run_concurrently(
        train.sparkSession,
        [
            lambda: fit_classifiers(features, id_column, train.count(), [learner]),
            lambda: QuartileProfile.fit(train, feature_columns),
            lambda: Scaler.fit(train, feature_columns),
        ],
    )
    model = ChurnModel(learner, holdout.preprocessor, classifier)
    columns = [id_column, *shown, "label", "probability", "prediction"]
    predictions = save_table(
        holdout.predict(model).select(columns), f"{output_dir}/predictions"
    )
    save_model_with_metrics(
        model, confusion_counts(predictions).first(), output_dir, scaler
    )

    sample = sample_rows(holdout.test, id_column, explained_rows)
    return predictions, save_table(
        explain(model, profile, sample), f"{output_dir}/explanations"
    )
