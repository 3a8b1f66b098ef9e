"""Jobs that preprocess, split and validate model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml import splits
from holdfast.ml.diagnostics import pairwise_correlations, population_stability
from holdfast.ml.preparation import (
    Preprocessor,
    Scaler,
    build_dictionaries,
    describe_state,
    input_columns,
    numeric_columns,
    text_columns,
)
from holdfast.ml.splits import LABEL, labelled
from holdfast.ml.training import Holdout
from holdfast.operators.features import MODEL_INPUTS, model_features
from holdfast.operators.quantiles import estimate_quartiles
from holdfast.sources.scratch import materialize, new_scratch_path, save_table
from holdfast.sources.tables import ACCOUNT_ID, read_table


def label_encode(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the label encoding for each categorical account feature."""
    output_dir = output_dir or new_scratch_path(spark, "dictionaries")
    accounts = read_table(spark, sf_dir, "account_profiles")
    categorical_cols = text_columns(accounts, input_columns(accounts, ACCOUNT_ID))
    return save_table(
        build_dictionaries(accounts, categorical_cols), f"{output_dir}/encoders"
    )


def prepare_training_table(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and impute the labelled accounts, saving the preprocessor and the excluded rows."""
    output_dir = output_dir or new_scratch_path(spark, "training-table")
    accounts = read_table(spark, sf_dir, "account_profiles")
    save_table(splits.set_aside(accounts), f"{output_dir}/set_aside")
    preprocessor = Preprocessor.fit(labelled(accounts), ACCOUNT_ID)
    preprocessor.save(output_dir)
    return preprocessor.transform(labelled(accounts)).withColumn(
        LABEL, F.col(LABEL).cast("double")
    )


def split_and_scale(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the accounts, fit and save a scaler on the training set, and standardise both sets."""
    accounts = labelled(read_table(spark, sf_dir, "account_profiles"))
    holdout = Holdout.of(accounts, ACCOUNT_ID)
    scaler = holdout.fit_scaler()
    scaler.save(spark, output_dir or new_scratch_path(spark, "scaler"))
    prepared_df = holdout.preprocessor.transform(
        splits.with_split(accounts, ACCOUNT_ID)
    )
    scaled_df = scaler.transform(prepared_df)
    return scaled_df.select(ACCOUNT_ID, "split", *holdout.preprocessor.inputs, LABEL)


def preprocessor_state(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fitted encoders, imputer and scaler, then reload them and describe their state."""
    output_dir = output_dir or new_scratch_path(spark, "preprocessor")
    holdout = Holdout.of(read_table(spark, sf_dir, "account_profiles"), ACCOUNT_ID)
    holdout.preprocessor.save(output_dir)
    holdout.fit_scaler().save(spark, output_dir)
    return describe_state(
        Preprocessor.load(spark, output_dir), Scaler.load(spark, output_dir)
    )


def apply_saved_preprocessor(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform unlabelled accounts with a saved preprocessor fitted on the labelled accounts."""
    output_dir = output_dir or new_scratch_path(spark, "preprocessor")
    accounts = read_table(spark, sf_dir, "account_profiles")
    Preprocessor.fit(labelled(accounts), ACCOUNT_ID).save(output_dir)
    preprocessor = Preprocessor.load(spark, output_dir)
    return preprocessor.transform_and_count(splits.undecided(accounts).drop(LABEL))


def churn_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble labelled activity features into numeric arrays, with feature names as metadata."""
    labelled_df = materialize(
        labelled(model_features(read_table(spark, sf_dir, "activity")))
    )
    matrix = splits.with_split(
        Preprocessor.fit(labelled_df, "row_id").with_features(labelled_df), "row_id"
    )
    return matrix.select(
        "row_id", "split", "features", F.col(LABEL).cast("double").alias("label")
    )


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign activity rows to an exact, reproducible 80/20 train/test split."""
    return splits.with_exact_split(
        read_table(spark, sf_dir, "activity").select("row_id"), "row_id"
    )


def split_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers present in both train and test under row-level and customer-level splits."""
    return splits.audit_split_leakage(read_table(spark, sf_dir, "activity"))


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute correlations among numeric features and the label to detect redundancy or leakage."""
    labelled_df = labelled(model_features(read_table(spark, sf_dir, "activity")))
    return pairwise_correlations(
        labelled_df, [*numeric_columns(labelled_df, MODEL_INPUTS), LABEL]
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift (PSI) between labelled and unlabelled accounts for each numeric feature."""
    accounts = read_table(spark, sf_dir, "account_profiles")
    numeric_cols = numeric_columns(accounts, input_columns(accounts, ACCOUNT_ID))
    return population_stability(
        labelled(accounts), splits.undecided(accounts), numeric_cols
    )


def approx_quartile_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric account feature in a single pass."""
    accounts = read_table(spark, sf_dir, "account_profiles")
    numeric_cols = numeric_columns(accounts, input_columns(accounts, ACCOUNT_ID))
    return estimate_quartiles(accounts, numeric_cols)
