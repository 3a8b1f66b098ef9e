"""Validation and deduplication of model score log entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import is_binary_label


def is_probability(column: str = "probability") -> Column:
    """Check whether a value is in [0, 1]. False for NaN."""
    return F.col(column).between(0, 1)


def is_valid_class_entry() -> Column:
    """Check whether an entry has a model name, a binary label and a binary prediction."""
    return (
        F.isnotnull("model_name")
        & is_binary_label("label")
        & is_binary_label("prediction")
    )


def get_class_entries(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct entries that satisfy :func:`is_valid_class_entry`."""
    valid_entries = score_log.where(is_valid_class_entry())
    return valid_entries.select(
        "score_id", "model_name", "label", "prediction", *extra_columns
    ).distinct()


def get_probability_entries(score_log: DataFrame) -> DataFrame:
    """Return the distinct entries with a model name, a binary label and a valid probability."""
    valid_entries = score_log.where(
        F.isnotnull("model_name") & is_binary_label("label") & is_probability()
    )
    return valid_entries.select(
        "score_id", "model_name", "label", "probability"
    ).distinct()
