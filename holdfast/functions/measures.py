"""Classification metrics based on confusion matrix counts, with churn as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_column, ratio_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_NAMES = ("No Churn", "Churn")
MIN_PROBABILITY = 1e-15


def outcome_counts(
    label_col: str = "label", prediction_col: str = "prediction"
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        F.count_if(
            (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
        ).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def total_count() -> Column:
    """Return the total number of samples in a row of confusion counts."""
    return F.expr("tp + fp + fn + tn")


def accuracy() -> Column:
    """Compute accuracy from a row of confusion counts, or 0 if there are no samples."""
    return ratio_or_zero(F.expr("tp + tn"), total_count())


def churn_f1() -> Column:
    """Compute the churn class's F1 score from a row of confusion counts, or 0 if undefined."""
    return ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))


def log_loss(true_class_prob: Column | str) -> Column:
    """Compute per-sample log loss (natural log), clipping the probability to keep it finite."""
    return -F.log(F.greatest(as_column(true_class_prob), F.lit(MIN_PROBABILITY)))
