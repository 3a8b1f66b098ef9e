"""Forecast customer inactivity in an upcoming period using only historical activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal
from holdfast.ml.classifiers import BOOSTED, ChurnModel, Learner
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.splits import LABEL
from holdfast.operators.features import BEHAVIOUR_INPUTS, latest_features
from holdfast.operators.history import get_dated_rows
from holdfast.settings import FeatureSettings
from holdfast.sources.scratch import materialize

FORECAST_INPUTS = (
    *BEHAVIOUR_INPUTS,
    "days_since_last_txn",
    "customer_tenure_days",
    "inactive_months",
)


def build_active_customer_features(
    activity: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    """Build point-in-time features for customers active in the period before the cutoff.

    ``silent`` is 1 for customers with no activity in the period starting at the cutoff.
    """
    dated_rows = get_dated_rows(activity)
    event_time = F.col("date")
    features = latest_features(
        dated_rows.where(event_time < timestamp_ntz_literal(cutoff)),
        FeatureSettings(as_of=cutoff),
    )
    retained_customers = (
        dated_rows.where(
            (event_time >= timestamp_ntz_literal(cutoff))
            & (event_time < timestamp_ntz_literal(cutoff + period))
        )
        .select("customer_id", F.lit(0).alias("silent"))
        .distinct()
    )
    active_customers = features.where(
        event_time >= timestamp_ntz_literal(cutoff - period)
    ).select("customer_id", *FORECAST_INPUTS)
    return active_customers.join(retained_customers, "customer_id", "left").fillna(
        1, subset="silent"
    )


def forecast_inactivity(
    activity: DataFrame,
    train_cutoff: datetime,
    forecast_cutoff: datetime,
    period: timedelta,
    learner: Learner = BOOSTED,
) -> DataFrame:
    """Train on inactivity after ``train_cutoff`` and score customers active at ``forecast_cutoff``.

    The input label is ignored. Rows from ``forecast_cutoff`` onward are used only to report the
    actual outcome in ``silent``.
    """
    if train_cutoff + period > forecast_cutoff:
        raise ValueError(
            "The period that is learned from must end by the time of the forecast"
        )
    train = materialize(build_active_customer_features(activity, train_cutoff, period))
    train = train.withColumnRenamed("silent", LABEL)
    model = ChurnModel.fit(train, Preprocessor.fit(train, "customer_id"), learner)
    scored = model.score(
        build_active_customer_features(activity, forecast_cutoff, period)
    )
    return scored.select("customer_id", "silent", "probability", "prediction")
