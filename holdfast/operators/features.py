"""Churn features: 29 measures of recency, spend and plan history for every activity row.

Imputation and the full-history features use rows dated after the current row. To avoid look-ahead
bias in a backtest, filter the activity to the cutoff first or use ``operators.backtest``.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal, elapsed_days
from holdfast.functions.numeric import snap_to_zero
from holdfast.functions.tiers import upgraded_to_premium, downgraded_from_premium
from holdfast.operators import profiles
from holdfast.operators.cleaning import imputed_columns
from holdfast.operators.history import build_histories, get_customer_rows
from holdfast.operators.sequences import Sequences, running_count, running_sum
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources.tables import DATA_COLUMNS

DAYS_PER_MONTH = 30
# Sequence number of a customer's latest dated row, or of their last row if none is dated.
_LATEST_SEQ = "if(_dated > 0, _dated, _rows)"

ALL_FEATURES = (
    "prev_transaction",
    "transaction_trend",
    "inactive_months",
    "first_transaction",
    "last_transaction_date",
    "days_since_last_txn",
    "customer_tenure_days",
    *profiles.SPEND_COLUMNS,
    "transaction_amount_3m_avg",
    "transaction_amount_6m_avg",
    *profiles.PLAN_COLUMNS,
    "is_downgraded",
    "is_upgraded",
    "cumulative_transaction",
    "transaction_level",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "high_churn_risk",
    "transaction_trend_score",
)

# Feature dataset schema: the row ID, the churn model inputs and the label.
_DATASET_TYPES = {
    "row_id": "bigint",
    "customer_id": "string",
    "transaction_amount": "double",
    "transaction_gap": "double",
    "spending_variability": "double",
    "loyalty_score": "double",
    "high_churn_risk": "int",
    "transaction_trend_score": "double",
    "plan_type": "string",
    "is_downgraded": "int",
    "is_upgraded": "int",
    "total_transactions": "bigint",
    "premium_ratio": "double",
    "standard_ratio": "double",
    "basic_ratio": "double",
    "churn": "int",
}
MODEL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _DATASET_TYPES.items())
MODEL_COLUMNS = tuple(_DATASET_TYPES)
MODEL_INPUTS = MODEL_COLUMNS[1:-1]
# Excludes customer_id, for models that must generalise to unseen customers.
BEHAVIOUR_INPUTS = MODEL_INPUTS[1:]


def derive_features(
    activity: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned activity with all features, for rows with a non-null ``customer_id``.

    In addition to ``ALL_FEATURES``, the result has ``seq`` (row number within the history),
    ``gap_days`` (whole days since the previous row) and ``is_latest`` (the customer's current row).
    Select only the columns you need so the optimizer can prune unused windows and joins.
    """
    return _add_features(_build_imputed_histories(activity, settings), settings)


def model_features(
    activity: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feature dataset: ``row_id``, ``MODEL_INPUTS`` and the label per activity row."""
    return derive_features(activity, settings).select(*MODEL_COLUMNS)


def latest_features(
    activity: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return features for each customer's latest dated row, or their last row if none is dated.

    Aggregates cover all rows. Only the latest row and its lookback rows are processed further.
    """
    histories = _build_imputed_histories(activity, settings)
    recent_histories = histories.where(
        F.expr(f"{_LATEST_SEQ} - seq").between(0, _lookback_rows(settings))
    )
    return _add_features(recent_histories, settings).where("is_latest")


def _lookback_rows(settings: FeatureSettings) -> int:
    """Return the number of preceding rows that :func:`_trailing_features` needs."""
    return max(1, settings.long_window - 1)


def _build_imputed_histories(
    activity: DataFrame, settings: FeatureSettings
) -> Sequences:
    """Build each customer's imputed history, with full-history and running aggregates."""
    amount = F.col("transaction_amount")
    histories = build_histories(
        get_customer_rows(activity), lookback=_lookback_rows(settings)
    ).aggregate(
        overall={
            **profiles.spend_aggregates(),
            **profiles.plan_aggregates(),
            "first_transaction": F.min("date"),
            "last_transaction_date": F.max("date"),
            "_dated": F.count("date"),
        },
        running={
            "seq": running_count(),
            "_booked": running_sum(amount),
            "_fills": running_count(amount.isNull()),
        },
        tally="plan_type",
    )
    return histories.with_columns(imputed_columns())


def _add_features(histories: Sequences, settings: FeatureSettings) -> DataFrame:
    return (
        histories.with_columns(_trailing_features(histories.window, settings))
        .rows()
        .withColumns(
            {
                **profiles.spend_features(),
                **profiles.plan_features(),
                **_direct_features(settings),
            }
        )
        .withColumns(_composite_features(settings))
        .select("row_id", *DATA_COLUMNS, *ALL_FEATURES, "seq", "gap_days", "is_latest")
    )


def _trailing_features(
    window: WindowSpec, settings: FeatureSettings
) -> dict[str, Column]:
    """Return lag and moving average columns. Window sizes are in rows, not months."""
    mean = F.avg("transaction_amount")
    return {
        "prev_transaction": F.lag("transaction_amount").over(window),
        "_previous_date": F.lag("date").over(window),
        "_previous_plan": F.lag("plan_type").over(window),
        "_short_mean": mean.over(window.rowsBetween(1 - settings.short_window, 0)),
        "_long_mean": mean.over(window.rowsBetween(1 - settings.long_window, 0)),
    }


def _direct_features(settings: FeatureSettings) -> dict[str, Column]:
    """Return features derived directly from the window results."""
    return {
        "transaction_trend": snap_to_zero(
            F.expr("transaction_amount - prev_transaction")
        ),
        "gap_days": F.coalesce(elapsed_days("_previous_date", "date"), F.lit(0)),
        "days_since_last_txn": elapsed_days(
            "last_transaction_date", timestamp_ntz_literal(settings.as_of)
        ),
        "customer_tenure_days": elapsed_days("issuing_date", "date"),
        "transaction_amount_3m_avg": snap_to_zero("_short_mean"),
        "transaction_amount_6m_avg": snap_to_zero("_long_mean"),
        "transaction_trend_score": snap_to_zero(F.expr("_short_mean - _long_mean")),
        "is_downgraded": downgraded_from_premium("_previous_plan", "plan_type"),
        "is_upgraded": upgraded_to_premium("_previous_plan", "plan_type"),
        "cumulative_transaction": snap_to_zero(
            F.expr("coalesce(_booked, 0)") + F.col("_fills") * snap_to_zero("_mean")
        ),
        "is_latest": F.expr(f"seq = {_LATEST_SEQ}"),
    }


def _composite_features(settings: FeatureSettings) -> dict[str, Column]:
    """Return features derived from other features. Division by zero yields null."""
    return {
        "inactive_months": F.col("gap_days") / DAYS_PER_MONTH,
        "high_churn_risk": (F.col("gap_days") >= settings.risk_days).cast("int"),
        "transaction_gap": F.try_divide("days_since_last_txn", "customer_tenure_days"),
        "loyalty_score": F.expr(
            "try_divide(customer_tenure_days * cumulative_transaction, plan_type_distinct)"
        ),
        "transaction_level": _spend_level(settings),
    }


def _spend_level(settings: FeatureSettings) -> Column:
    """Bucket cumulative spend into right-closed bins. Rounding keeps boundary values in their bin."""
    total = F.rint(F.col("cumulative_transaction") * 1e6) / 1e6
    scaled_total = F.least(total / settings.level_width, F.lit(settings.top_level + 1))
    return F.when(total > 0, F.ceil(scaled_total) - 1).cast("int")
