"""Imputation of missing activity values from each customer's own history.

Amount and plan imputation both use the full history, including later rows. See
``operators.backtest`` for the point-in-time variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import snap_to_zero
from holdfast.operators.history import build_histories, get_customer_rows
from holdfast.operators.sequences import running_count
from holdfast.sources.tables import DATA_COLUMNS


def imputed_columns() -> dict[str, Column]:
    """Return amount and plan columns imputed from the customer's ``_mean`` and ``plan_type_mode``."""
    return {
        "transaction_amount": F.coalesce("transaction_amount", snap_to_zero("_mean")),
        "plan_type": F.coalesce("plan_type", "plan_type_mode"),
    }


def clean(activity: DataFrame) -> DataFrame:
    """Number each customer's rows in date order (``seq``) and impute missing amounts and plans.

    Null or non-finite amounts are replaced with the mean of the customer's finite amounts, and null
    plans with the customer's mode (the lowest value on a tie). Either stays null if the customer
    has no value to impute from. Rows with a null ``customer_id`` are dropped.
    """
    histories = build_histories(get_customer_rows(activity)).aggregate(
        overall={"_mean": F.avg("transaction_amount")},
        running={"seq": running_count()},
        tally="plan_type",
    )
    return (
        histories.rows()
        .withColumns(imputed_columns())
        .select("row_id", "seq", *DATA_COLUMNS)
    )
