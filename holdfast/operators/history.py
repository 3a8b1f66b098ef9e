"""Filtering and ordering of activity rows into per-customer histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or_null
from holdfast.operators.sequences import Sequences


def get_customer_rows(activity: DataFrame) -> DataFrame:
    """Return rows with a non-null ``customer_id``, replacing non-finite amounts with null."""
    valid_df = activity.where("customer_id IS NOT NULL")
    return valid_df.withColumn(
        "transaction_amount", finite_or_null("transaction_amount")
    )


def get_dated_rows(activity: DataFrame) -> DataFrame:
    """Return the rows from :func:`get_customer_rows` that have a non-null date."""
    return get_customer_rows(activity).where("date IS NOT NULL")


def get_orphaned_rows(activity: DataFrame) -> DataFrame:
    """Return rows with a null ``customer_id``, which belong to no history."""
    return activity.where("customer_id IS NULL")


def history_order() -> list[Column | str]:
    """Return the history sort keys: date (nulls last), then ``row_id`` as the tiebreaker."""
    return [F.isnull("date"), "date", "row_id"]


def build_histories(df: DataFrame, lookback: int = 0) -> Sequences:
    """Group rows from :func:`get_customer_rows` into one ordered sequence per customer."""
    return Sequences.of(df, ["customer_id"], history_order(), lookback)
