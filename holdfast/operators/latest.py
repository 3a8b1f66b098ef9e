"""Selection of the latest rows per group without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_column, finite_or_null


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group, as long as ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def last_non_null(column: Column | str) -> Column:
    """Return an aggregate expression for the latest non-null value in dated activity rows."""
    return F.max_by(
        column, F.when(as_column(column).isNotNull(), F.struct("date", "row_id"))
    )


def get_latest_amounts(dated_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the latest ``k`` rows with a finite amount in each group of dated activity rows."""
    valid_df = dated_df.where(finite_or_null("transaction_amount").isNotNull())
    amounts_df = valid_df.select(*keys, "date", "row_id", "transaction_amount")
    return top_k_per_group(amounts_df, keys, [F.desc("date"), F.desc("row_id")], k)
