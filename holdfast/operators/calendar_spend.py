"""Moving averages of spend over time-based rather than row-based windows.

A sliding frame re-sums its rows for every output row, which is quadratic for a high-volume
customer. Instead, time is split into blocks of the window length. Each window covers a prefix of
the current block and a suffix of the previous one, so its total is a forward running sum plus a
backward one. Nothing is subtracted, so a very large amount causes no floating-point error after it
leaves the window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import MICROS_PER_DAY, epoch_micros
from holdfast.functions.numeric import snap_to_zero
from holdfast.operators.history import get_dated_rows
from holdfast.operators.sequences import Sequences, running_sum
from holdfast.operators.skew import find_heavy_keys, repartition_by_size

_SUM_COLUMNS = ("n", "amount")


def compute_trailing_spend(
    activity: DataFrame, short_days: int = 90, long_days: int = 180
) -> DataFrame:
    """For each dated row, count and average the customer's finite amounts in two trailing windows.

    Each window excludes its start and includes all rows at its end timestamp. ``trend`` is the
    short-window mean minus the long-window mean.
    """
    dated_df = get_dated_rows(activity).select(
        "row_id",
        "customer_id",
        epoch_micros("date").alias("at"),
        F.isnotnull("transaction_amount").cast("int").alias("n"),
        F.coalesce("transaction_amount", F.lit(0.0)).alias("amount"),
    )

    window_days = (short_days, long_days)
    n_rows = dated_df.count()
    heavy_keys_df = find_heavy_keys(dated_df, "customer_id")
    if heavy_keys_df is None:
        totals_df = _sum_with_window_frames(dated_df, window_days, n_rows)
    else:
        is_heavy = F.col("customer_id") == F.col("_heavy_key")
        regular_df, skewed_df = (
            dated_df.join(F.broadcast(heavy_keys_df), is_heavy, how)
            for how in ("anti", "semi")
        )
        n_skewed = skewed_df.count()
        totals_df = _sum_with_window_frames(
            regular_df, window_days, n_rows - n_skewed
        ).unionByName(_sum_with_running_totals(skewed_df, window_days, n_skewed))

    short_avg, long_avg = (
        F.expr(f"try_divide(amount_{d}d, n_{d}d)") for d in window_days
    )
    return totals_df.select(
        "row_id",
        "customer_id",
        f"n_{short_days}d",
        snap_to_zero(short_avg).alias(f"avg_{short_days}d"),
        f"n_{long_days}d",
        snap_to_zero(long_avg).alias(f"avg_{long_days}d"),
        snap_to_zero(short_avg - long_avg).alias("trend"),
    )


def _block_and_offset(block_days: Column) -> tuple[Column, Column]:
    """Return a row's block index and its offset within that block, in microseconds."""
    block_micros = block_days * MICROS_PER_DAY
    offset = F.pmod("at", block_micros)
    return F.round((F.col("at") - offset) / block_micros).cast("long"), offset


def _sum_with_window_frames(
    df: DataFrame, window_days: Sequence[int], n_rows: int
) -> DataFrame:
    """Sum histories that fit in one task, using one shuffle and copying each row to the next block."""
    # A task sorts each row and its copy once per window length, and holds all those sorts at once.
    df = repartition_by_size(
        df.repartition("customer_id"), ["customer_id"], 2 * len(window_days) * n_rows
    )
    is_copy = F.col("lent") == 1
    for days in window_days:
        block, offset = _block_and_offset(F.lit(days))
        df = df.withColumn("lent", F.explode(F.lit([0, 1])))
        df = df.withColumns({"block": block + F.col("lent"), "offset": offset})
        block_window = Window.partitionBy("customer_id", "block")
        prefix_window = block_window.orderBy("offset").rangeBetween(
            Window.unboundedPreceding, 0
        )
        suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        totals = {
            f"{column}_{days}d": F.sum(F.when(~is_copy, F.col(column))).over(
                prefix_window
            )
            + F.nvl(F.sum(F.when(is_copy, F.col(column))).over(suffix_window), F.lit(0))
            for column in _SUM_COLUMNS
        }
        df = df.withColumns(totals).where(~is_copy)
    return df.select(
        "row_id",
        "customer_id",
        *[f"{c}_{d}d" for d in window_days for c in _SUM_COLUMNS],
    )


def _sum_with_running_totals(
    df: DataFrame, window_days: Sequence[int], n_rows: int
) -> DataFrame:
    """Sum histories that must be split, using forward and backward running sums per block.

    Each row contributes to both sums of its own block. It reads the forward sum of that block and
    the backward sum of the previous block, counting only strictly greater offsets in the latter.
    """
    block, offset = _block_and_offset(F.col("span"))
    backward_flag = F.col("backward")
    read_flag = F.col("reads")
    events_df = df
    for name, values in (
        ("span", list(window_days)),
        ("backward", [0, 1]),
        ("reads", [0, 1]),
    ):
        events_df = events_df.withColumn(name, F.explode(F.lit(values)))
    events_df = events_df.withColumn("block", block - backward_flag * read_flag)
    order_by = [offset * (1 - 2 * backward_flag), read_flag != backward_flag, "row_id"]
    sums = {
        f"sum_{column}": running_sum(F.when(read_flag == 0, F.col(column)))
        for column in _SUM_COLUMNS
    }
    block_sequences = Sequences.of(
        events_df, ["customer_id", "span", "block", "backward"], order_by
    )
    partial_sums_df = (
        block_sequences.aggregate(running=sums).rows().where(read_flag == 1)
    )
    partial_sums_df = repartition_by_size(
        partial_sums_df, ["row_id", "customer_id"], 2 * len(window_days) * n_rows
    )
    return partial_sums_df.groupBy("row_id", "customer_id").agg(
        *[
            F.sum(F.when(F.col("span") == days, F.col(f"sum_{column}"))).alias(
                f"{column}_{days}d"
            )
            for days in window_days
            for column in _SUM_COLUMNS
        ]
    )
