"""Point-in-time features for training and backtesting models without look-ahead bias."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal, elapsed_days
from holdfast.functions.numeric import snap_to_zero, ratio_or_zero, sum_or_zero
from holdfast.functions.tiers import is_premium
from holdfast.operators.features import BEHAVIOUR_INPUTS, model_features
from holdfast.operators.history import get_dated_rows, build_histories
from holdfast.operators.latest import last_non_null, get_latest_amounts
from holdfast.operators.sequences import (
    Sequences,
    running_count,
    running_min,
    running_sum,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_table


def compute_point_in_time_features(activity: DataFrame) -> DataFrame:
    """Compute features for each dated row using only that row and the customer's earlier rows.

    The standard deviation, distinct plan count and plan mode are expressed as running sums and
    minima, which use constant memory and can resume across the segments of a skewed customer:

    * The sum of squared deviations grows by Welford's increment with each amount.
    * A plan counts as distinct on the row where its running count reaches 1.
    * The mode is the plan with the highest running count so far.
    """
    dated_df = get_dated_rows(activity).select(
        "row_id",
        "customer_id",
        "date",
        "transaction_amount",
        "plan_type",
        F.expr("coalesce(concat('=', plan_type), '')").alias("plan_key"),
    )
    plan_sequences = Sequences.of(
        dated_df, ["customer_id", "plan_key"], ["date", "row_id"]
    )
    plan_counts_df = plan_sequences.aggregate(
        running={"plan_rows": running_count()}
    ).rows()
    if plan_sequences.is_split:
        # Materialize because splitting again by customer reads these rows several times.
        plan_counts_df = materialize(plan_counts_df)

    amount = F.col("transaction_amount")
    n = F.col("total_transactions")
    has_plan = F.col("plan_type").isNotNull()
    mean = F.try_divide("total", n)
    histories = (
        build_histories(plan_counts_df)
        .aggregate(
            running={
                "rows": running_count(),
                "premium_rows": running_count(is_premium("plan_type")),
                "total_transactions": running_count(amount.isNotNull()),
                "total": running_sum(amount),
                "distinct_plans": running_count(has_plan & (F.col("plan_rows") == 1)),
                "leader": running_min(
                    F.when(has_plan, F.struct(-F.col("plan_rows"), "plan_type"))
                ),
            }
        )
        .aggregate(
            running={
                "squares": running_sum((amount - mean) ** 2 * F.try_divide(n, n - 1))
            }
        )
    )
    return histories.rows().select(
        "row_id",
        "customer_id",
        snap_to_zero(F.coalesce(amount, mean)).alias("transaction_amount"),
        F.coalesce("plan_type", "leader.plan_type").alias("plan_type"),
        "total_transactions",
        snap_to_zero("total").alias("cumulative_transaction"),
        snap_to_zero(mean).alias("avg_transaction_amount"),
        snap_to_zero(F.sqrt(ratio_or_zero("squares", n - 1))).alias(
            "std_transaction_amount"
        ),
        F.col("distinct_plans").cast("int"),
        F.expr("premium_rows / rows").alias("premium_ratio"),
    )


def build_snapshots(
    activity: DataFrame, cutoffs: Sequence[date], n_recent: int = 3
) -> DataFrame:
    """Build a snapshot of each customer as of midnight at the start of each cutoff date.

    Rows are aggregated once per customer and interval between cutoffs, then accumulated. This
    avoids duplicating rows per cutoff and limits each window partition to one row per cutoff.
    """
    cutoff_times = [
        timestamp_ntz_literal(datetime.combine(day, time()))
        for day in sorted(set(cutoffs))
    ]
    span = F.coalesce(
        *[F.when(F.col("date") < end, i) for i, end in enumerate(cutoff_times)]
    )
    dated_df = (
        get_dated_rows(activity)
        .where(F.col("date") < cutoff_times[-1])
        .withColumn("span", span)
    )

    keys = ["customer_id", "span"]
    totals_df = dated_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero("transaction_amount").alias("total"),
        F.max("date").alias("last_date"),
        last_non_null("plan_type").alias("last_plan"),
    )
    newest_first = F.struct(-F.col("span"), "rank", "transaction_amount")
    latest_amounts_df = (
        get_latest_amounts(dated_df, keys, n_recent)
        .groupBy(*keys)
        .agg(F.collect_list(newest_first).alias("tail"))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("span")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = F.sort_array(F.flatten(F.collect_list("tail").over(running_window)))
    cumulative_df = totals_df.join(latest_amounts_df, keys, "left").select(
        *keys,
        "last_date",
        F.sum("n_rows").over(running_window).alias("n_rows"),
        F.sum("total").over(running_window).alias("total"),
        F.last("last_plan", ignorenulls=True).over(running_window).alias("last_plan"),
        F.slice(candidates, 1, n_recent)["transaction_amount"].alias("recent"),
        F.lead("span", default=len(cutoff_times))
        .over(customer_window)
        .alias("next_span"),
    )

    recent_total = sum(
        F.coalesce(F.get("recent", i), F.lit(0.0)) for i in range(n_recent)
    )
    valid_cutoffs = F.slice(
        F.array(*cutoff_times), F.expr("span + 1"), F.expr("next_span - span")
    )
    return cumulative_df.withColumn("midnight", F.explode(valid_cutoffs)).select(
        F.col("midnight").cast("date").alias("cutoff"),
        "customer_id",
        "n_rows",
        snap_to_zero("total").alias("total_amount"),
        snap_to_zero(F.try_divide(recent_total, F.size("recent"))).alias("recent_avg"),
        elapsed_days("last_date", "midnight").alias("days_since_last_txn"),
        "last_plan",
    )


def audit_lookahead_bias(
    activity: DataFrame, cutoff: datetime, tolerance: float = 1e-7
) -> DataFrame:
    """Count, per model input, the pre-cutoff values that change when later activity is included.

    Features are computed with and without the rows dated on or after the cutoff. Numeric values
    count as changed if they differ by more than ``tolerance * max(1, abs(old), abs(new))``. The
    share of changed rows is reported separately for churned and retained customers.
    """
    is_before_cutoff = F.col("date") < timestamp_ntz_literal(cutoff)
    as_of_activity_df = activity.where(is_before_cutoff | F.isnull("date"))
    as_of_df, current_df = (
        model_features(df).select("row_id", F.struct("*").alias(name))
        for name, df in (("then", as_of_activity_df), ("now", activity))
    )
    joined_df = current_df.join(as_of_df, "row_id").join(
        activity.where(is_before_cutoff), "row_id", "semi"
    )

    def has_changed(name: str) -> Column:
        old, new = F.col("then")[name], F.col("now")[name]
        if name == "plan_type":
            return ~old.eqNullSafe(new)
        exceeds_tolerance = F.abs(old - new) > tolerance * F.greatest(
            F.abs(old), F.abs(new), F.lit(1)
        )
        return F.coalesce(exceeds_tolerance, old.isNull() != new.isNull())

    def count_by_label(condition: Column) -> Column:
        label_filters = {
            "n": "true",
            "churned": "now.churn = 1",
            "stayed": "now.churn = 0",
        }
        return F.struct(
            *[
                F.count_if(condition & F.expr(expr)).alias(name)
                for name, expr in label_filters.items()
            ]
        )

    customer_counts_df = joined_df.groupBy("now.customer_id").agg(
        count_by_label(F.lit(True)).alias("compared"),
        F.array(
            *[count_by_label(has_changed(name)) for name in BEHAVIOUR_INPUTS]
        ).alias("changed"),
    )
    changes_by_feature = F.explode(
        F.map_from_arrays(F.lit(list(BEHAVIOUR_INPUTS)), "changed")
    )
    totals_df = (
        customer_counts_df.select(
            "compared", changes_by_feature.alias("feature", "changed")
        )
        .groupBy("feature")
        .agg(
            F.expr("sum(compared.n) AS n_rows"),
            F.expr("sum(changed.n) AS n_changed"),
            F.expr("count_if(changed.n > 0) AS customers_changed"),
            F.expr(
                "try_divide(sum(changed.churned), sum(compared.churned)) AS share_churned"
            ),
            F.expr(
                "try_divide(sum(changed.stayed), sum(compared.stayed)) AS share_stayed"
            ),
        )
    )
    feature_names_df = create_local_table(
        activity.sparkSession, "feature string", zip(BEHAVIOUR_INPUTS)
    )
    report_df = feature_names_df.join(totals_df, "feature", "left")
    return report_df.fillna(0, subset=["n_rows", "n_changed", "customers_changed"])
