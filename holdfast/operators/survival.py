"""Survival analysis of customer tenure, with right-censoring for customers who have not churned."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal, elapsed_days
from holdfast.functions.numeric import is_binary_label, ratio_or_zero
from holdfast.functions.tiers import plan_group
from holdfast.operators.features import DAYS_PER_MONTH
from holdfast.operators.history import get_dated_rows
from holdfast.operators.latest import last_non_null
from holdfast.settings import DEFAULT_SETTINGS


def compute_survival_curves(
    activity: DataFrame, as_of: datetime = DEFAULT_SETTINGS.as_of
) -> DataFrame:
    """Compute Kaplan-Meier survival after each month of tenure, grouped by first plan.

    Tenure counts whole 30-day periods since the earliest issuing date. A customer is at risk from
    their first transaction, as the time before it is unobserved (left truncation). If their latest
    label is churn, the event occurs at their last transaction; otherwise they are censored at the
    later of that transaction and ``as_of``. Only the counts per plan and month are sorted.
    """

    def tenure_months(timestamp: Column) -> Column:
        months = F.floor(elapsed_days("issued", timestamp) / DAYS_PER_MONTH)
        return F.greatest(months, F.lit(0)).cast("int")

    plan_sort_key = F.when(F.isnotnull("plan_type"), F.struct("date", "row_id"))
    customers = (
        get_dated_rows(activity)
        .groupBy("customer_id")
        .agg(
            F.min("issuing_date").alias("issued"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            last_non_null(F.when(is_binary_label("churn"), F.col("churn")))
            .eqNullSafe(1)
            .alias("left"),
            plan_group(F.min_by("plan_type", plan_sort_key)).alias("plan_group"),
        )
        .dropna(subset="issued")
    )
    exit_time = F.when(F.col("left"), F.col("last")).otherwise(
        F.greatest("last", timestamp_ntz_literal(as_of))
    )
    entry_exit_months = F.posexplode(
        F.array(tenure_months(F.col("first")), tenure_months(exit_time))
    )
    counts = (
        customers.select(
            "plan_group", "left", entry_exit_months.alias("exits", "month")
        )
        .groupBy("plan_group", "month")
        .agg(
            F.expr("count_if(exits = 0) AS entered"),
            F.expr("count_if(exits = 1 AND `left`) AS churned"),
            F.expr("count_if(exits = 1 AND NOT `left`) AS censored"),
        )
    )

    # Fill the gap before each observed month with zero-count rows.
    month = F.col("month")
    plan_window = Window.partitionBy("plan_group")
    gap_start = F.lag("month", 1, -1).over(plan_window.orderBy("month")) + 1
    filled = counts.withColumn("since", gap_start).withColumn(
        "tenure_month", F.explode(F.sequence("since", month))
    )
    is_observed = (F.col("tenure_month") == month).cast("int")
    filled = filled.withColumns(
        {c: F.col(c) * is_observed for c in ("entered", "churned", "censored")}
    )

    running_window = plan_window.orderBy("tenure_month")
    exits = F.expr("churned + censored")
    risk_table = filled.withColumn(
        "at_risk", F.sum(F.col("entered") - exits).over(running_window) + exits
    )
    survival = (
        F.product(1 - ratio_or_zero("churned", "at_risk"))
        .over(running_window)
        .alias("survival")
    )
    return risk_table.select(
        "plan_group", "tenure_month", "at_risk", "churned", "censored", survival
    )
