"""Spending and plan profiles over each customer's full history.

Profiles describe the imputed history but are computed from aggregates of the raw data, which saves
a second pass: an imputed amount equals the mean and adds no deviation, and every imputed plan is
the mode. The expressions are shared by the per-customer tables here and the per-row feature table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import snap_to_zero, ratio_or_zero, sum_or_zero
from holdfast.functions.tiers import TIERS
from holdfast.operators.history import history_order, get_customer_rows
from holdfast.operators.sequences import most_frequent

SPEND_COLUMNS = (
    "total_transactions",
    "avg_transaction_amount",
    "std_transaction_amount",
    "max_transaction",
    "min_transaction",
)
PLAN_COLUMNS = (
    "first_plan",
    "last_plan",
    "plan_switch_count",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
)


def spend_aggregates() -> dict[str, Column]:
    """Return the aggregates over a customer's raw rows that :func:`spend_features` requires."""
    return {
        "_rows": F.count("*"),
        "_amounts": F.count("transaction_amount"),
        "_mean": F.avg("transaction_amount"),
        "_variance": F.var_pop("transaction_amount"),
        "max_transaction": F.max("transaction_amount"),
        "min_transaction": F.min("transaction_amount"),
    }


def spend_features() -> dict[str, Column]:
    """Return the count, mean, sample stddev and coefficient of variation after imputation."""
    mean = snap_to_zero("_mean")
    stddev = snap_to_zero(
        F.sqrt(ratio_or_zero(F.expr("_variance * _amounts"), F.expr("_rows - 1")))
    )
    return {
        "total_transactions": F.expr("if(_amounts > 0, _rows, 0)"),
        "avg_transaction_amount": mean,
        "std_transaction_amount": stddev,
        "spending_variability": F.try_divide(stddev, mean),
    }


def plan_aggregates() -> dict[str, Column]:
    """Return the aggregates over a customer's raw rows that :func:`plan_features` requires.

    The plan mode and distinct count must be computed separately.
    """
    plan = F.col("plan_type")
    sort_key = F.struct(*history_order())
    return {
        "_rows": F.count("*"),
        "_unplanned": F.count_if(plan.isNull()),
        "_first_plan": F.min_by(plan, sort_key),
        "_last_plan": F.max_by(plan, sort_key),
        **{f"_on_{tier}": F.count_if(plan == tier) for tier in TIERS},
    }


def plan_features() -> dict[str, Column]:
    """Return first and last plan, distinct plans minus one, and tier shares after imputation."""
    tier_ratios = {
        f"{tier.lower()}_ratio": F.expr(
            f"(_on_{tier} + if(plan_type_mode = '{tier}', _unplanned, 0)) / _rows"
        )
        for tier in TIERS
    }
    return {
        "first_plan": F.coalesce("_first_plan", "plan_type_mode"),
        "last_plan": F.coalesce("_last_plan", "plan_type_mode"),
        "plan_switch_count": F.expr("plan_type_distinct - 1"),
        **tier_ratios,
    }


def spend_profile(activity: DataFrame) -> DataFrame:
    """Return one row per customer with ``SPEND_COLUMNS`` and ``spending_variability``."""
    aggregates = [column.alias(name) for name, column in spend_aggregates().items()]
    totals = get_customer_rows(activity).groupBy("customer_id").agg(*aggregates)
    profile = totals.withColumns(spend_features())
    return profile.select("customer_id", *SPEND_COLUMNS, "spending_variability")


def plan_profile(activity: DataFrame) -> DataFrame:
    """Return one row per customer with ``PLAN_COLUMNS``."""
    return (
        _plan_totals(activity)
        .withColumns(plan_features())
        .select("customer_id", *PLAN_COLUMNS)
    )


def modal_plans(activity: DataFrame) -> DataFrame:
    """Return each customer's modal plan, used for imputation, with its supporting row counts."""
    return _plan_totals(activity).select(
        "customer_id",
        F.col("plan_type_mode").alias("modal_plan"),
        F.coalesce("_modal_rows", F.lit(0)).alias("modal_rows"),
        F.col("_unplanned").alias("missing_rows"),
        F.col("_rows").alias("n_rows"),
    )


def _plan_totals(activity: DataFrame) -> DataFrame:
    """Compute :func:`plan_aggregates` plus the plan mode and distinct count per customer.

    Pre-aggregating by plan keeps the aggregation state bounded.
    """
    plan = F.col("plan_type")
    n = F.col("n")
    sort_key = F.struct(*history_order())
    per_plan = (
        get_customer_rows(activity)
        .groupBy("customer_id", "plan_type")
        .agg(
            F.count("*").alias("n"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    return per_plan.groupBy("customer_id").agg(
        F.sum(n).alias("_rows"),
        sum_or_zero(F.when(plan.isNull(), n)).alias("_unplanned"),
        F.min_by(plan, "first").alias("_first_plan"),
        F.max_by(plan, "last").alias("_last_plan"),
        *[sum_or_zero(F.when(plan == tier, n)).alias(f"_on_{tier}") for tier in TIERS],
        most_frequent("plan_type", "n").alias("plan_type_mode"),
        F.count(plan).cast("int").alias("plan_type_distinct"),
        F.max(F.when(plan.isNotNull(), n)).alias("_modal_rows"),
    )
