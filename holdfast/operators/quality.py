"""Data quality checks on raw activity: missing values, imputation error and duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.functions.numeric import finite_or_null, is_binary_label
from holdfast.functions.tiers import TIERS
from holdfast.operators.history import get_customer_rows
from holdfast.operators.latest import top_k_per_group
from holdfast.sources.tables import DATA_COLUMNS


def count_monthly_quality_issues(activity: DataFrame) -> DataFrame:
    """Count rows, customers, and missing or invalid values per month (``unknown`` if undated)."""
    amount = finite_or_null("transaction_amount")
    issue_conditions = {
        "no_customer": F.isnull("customer_id"),
        "no_issuing_date": F.isnull("issuing_date"),
        "no_plan": F.isnull("plan_type"),
        "no_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "unknown_plan": ~F.col("plan_type").isin(*TIERS),
        "bad_label": ~is_binary_label("churn").eqNullSafe(True),
        "before_issue": F.col("date") < F.col("issuing_date"),
    }
    report = activity.groupBy(month_start("date").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("customers"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )
    month_label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown"))
    return report.withColumn("month", month_label)


def find_duplicate_keys(activity: DataFrame) -> DataFrame:
    """Find duplicate ``(customer_id, date)`` keys. ``n_versions`` is 1 for exact duplicates."""
    versions = (
        activity.where("customer_id IS NOT NULL AND date IS NOT NULL")
        .groupBy(*DATA_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    key_counts = versions.groupBy("customer_id", "date").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )
    return key_counts.where("n_rows > 1")


def evaluate_imputation(activity: DataFrame) -> DataFrame:
    """Compute the leave-one-out imputation error over the known values.

    ``error`` is the RMSE for amounts and the misclassification rate for plans. Customers are
    bucketed by their number of known values, in ``[min_known, 2 * min_known)``. Imputation is not
    rerun: each error is derived from the customer's variance or their two most frequent plans.
    """
    customer_rows = get_customer_rows(activity)
    n_known = F.count("transaction_amount")
    variance = F.var_pop("transaction_amount")
    amount_losses = customer_rows.groupBy("customer_id").agg(
        F.lit("transaction_amount").alias("column_name"),
        n_known.alias("known"),
        (n_known * variance * F.try_divide(n_known, n_known - 1) ** 2).alias("loss"),
    )

    # A held-out row is imputed correctly only if its plan is the mode both with and without it.
    plan_counts = (
        customer_rows.where("plan_type IS NOT NULL")
        .groupBy("customer_id", "plan_type")
        .count()
    )
    holdout_sort_key = F.struct(F.expr("int(rank = 1) - count"), "plan_type")
    correct_counts = (
        top_k_per_group(
            plan_counts, ["customer_id"], [F.desc("count"), F.asc("plan_type")], 2
        )
        .groupBy("customer_id")
        .agg(F.min_by(F.expr("if(rank = 1, count, 0)"), holdout_sort_key).alias("hits"))
    )
    plan_losses = (
        plan_counts.groupBy("customer_id")
        .agg(F.sum("count").alias("known"))
        .join(correct_counts, "customer_id")
        .selectExpr(
            "customer_id", "'plan_type' AS column_name", "known", "known - hits AS loss"
        )
    )

    bucket = F.expr("shiftleft(1L, length(bin(known)) - 1)").alias("min_known")
    mean_loss = F.sum("loss") / F.sum("known")
    error = F.when(F.col("column_name") == "plan_type", mean_loss).otherwise(
        F.sqrt(mean_loss)
    )
    by_bucket = (
        amount_losses.unionByName(plan_losses)
        .where("known > 1")
        .groupBy("column_name", bucket)
    )
    return by_bucket.agg(
        F.count("*").alias("customers"),
        F.sum("known").alias("n_values"),
        error.alias("error"),
    )
