"""Customer lifecycle metrics: acquisition, retention, inactivity and churn.

Activity is first aggregated to one row per customer or per customer and month, so a window
partition holds at most one row per month.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal, month_index, month_start
from holdfast.functions.numeric import snap_to_zero, is_binary_label, sum_or_zero
from holdfast.functions.tiers import plan_group
from holdfast.operators.features import derive_features
from holdfast.operators.history import get_dated_rows, get_customer_rows
from holdfast.operators.latest import last_non_null
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings


def build_inactivity_labels(
    activity: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Label each customer seen before ``start`` by whether they were inactive in ``[start, end)``.

    ``agrees`` is true if that label matches the customer's latest supplied binary churn label.
    """
    activity_date = F.col("date")
    window_start = timestamp_ntz_literal(start)
    customers_df = (
        get_dated_rows(activity)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(activity_date < window_start, activity_date)).alias(
                "last_seen"
            ),
            F.count_if(
                (activity_date >= window_start)
                & (activity_date < timestamp_ntz_literal(end))
            ).alias("window_rows"),
            last_non_null(F.when(is_binary_label("churn"), F.col("churn"))).alias(
                "supplied_churn"
            ),
        )
    )
    is_inactive = (F.col("window_rows") == 0).cast("int")
    return customers_df.where("last_seen IS NOT NULL").select(
        "customer_id",
        "last_seen",
        "window_rows",
        is_inactive.alias("silent"),
        "supplied_churn",
        (is_inactive == F.col("supplied_churn")).alias("agrees"),
    )


def compute_monthly_flow(activity: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers per month, including empty months."""
    active_df = (
        get_dated_rows(activity)
        .select("customer_id", month_start("date").alias("month"))
        .distinct()
    )
    previous_active_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_df = (
        active_df.withColumn("previous", previous_active_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("previous")).alias("joined"),
            F.count_if(F.add_months("previous", 1) == F.col("month")).alias("retained"),
        )
    )

    month_window = Window.orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    exploded_df = monthly_df.withColumn("until", gap_end).withColumn(
        "each", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
    )
    gap_filled_df = exploded_df.selectExpr(
        "each AS month",
        *[
            f"if(each = month, {name}, 0) AS {name}"
            for name in ("active", "joined", "retained")
        ],
    )

    n_lapsed = F.expr("coalesce(before, 0) - retained")
    return gap_filled_df.withColumn(
        "before", F.lag("active").over(month_window)
    ).select(
        "month",
        "active",
        "joined",
        "retained",
        F.expr("active - joined - retained").alias("returned"),
        n_lapsed.alias("lapsed"),
        F.try_divide(n_lapsed, "before").alias("lapse_rate"),
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue per sign-up month and tenure month."""
    monthly_df = (
        get_customer_rows(activity)
        .groupBy("customer_id", month_index("date").alias("month"))
        .agg(
            F.min("issuing_date").alias("issued"),
            F.sum("transaction_amount").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cohort_members_df = monthly_df.withColumns(
        {
            "cohort": month_start(F.min("issued").over(unbounded_window)),
            "is_first": F.row_number().over(customer_window) == 1,
        }
    )
    cohort_months_df = (
        cohort_members_df.where("cohort IS NOT NULL")
        .groupBy(
            "cohort", (F.col("month") - month_index("cohort")).alias("tenure_month")
        )
        .agg(
            F.count("*").alias("active"),
            F.count_if("is_first").alias("first_seen"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    # Compute cohort size before filtering so customers with only undated or pre-cohort rows count.
    cohorts_df = cohort_months_df.withColumn(
        "cohort_size", F.sum("first_seen").over(Window.partitionBy("cohort"))
    )
    return cohorts_df.where("tenure_month >= 0").select(
        "cohort",
        "tenure_month",
        "cohort_size",
        "active",
        F.expr("active / cohort_size").alias("retention"),
        snap_to_zero("revenue").alias("revenue"),
    )


def compute_segment_churn(
    activity: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute churn per current plan group and spend level. Level -1 means no positive spend."""
    is_latest = F.col("is_latest")
    customers_df = (
        derive_features(activity, settings)
        .where("is_latest OR is_downgraded = 1")
        .groupBy("customer_id")
        .agg(
            F.max(F.when(is_latest, plan_group("plan_type"))).alias("plan_group"),
            F.max(F.when(is_latest, F.expr("coalesce(transaction_level, -1)"))).alias(
                "spend_level"
            ),
            F.max(F.when(is_latest, F.col("churn"))).alias("churn"),
            F.max("is_downgraded").alias("downgraded"),
        )
    )
    n_labelled = F.count_if(is_binary_label("churn"))
    n_churned = F.count_if(F.col("churn") == 1)
    return customers_df.groupBy("plan_group", "spend_level").agg(
        F.count("*").alias("customers"),
        n_labelled.alias("labelled"),
        n_churned.alias("churned"),
        F.try_divide(n_churned, n_labelled).alias("churn_rate"),
        F.sum("downgraded").alias("ever_downgraded"),
    )


def estimate_active_customers(
    activity: DataFrame, window_months: tuple[int, ...] = (1, 3, 6)
) -> DataFrame:
    """Estimate distinct customers per plan group over trailing windows, with about 0.6% error.

    One HyperLogLog sketch is built per month and group, so the windows merge sketches, not rows.
    """
    # Hash first because the sketch would skip an empty-string ID.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), 15)
    monthly_df = (
        get_dated_rows(activity)
        .groupBy(
            month_start("date").alias("month"),
            plan_group("plan_type").alias("plan_group"),
        )
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    plan_window = Window.partitionBy("plan_group").orderBy("number")
    merged_sketches = {
        n: F.hll_union_agg("sketch").over(plan_window.rangeBetween(1 - n, 0))
        for n in window_months
    }
    return monthly_df.withColumn("number", month_index("month")).select(
        "month",
        "plan_group",
        "n_rows",
        *[
            F.hll_sketch_estimate(union).alias(f"active_{n}m")
            for n, union in merged_sketches.items()
        ],
    )
