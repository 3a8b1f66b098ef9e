"""Customer targeting for retention campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.tiers import plan_group
from holdfast.operators.history import get_dated_rows
from holdfast.operators.latest import last_non_null, get_latest_amounts, top_k_per_group
from holdfast.operators.lookup import lookup
from holdfast.operators.score_log import is_probability
from holdfast.sources.scratch import materialize


def rank_revenue_at_risk(
    scores: DataFrame,
    activity: DataFrame,
    per_plan: int = 100,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the likely churners with the highest revenue at risk in each plan group.

    Revenue at risk is a customer's latest probability in ``scores`` (a single model's log) times
    the mean of their last three amounts. Only the activity of likely churners is shuffled.
    """
    likely_churners_df = materialize(
        scores.where(is_probability())
        .dropna(subset=["customer_id", "scored_at"])
        .groupBy("customer_id")
        .agg(
            F.max_by("probability", F.struct("scored_at", "score_id")).alias(
                "probability"
            )
        )
        .where(F.col("probability") > min_probability)
    )
    matched_df = lookup(
        get_dated_rows(activity),
        likely_churners_df,
        "customer_id",
        spread_by="row_id",
        how="inner",
    )
    plans_df = matched_df.groupBy("customer_id").agg(
        plan_group(last_non_null("plan_type")).alias("plan_group"),
        F.max("probability").alias("probability"),
    )
    spend_df = (
        get_latest_amounts(matched_df, ["customer_id"], 3)
        .groupBy("customer_id")
        .agg(F.avg("transaction_amount").alias("recent_spend"))
    )

    at_risk_df = plans_df.join(spend_df, "customer_id").withColumn(
        "revenue_at_risk", F.expr("probability * recent_spend")
    )
    rounded_revenue = F.round("revenue_at_risk", 6)
    order_by = [rounded_revenue.desc(), F.asc("customer_id")]
    return top_k_per_group(
        at_risk_df.where(rounded_revenue > 0), ["plan_group"], order_by, per_plan
    ).select(
        "plan_group",
        "rank",
        "customer_id",
        "probability",
        "recent_spend",
        "revenue_at_risk",
    )
