"""DuckDB SQL reference queries for the jobs in ``plans.updates``, computed as a single batch."""

from holdfast.plans.common_sql import (
    CLASS_ENTRIES,
    CONFUSION_COUNTS,
    DATED,
    SUMMARY_METRICS,
    zero_if_negligible,
    finite_or_null,
    plan_group,
)
from holdfast.plans.features_sql import MODEL_COLUMNS, feature_ctes

_DATA_COLUMNS = "customer_id, date, issuing_date, transaction_amount, plan_type, churn"
_AMOUNT = finite_or_null("transaction_amount")

STREAM_FEED_UPSERT = f"""
SELECT row_id, delivery_id, arrived_at, {_DATA_COLUMNS} FROM activity_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at DESC, delivery_id DESC) = 1"""

_MERGED = f"""
winners AS ({STREAM_FEED_UPSERT}),
merged AS (
    SELECT row_id, {_DATA_COLUMNS}, 'kept' AS origin FROM activity ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT row_id, {_DATA_COLUMNS}, 'updated' FROM winners SEMI JOIN activity USING (row_id)
    UNION ALL
    SELECT row_id, {_DATA_COLUMNS}, 'inserted' FROM winners ANTI JOIN activity USING (row_id)
)"""

MERGE_ACTIVITY_FEED = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_FEATURES = f"""
WITH {_MERGED}, {feature_ctes("merged")},
touched AS (
    SELECT customer_id FROM winners
    UNION SELECT customer_id FROM activity SEMI JOIN winners USING (row_id)
)
SELECT {MODEL_COLUMNS}, coalesce(customer_id IN (FROM touched), false) AS refreshed FROM features"""

# The feature rows that stream_customer_rescoring has scored once the stream completes.
RESCORED_CUSTOMERS = f"""
WITH {_MERGED}, {feature_ctes("merged")}
SELECT {MODEL_COLUMNS} FROM latest SEMI JOIN activity_feed USING (customer_id)"""

STREAM_MONTHLY_PLAN_TOTALS = f"""
WITH {_MERGED}
SELECT date_trunc('month', date)::DATE AS month, {plan_group("plan_type")} AS plan_group,
    count(*) AS n_rows, count({_AMOUNT}) AS n_amounts,
    {zero_if_negligible(f"coalesce(sum({_AMOUNT}), 0)", 1e-6)} AS revenue
FROM merged WHERE date IS NOT NULL GROUP BY 1, 2"""

STREAM_CUSTOMER_STATE = f"""
SELECT customer_id, count(*) AS n_rows, count(amount) AS n_amounts,
    {zero_if_negligible("avg(amount)")} AS avg_amount,
    coalesce({zero_if_negligible("stddev_samp(amount)")}, 0) AS std_amount,
    {zero_if_negligible("min(amount)")} AS min_amount, {zero_if_negligible("max(amount)")} AS max_amount,
    min(date) AS first_transaction, max(date) AS last_transaction_date,
    count(DISTINCT plan_type)::INT AS distinct_plans,
    count(*) FILTER (plan_type = 'Premium') / count(*) AS premium_ratio
FROM (SELECT *, {_AMOUNT} AS amount FROM activity)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_WARNING_SIGNS = f"""
WITH {DATED},
newest_first AS (
    SELECT customer_id,
        list(amount ORDER BY date DESC, row_id DESC) FILTER (amount IS NOT NULL) AS amounts,
        list(plan_type ORDER BY date DESC, row_id DESC) FILTER (plan_type IS NOT NULL) AS plans
    FROM dated GROUP BY customer_id
)
SELECT customer_id, {zero_if_negligible("list_avg(amounts[:3])")} AS short_avg,
    {zero_if_negligible("list_avg(amounts[:6])")} AS long_avg,
    {zero_if_negligible("short_avg - long_avg")} AS trend_score,
    plans[1] AS last_plan, plans[2] AS previous_plan,
    coalesce(plans[2] = 'Premium' AND plans[1] <> 'Premium', false)::INT AS is_downgraded
FROM newest_first"""

STREAM_INACTIVITY_SPELLS = f"""
WITH {DATED},
marked AS (
    SELECT *, date >= INTERVAL 28 DAY
        + lag(date) OVER (PARTITION BY customer_id ORDER BY date, row_id) AS opens
    FROM dated
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY date, row_id) AS spell
    FROM marked
)
SELECT customer_id, min(date) AS spell_start, max(date) AS spell_end, count(*) AS n_rows,
    {zero_if_negligible("coalesce(sum(amount), 0)")} AS total_amount,
    max(date) + INTERVAL 28 DAY <= (SELECT max(date) FROM dated) AS went_quiet
FROM numbered GROUP BY customer_id, spell"""

STREAM_MODEL_METRICS = f"""
WITH {CLASS_ENTRIES}
SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, {CONFUSION_COUNTS},
    {SUMMARY_METRICS}
FROM entries WHERE scored_at IS NOT NULL GROUP BY 1, 2"""
