"""DuckDB reference queries for the jobs in ``plans.features``."""

from holdfast.plans.common_sql import (
    DATED,
    zero_if_negligible,
    finite_or_null,
    whole_days,
)

MODEL_COLUMNS = """row_id, customer_id, transaction_amount, transaction_gap, spending_variability,
    loyalty_score, high_churn_risk, transaction_trend_score, plan_type, is_downgraded, is_upgraded,
    total_transactions, premium_ratio, standard_ratio, basic_ratio, churn"""


def feature_ctes(source: str) -> str:
    """Return the ``modes``, ``cleaned``, ``features`` and ``latest`` CTEs and their dependencies."""
    return f"""
modes AS (
    SELECT customer_id, plan_type AS modal_plan, count(*) AS modal_rows
    FROM {source} WHERE plan_type IS NOT NULL GROUP BY customer_id, plan_type
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, plan_type) = 1
),
means AS (
    SELECT customer_id, avg({finite_or_null("transaction_amount")}) AS mean FROM {source} GROUP BY ALL
),
cleaned AS (
    SELECT row_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY date NULLS LAST, row_id) AS seq,
        customer_id, date, issuing_date,
        coalesce({finite_or_null("transaction_amount")}, {zero_if_negligible("mean")}) AS transaction_amount,
        coalesce(plan_type, modal_plan) AS plan_type, churn
    FROM {source} JOIN means USING (customer_id) LEFT JOIN modes USING (customer_id)
),
whole AS (
    SELECT customer_id, min(date) AS first_transaction, max(date) AS last_transaction_date,
        count(transaction_amount) AS total_transactions,
        {zero_if_negligible("avg(transaction_amount)")} AS avg_transaction_amount,
        coalesce({zero_if_negligible("stddev_samp(transaction_amount)")}, 0) AS std_transaction_amount,
        max(transaction_amount) AS max_transaction, min(transaction_amount) AS min_transaction,
        first(plan_type ORDER BY seq) AS first_plan, last(plan_type ORDER BY seq) AS last_plan,
        (count(DISTINCT plan_type) - 1)::INT AS plan_switch_count,
        count(*) FILTER (plan_type = 'Premium') / count(*) AS premium_ratio,
        count(*) FILTER (plan_type = 'Standard') / count(*) AS standard_ratio,
        count(*) FILTER (plan_type = 'Basic') / count(*) AS basic_ratio
    FROM cleaned GROUP BY customer_id
),
windowed AS (
    SELECT *, lag(transaction_amount) OVER w AS prev_transaction,
        coalesce({whole_days("lag(date) OVER w", "date")}, 0) AS gap_days,
        coalesce(lag(plan_type) OVER w = 'Premium', false) AS was_premium,
        coalesce(plan_type = 'Premium', false) AS is_premium,
        avg(transaction_amount) OVER (w ROWS 2 PRECEDING) AS short_mean,
        avg(transaction_amount) OVER (w ROWS 5 PRECEDING) AS long_mean,
        sum(transaction_amount) OVER (w ROWS UNBOUNDED PRECEDING) AS total
    FROM cleaned WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
),
features AS (
    SELECT *, {zero_if_negligible("transaction_amount - prev_transaction")} AS transaction_trend,
        gap_days / 30 AS inactive_months,
        {whole_days("last_transaction_date", "TIMESTAMP '2024-03-01'")} AS days_since_last_txn,
        {whole_days("issuing_date", "date")} AS customer_tenure_days,
        {zero_if_negligible("short_mean")} AS transaction_amount_3m_avg,
        {zero_if_negligible("long_mean")} AS transaction_amount_6m_avg,
        (was_premium AND NOT is_premium)::INT AS is_downgraded,
        (is_premium AND NOT was_premium)::INT AS is_upgraded,
        {zero_if_negligible("total")} AS cumulative_transaction,
        if(round(total, 6) > 0, least(ceil(round(total, 6) / 100) - 1, 32), NULL)::INT
            AS transaction_level,
        days_since_last_txn / nullif(customer_tenure_days, 0) AS transaction_gap,
        std_transaction_amount / nullif(avg_transaction_amount, 0) AS spending_variability,
        customer_tenure_days * cumulative_transaction / nullif(plan_switch_count + 1, 0)
            AS loyalty_score,
        (gap_days >= 28)::INT AS high_churn_risk,
        {zero_if_negligible("short_mean - long_mean")} AS transaction_trend_score
    FROM windowed JOIN whole USING (customer_id)
),
latest AS (
    SELECT * FROM features
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY date DESC NULLS LAST, row_id DESC
    ) = 1
)"""


_WITH_FEATURES = f"WITH {feature_ctes('activity')}"

CLEAN_ACTIVITY = f"{_WITH_FEATURES} SELECT * FROM cleaned"

CHURN_FEATURES = f"{_WITH_FEATURES} SELECT {MODEL_COLUMNS} FROM features"

FULL_FEATURE_TABLE = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, date, issuing_date, transaction_amount, plan_type, churn,
    prev_transaction, transaction_trend, inactive_months, first_transaction, last_transaction_date,
    days_since_last_txn, customer_tenure_days, total_transactions, avg_transaction_amount,
    std_transaction_amount, max_transaction, min_transaction, transaction_amount_3m_avg,
    transaction_amount_6m_avg, first_plan, last_plan, plan_switch_count, premium_ratio,
    standard_ratio, basic_ratio, is_downgraded, is_upgraded, cumulative_transaction,
    transaction_level, transaction_gap, spending_variability, loyalty_score, high_churn_risk,
    transaction_trend_score
FROM features"""

LATEST_CUSTOMER_FEATURES = f"""{_WITH_FEATURES}
SELECT row_id, date, {MODEL_COLUMNS.removeprefix("row_id,")} FROM latest"""

TRANSACTION_CHANGES = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, transaction_amount, prev_transaction, transaction_trend FROM features"""

INACTIVITY_GAPS = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, gap_days, inactive_months, high_churn_risk FROM features"""

RECENCY_AND_TENURE = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, first_transaction, last_transaction_date, days_since_last_txn,
    customer_tenure_days, transaction_gap
FROM features"""

ROLLING_SPEND = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, transaction_amount_3m_avg, transaction_amount_6m_avg,
    transaction_trend_score
FROM features"""

CUMULATIVE_SPEND_LEVEL = f"""{_WITH_FEATURES}
SELECT row_id, customer_id, cumulative_transaction, transaction_level FROM features"""

CUSTOMER_MODAL_PLAN = f"""{_WITH_FEATURES}
SELECT customer_id, modal_plan, coalesce(modal_rows, 0) AS modal_rows,
    count(*) FILTER (plan_type IS NULL) AS missing_rows, count(*) AS n_rows
FROM activity LEFT JOIN modes USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""

CUSTOMER_SPEND_STATS = f"""{_WITH_FEATURES}
SELECT customer_id, total_transactions, avg_transaction_amount, std_transaction_amount,
    max_transaction, min_transaction, spending_variability
FROM features WHERE seq = 1"""

CUSTOMER_PLAN_PROFILE = f"""{_WITH_FEATURES}
SELECT customer_id, first_plan, last_plan, plan_switch_count, premium_ratio, standard_ratio,
    basic_ratio
FROM whole"""

POINT_IN_TIME_FEATURES = f"""
WITH {DATED},
past AS (
    SELECT *, count(amount) OVER w AS n, sum(amount) OVER w AS total, avg(amount) OVER w AS mean,
        stddev_samp(amount) OVER w AS deviation,
        map_entries(histogram(plan_type) OVER w) AS plans,
        avg(coalesce(plan_type = 'Premium', false)::INT) OVER w AS premium_ratio
    FROM dated
    WINDOW w AS (PARTITION BY customer_id ORDER BY date, row_id ROWS UNBOUNDED PRECEDING)
)
SELECT row_id, customer_id, {zero_if_negligible("coalesce(amount, mean)")} AS transaction_amount,
    coalesce(plan_type, list_min([{{'n': -(p.value::BIGINT), 'plan': p.key}} FOR p IN plans]).plan)
        AS plan_type,
    n AS total_transactions, {zero_if_negligible("total")} AS cumulative_transaction,
    {zero_if_negligible("mean")} AS avg_transaction_amount,
    coalesce({zero_if_negligible("deviation")}, 0) AS std_transaction_amount,
    coalesce(len(plans), 0)::INT AS distinct_plans, premium_ratio
FROM past"""

CALENDAR_ROLLING_SPEND = f"""
WITH {DATED},
spans AS (
    SELECT row_id, customer_id,
        count(amount) OVER short AS n_90d, avg(amount) OVER short AS short_mean,
        count(amount) OVER long AS n_180d, avg(amount) OVER long AS long_mean
    FROM dated
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY epoch_us(date)),
        short AS (timeline RANGE 90 * 86400000000 - 1 PRECEDING),
        long AS (timeline RANGE 180 * 86400000000 - 1 PRECEDING)
)
SELECT row_id, customer_id, n_90d, {zero_if_negligible("short_mean")} AS avg_90d,
    n_180d, {zero_if_negligible("long_mean")} AS avg_180d, {zero_if_negligible("short_mean - long_mean")} AS trend
FROM spans"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
WITH {DATED},
known AS (
    SELECT midnight, customer_id, count(*) AS n_rows, coalesce(sum(amount), 0) AS total,
        list(amount ORDER BY date DESC, row_id DESC) FILTER (amount IS NOT NULL) AS amounts,
        max(date) AS last_date,
        last(plan_type ORDER BY date, row_id) FILTER (plan_type IS NOT NULL) AS last_plan
    FROM dated
    JOIN generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)
        cutoffs(midnight) ON date < midnight
    GROUP BY midnight, customer_id
)
SELECT midnight::DATE AS cutoff, customer_id, n_rows, {zero_if_negligible("total")} AS total_amount,
    {zero_if_negligible("list_avg(amounts[:3])")} AS recent_avg,
    {whole_days("last_date", "midnight")} AS days_since_last_txn, last_plan
FROM known"""
