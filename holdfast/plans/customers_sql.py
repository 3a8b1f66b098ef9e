"""DuckDB reference queries for the jobs in ``plans.customers``."""

from holdfast.plans.common_sql import (
    DATED,
    zero_if_negligible,
    finite_or_null,
    plan_group,
    whole_days,
)
from holdfast.plans.features_sql import feature_ctes

ACTIVITY_QUALITY_REPORT = f"""
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month, count(*) AS n_rows,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (customer_id IS NULL) AS no_customer,
    count(*) FILTER (issuing_date IS NULL) AS no_issuing_date,
    count(*) FILTER (plan_type IS NULL) AS no_plan,
    count(*) FILTER ({finite_or_null("transaction_amount")} IS NULL) AS no_amount,
    count(*) FILTER ({finite_or_null("transaction_amount")} < 0) AS negative_amount,
    count(*) FILTER (plan_type NOT IN ('Basic', 'Standard', 'Premium')) AS unknown_plan,
    count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS bad_label,
    count(*) FILTER (date < issuing_date) AS before_issue
FROM activity GROUP BY 1"""

DUPLICATE_KEY_AUDIT = """
SELECT customer_id, date, count(*) AS n_rows,
    count(DISTINCT (issuing_date, transaction_amount, plan_type, churn)) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM activity WHERE customer_id IS NOT NULL AND date IS NOT NULL
GROUP BY customer_id, date HAVING count(*) > 1"""

FILL_ACCURACY = f"""
WITH amounts AS (
    SELECT customer_id, {finite_or_null("transaction_amount")} AS x FROM activity WHERE x IS NOT NULL
),
plans AS (
    SELECT customer_id, plan_type, count(*) AS n
    FROM activity WHERE plan_type IS NOT NULL GROUP BY ALL
),
guesses AS (
    SELECT customer_id, hidden.plan_type,
        first(p.plan_type ORDER BY p.n - (p.plan_type = hidden.plan_type)::INT DESC, p.plan_type)
            AS guess
    FROM plans hidden JOIN plans p USING (customer_id) GROUP BY customer_id, hidden.plan_type
),
losses AS (
    SELECT 'transaction_amount' AS column_name, customer_id, count(*) OVER w AS known,
        (x - (sum(x) OVER w - x) / nullif(count(*) OVER w - 1, 0)) ** 2 AS loss
    FROM amounts WINDOW w AS (PARTITION BY customer_id)
    UNION ALL
    SELECT 'plan_type', customer_id, count(*) OVER (PARTITION BY customer_id),
        (guess <> plan_type)::INT
    FROM activity JOIN guesses USING (customer_id, plan_type)
)
SELECT column_name, (2 ** floor(log2(known)))::BIGINT AS min_known,
    count(DISTINCT customer_id) AS customers, count(*) AS n_values,
    if(column_name = 'plan_type', avg(loss), sqrt(avg(loss))) AS error
FROM losses WHERE customer_id IS NOT NULL AND known > 1 GROUP BY 1, 2"""

CHURN_WINDOW_LABELS = f"""
WITH {DATED}
SELECT customer_id, max(date) FILTER (date < '2024-01-01') AS last_seen,
    count(*) FILTER (date::DATE BETWEEN '2024-01-01' AND '2024-02-28') AS window_rows,
    (window_rows = 0)::INT AS silent,
    last(churn ORDER BY date, row_id) FILTER (churn IN (0, 1)) AS supplied_churn,
    silent = supplied_churn AS agrees
FROM dated GROUP BY customer_id HAVING last_seen IS NOT NULL"""

PLAN_TRANSITION_MATRIX = f"""
WITH {feature_ctes("activity")}
SELECT a.plan_type AS from_plan, b.plan_type AS to_plan, count(*) AS moves,
    count(DISTINCT a.customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY a.plan_type) AS share
FROM cleaned a JOIN cleaned b ON a.customer_id = b.customer_id AND a.seq + 1 = b.seq
WHERE a.plan_type IS NOT NULL GROUP BY a.plan_type, b.plan_type"""

PLAN_SPELLS = f"""
WITH {DATED},
marked AS (
    SELECT *, plan_type IS DISTINCT FROM
        lag(plan_type) OVER (PARTITION BY customer_id ORDER BY date, row_id) AS opens
    FROM dated WHERE plan_type IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY date, row_id) AS spell
    FROM marked
)
SELECT customer_id, spell, plan_type, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY customer_id ORDER BY spell) AS valid_to, count(*) AS n_rows
FROM numbered GROUP BY customer_id, spell, plan_type"""

MONTHLY_CUSTOMER_FLOW = f"""
WITH {DATED},
present AS (SELECT DISTINCT customer_id, date_trunc('month', date) AS month FROM dated),
firsts AS (SELECT min(month) AS month FROM present GROUP BY customer_id),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM present
),
counted AS (
    SELECT month,
        (SELECT count(*) FROM present p WHERE p.month = c.month) AS active,
        (SELECT count(*) FROM present p WHERE p.month = c.month - INTERVAL 1 MONTH) AS earlier,
        (SELECT count(*) FROM firsts f WHERE f.month = c.month) AS joined,
        (SELECT count(*) FROM present p JOIN present q USING (customer_id)
         WHERE p.month = c.month AND q.month = p.month - INTERVAL 1 MONTH) AS retained
    FROM calendar c
)
SELECT month::DATE AS month, active, joined, retained, active - joined - retained AS returned,
    earlier - retained AS lapsed, lapsed / nullif(earlier, 0) AS lapse_rate
FROM counted"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', min(issuing_date))::DATE AS cohort
    FROM activity WHERE customer_id IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort),
cells AS (
    SELECT cohort, date_diff('month', cohort, date::DATE)::INT AS tenure_month, cohort_size,
        count(DISTINCT customer_id) AS active,
        coalesce(sum({finite_or_null("transaction_amount")}), 0) AS total
    FROM activity JOIN members USING (customer_id) JOIN sizes USING (cohort) GROUP BY ALL
)
SELECT cohort, tenure_month, cohort_size, active, active / cohort_size AS retention,
    {zero_if_negligible("total")} AS revenue
FROM cells WHERE tenure_month >= 0"""

CHURN_BY_SEGMENT = f"""
WITH {feature_ctes("activity")},
downgrades AS (SELECT customer_id, max(is_downgraded) AS ever FROM features GROUP BY customer_id)
SELECT {plan_group("plan_type")} AS plan_group, coalesce(transaction_level, -1) AS spend_level,
    count(*) AS customers, count(*) FILTER (churn IN (0, 1)) AS labelled,
    count(*) FILTER (churn = 1) AS churned, churned / nullif(labelled, 0) AS churn_rate,
    count(*) FILTER (ever = 1) AS ever_downgraded
FROM latest JOIN downgrades USING (customer_id) GROUP BY 1, 2"""

# The exact distinct counts that approx_active_customers estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {DATED},
grouped AS (
    SELECT date_trunc('month', date)::DATE AS month, {plan_group("plan_type")} AS plan_group,
        customer_id
    FROM dated
),
cells AS (SELECT month, plan_group, count(*) AS n_rows FROM grouped GROUP BY ALL)
SELECT c.month, c.plan_group, n_rows,
    count(DISTINCT customer_id) FILTER (g.month = c.month) AS active_1m,
    count(DISTINCT customer_id) FILTER (g.month > c.month - INTERVAL 3 MONTH) AS active_3m,
    count(DISTINCT customer_id) FILTER (g.month > c.month - INTERVAL 6 MONTH) AS active_6m
FROM cells c JOIN grouped g ON c.plan_group = g.plan_group AND g.month <= c.month GROUP BY ALL"""

TENURE_SURVIVAL = f"""
WITH {DATED},
customers AS (
    SELECT min(issuing_date) AS issued, min(date) AS first_date, max(date) AS last_date,
        coalesce(last(churn ORDER BY date, row_id) FILTER (churn IN (0, 1)), 0) = 1 AS gone,
        first(plan_type ORDER BY date, row_id) FILTER (plan_type IS NOT NULL) AS plan
    FROM dated GROUP BY customer_id HAVING issued IS NOT NULL
),
stays AS (
    SELECT {plan_group("plan")} AS plan_group, gone,
        if(gone, last_date, greatest(last_date, TIMESTAMP '2024-03-01')) AS followed_to,
        greatest({whole_days("issued", "first_date")}, 0) // 30 AS entry,
        greatest({whole_days("issued", "followed_to")}, 0) // 30 AS exit
    FROM customers
),
months AS (SELECT plan_group, unnest(range(max(exit) + 1))::INT AS m FROM stays GROUP BY 1),
counted AS (
    SELECT plan_group, m AS tenure_month, count(*) FILTER (m BETWEEN entry AND exit) AS at_risk,
        count(*) FILTER (m = exit AND gone) AS churned,
        count(*) FILTER (m = exit AND NOT gone) AS censored
    FROM months JOIN stays USING (plan_group) GROUP BY ALL
)
SELECT *, product(1 - churned / greatest(at_risk, 1))
    OVER (PARTITION BY plan_group ORDER BY tenure_month) AS survival
FROM counted"""
