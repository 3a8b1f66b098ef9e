"""DuckDB reference queries for the jobs in ``plans.evaluation``."""

from holdfast.plans.common_sql import (
    CLASS_ENTRIES,
    CONFUSION_COUNTS,
    DATED,
    SUMMARY_METRICS,
    plan_group,
)
from holdfast.plans.features_sql import feature_ctes

_PROBABILITY_ENTRIES = """entries AS (
    SELECT DISTINCT * FROM score_log
    WHERE model_name IS NOT NULL AND label IN (0, 1) AND probability BETWEEN 0 AND 1
)"""

CONFUSION_MATRIX = f"""
WITH {CLASS_ENTRIES}, classes(id, name) AS (VALUES (0, 'No Churn'), (1, 'Churn'))
SELECT model_name, a.id AS actual, p.id AS predicted, a.name AS actual_name,
    p.name AS predicted_name, count(*) FILTER (label = a.id AND prediction = p.id) AS n
FROM entries, classes a, classes p GROUP BY ALL"""

ACCURACY_AND_F1 = f"""
WITH {CLASS_ENTRIES},
counts AS (SELECT model_name, count(*) AS n, {CONFUSION_COUNTS} FROM entries GROUP BY model_name)
SELECT model_name, n, {SUMMARY_METRICS}, greatest(tp + fn, tn + fp) / n AS majority_accuracy
FROM counts"""

CLASSIFICATION_REPORT = f"""
WITH {CLASS_ENTRIES},
counts AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS hits
    FROM entries, range(2) classes(class) GROUP BY ALL
),
classes AS (
    SELECT model_name, class || '.0' AS entry,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
    FROM counts
)
SELECT model_name, entry, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

METRICS_JSON_EXPORT = f"""
WITH report AS ({CLASSIFICATION_REPORT}), headlines AS ({ACCURACY_AND_F1})
SELECT model_name, entry || '/precision' AS path, "precision" AS value FROM report
UNION ALL SELECT model_name, entry || '/recall', recall FROM report
UNION ALL SELECT model_name, entry || '/f1-score', f1 FROM report
UNION ALL SELECT model_name, entry || '/support', support FROM report
UNION ALL SELECT model_name, 'accuracy', accuracy FROM headlines
UNION ALL SELECT model_name, 'f1_score', f1 FROM headlines"""

RISK_RULE_EVALUATION = f"""
WITH {feature_ctes("activity")},
predictions AS (
    SELECT days, churn AS label, (gap_days >= days)::INT AS prediction
    FROM range(1, 121) thresholds(days) LEFT JOIN windowed ON true
)
SELECT days::INT AS threshold_days, {CONFUSION_COUNTS}, {SUMMARY_METRICS}
FROM predictions GROUP BY days"""

PROBABILITY_QUALITY = f"""
WITH {_PROBABILITY_ENTRIES},
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM entries WINDOW w AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name, count(*) AS n, count(*) FILTER (label = 1) AS positives,
    avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))) AS log_loss,
    avg((probability - label) ** 2) AS brier,
    (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
        / nullif(positives * (n - positives), 0) AS roc_auc
FROM ranked GROUP BY model_name"""

THRESHOLD_SWEEP = f"""
WITH {_PROBABILITY_ENTRIES},
counts AS (
    SELECT model_name, pct::INT AS threshold_pct,
        count(*) FILTER (probability > pct / 100) AS flagged,
        count(*) FILTER (probability > pct / 100 AND label = 1) AS tp,
        coalesce(tp / nullif(flagged, 0), 0) AS "precision",
        coalesce(tp / nullif(sum(label), 0), 0) AS recall,
        coalesce(2 * tp / nullif(flagged + sum(label), 0), 0) AS f1
    FROM entries, range(1, 100) thresholds(pct) GROUP BY model_name, pct
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS best
FROM counts"""

RISK_DECILES = f"""
WITH {_PROBABILITY_ENTRIES},
placed AS (
    SELECT *, count(*) OVER model AS total, sum(label) OVER model AS all_churners,
        row_number() OVER (model ORDER BY probability DESC, score_id) - 1 AS place
    FROM entries WINDOW model AS (PARTITION BY model_name)
),
deciles AS (
    SELECT model_name, (10 * place // total + 1)::INT AS decile, total, all_churners,
        count(*) AS n, count(*) FILTER (label = 1) AS churners, avg(probability) AS mean_probability
    FROM placed GROUP BY ALL
)
SELECT model_name, decile, n, churners, mean_probability, churners / n AS churn_rate,
    churn_rate / nullif(all_churners / total, 0) AS lift,
    sum(churners) OVER (PARTITION BY model_name ORDER BY decile) / nullif(all_churners, 0)
        AS captured
FROM deciles"""

MODEL_HEAD_TO_HEAD = f"""
WITH {CLASS_ENTRIES},
verdicts AS (
    SELECT *, label = prediction AS hit FROM entries
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, customer_id, scored_at)
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS cases,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    (only_b_right - only_a_right) / cases AS accuracy_gain
FROM verdicts a JOIN verdicts b USING (customer_id, scored_at)
WHERE a.model_name < b.model_name GROUP BY 1, 2"""

METRICS_BY_PLAN = f"""
WITH {CLASS_ENTRIES}, {DATED},
plans AS (
    SELECT customer_id, date, arg_max({plan_group("plan_type")}, row_id) AS tier
    FROM dated WHERE plan_type IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT model_name, coalesce(tier, 'Unknown') AS plan_group, count(*) AS n, {CONFUSION_COUNTS}
    FROM entries e ASOF LEFT JOIN plans p ON e.customer_id = p.customer_id AND scored_at >= date
    GROUP BY 1, 2
)
SELECT model_name, plan_group, n, tp + fn AS churners, {SUMMARY_METRICS} FROM counts"""

RETENTION_TARGETS = f"""
WITH {DATED},
scores AS (
    SELECT customer_id, last(probability ORDER BY scored_at, score_id) AS probability
    FROM score_log
    WHERE model_name = 'BoostedV2' AND scored_at IS NOT NULL AND probability BETWEEN 0 AND 1
    GROUP BY customer_id
),
customers AS (
    SELECT customer_id,
        last(plan_type ORDER BY date, row_id) FILTER (plan_type IS NOT NULL) AS plan,
        list(amount ORDER BY date DESC, row_id DESC) FILTER (amount IS NOT NULL) AS amounts
    FROM dated GROUP BY customer_id
),
risks AS (
    SELECT {plan_group("plan")} AS plan_group, customer_id, probability,
        list_avg(amounts[:3]) AS recent_spend, probability * recent_spend AS revenue_at_risk
    FROM scores JOIN customers USING (customer_id)
)
SELECT plan_group,
    row_number() OVER (
        PARTITION BY plan_group ORDER BY round(revenue_at_risk, 6) DESC, customer_id
    )::INT AS rank,
    customer_id, probability, recent_spend, revenue_at_risk
FROM risks WHERE probability > 0.5 AND round(revenue_at_risk, 6) > 0 QUALIFY rank <= 100"""
