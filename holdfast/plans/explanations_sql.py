"""DuckDB reference queries for the jobs in ``plans.explanations`` that need no fitted model."""

from holdfast.plans.common_sql import (
    ACCOUNT_INPUTS,
    zero_if_negligible,
    assign_split,
    unpivot_features,
)
from holdfast.plans.preparation_sql import PREPARED_ACCOUNTS

QUARTILE_PROFILE = f"""
WITH {PREPARED_ACCOUNTS},
cells AS ({unpivot_features("train", ACCOUNT_INPUTS)}),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS xs, count(*) AS total FROM cells GROUP BY feature
),
edges AS (
    SELECT feature, total, [xs[1]] || list_sort(list_distinct([
        xs[floor(p)::BIGINT] + (p - floor(p)) * (xs[ceil(p)::BIGINT] - xs[floor(p)::BIGINT])
        FOR p IN [1 + k * (total - 1) / 4 FOR k IN [1, 2, 3]]
    ])) || [xs[-1]] AS edges
    FROM sorted
),
bins AS (
    SELECT feature, total, (i - 1)::INT AS bin, edges[i] AS lo, edges[i + 1] AS hi
    FROM edges, unnest(range(1, len(edges))) places(i)
)
SELECT b.feature, bin, {zero_if_negligible("lo")} AS lo, {zero_if_negligible("hi")} AS hi, count(value) AS n,
    count(value) / total AS freq, {zero_if_negligible("favg(value)")} AS mean,
    {zero_if_negligible("stddev_pop(value)")} AS std
FROM bins b LEFT JOIN cells c ON b.feature = c.feature AND value <= hi AND (value > lo OR bin = 0)
GROUP BY b.feature, bin, b.lo, b.hi, total"""

SAMPLE_INSTANCES = f"""
SELECT row_number() OVER (ORDER BY md5('explain:' || account_id), account_id)::INT AS pick,
    account_id, customer_id, churn
FROM account_profiles WHERE churn IN (0, 1) AND {assign_split("account_id")} = 'test'
QUALIFY pick <= 50"""
