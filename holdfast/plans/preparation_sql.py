"""DuckDB SQL reference queries for the jobs in ``plans.preparation``."""

from holdfast.operators.features import MODEL_INPUTS
from holdfast.plans.common_sql import (
    ACCOUNT_INPUTS,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    zero_if_negligible,
    finite_or_null,
    feature_positions,
    assign_split,
    unpivot_features,
)
from holdfast.plans.features_sql import feature_ctes


def _encode_and_impute(
    table: str, fit_table: str, input_cols: tuple[str, ...], extra_cols: str
) -> str:
    """Build SQL that label-encodes and mean-imputes ``table`` using values from ``fit_table``.

    ``extra_cols`` is appended to the select list and may reference ``table`` by its alias ``r``.
    """
    select_exprs, joins = [], []
    for name in input_cols:
        if name in TEXT_INPUTS:
            joins.append(f"""LEFT JOIN (
                    SELECT {name} AS value, row_number() OVER (ORDER BY {name}) - 1 AS code
                    FROM {fit_table} WHERE {name} IS NOT NULL GROUP BY {name}
                ) {name}_codes ON r.{name} = {name}_codes.value""")
            value = f"{name}_codes.code"
            fallback = f"count(DISTINCT {name})"
        else:
            value = finite_or_null(f"r.{name}")
            fallback = f"favg({finite_or_null(name)})"
        select_exprs.append(
            f"coalesce({value}, (SELECT {fallback} FROM {fit_table}), 0)::DOUBLE AS {name}"
        )
    return f"SELECT {', '.join(select_exprs)}, {extra_cols} FROM {table} r {' '.join(joins)}"


_INPUTS = ", ".join(ACCOUNT_INPUTS)
_LABELLED = "labelled AS (SELECT * FROM account_profiles WHERE churn IN (0, 1))"
_UNLABELLED = "undecided AS (SELECT * FROM account_profiles WHERE churn IS NULL)"

PREPARED_ACCOUNTS = f"""{_LABELLED},
prepared AS ({_encode_and_impute("labelled", "labelled", ACCOUNT_INPUTS, "account_id, churn")}),
train AS (SELECT * FROM prepared WHERE {assign_split("account_id")} = 'train')"""

LABEL_ENCODE = f"""
SELECT feature AS column_name,
    row_number() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS code,
    value, count(*) AS n_rows
FROM ({unpivot_features("account_profiles", TEXT_INPUTS)}) GROUP BY feature, value"""

PREPARE_TRAINING_TABLE = f"""
WITH {PREPARED_ACCOUNTS} SELECT account_id, {_INPUTS}, churn::DOUBLE AS churn FROM prepared"""

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT favg({name}) FROM train))
        / (SELECT if(stddev_pop({name}) < 1e-9, 1, stddev_pop({name})) FROM train) AS {name}"""
    for name in ACCOUNT_INPUTS
)
SPLIT_AND_SCALE = f"""
WITH {PREPARED_ACCOUNTS}, scaled AS (SELECT account_id, churn, {_Z_SCORES} FROM prepared)
SELECT account_id, {assign_split("account_id")} AS split,
    {", ".join(f"{zero_if_negligible(name)} AS {name}" for name in ACCOUNT_INPUTS)}, churn
FROM scaled"""

PREPROCESSOR_STATE = f"""
WITH {PREPARED_ACCOUNTS},
texts AS (
    SELECT feature, count(DISTINCT value) AS n_classes
    FROM {feature_positions(TEXT_INPUTS)} LEFT JOIN ({unpivot_features("labelled", TEXT_INPUTS)}) USING (feature)
    GROUP BY feature
),
numbers AS (
    SELECT feature, coalesce(favg({finite_or_null("value")}), 0) AS fill
    FROM {feature_positions(NUMERIC_INPUTS)} LEFT JOIN ({unpivot_features("labelled", NUMERIC_INPUTS)}) USING (feature)
    GROUP BY feature
),
moments AS (
    SELECT feature, favg(value) AS mean, stddev_pop(value) AS deviation
    FROM ({unpivot_features("train", ACCOUNT_INPUTS)}) GROUP BY feature
)
SELECT feature, place AS input_index, n_classes, {zero_if_negligible("fill")} AS fill_value,
    {zero_if_negligible("mean")} AS train_mean, {zero_if_negligible("deviation")} AS train_std
FROM {feature_positions(ACCOUNT_INPUTS)}
LEFT JOIN texts USING (feature)
LEFT JOIN numbers USING (feature)
LEFT JOIN moments USING (feature)"""

_UNSEEN_COUNT = " + ".join(
    f"(r.{name} IS NOT NULL AND {name}_codes.code IS NULL)::INT" for name in TEXT_INPUTS
)
_IMPUTED_COUNT = " + ".join(
    f"({finite_or_null('r.' + name)} IS NULL)::INT" for name in NUMERIC_INPUTS
)
_AUDIT_COLUMNS = (
    f"account_id, {_UNSEEN_COUNT} AS n_unseen, {_IMPUTED_COUNT} AS n_filled"
)
APPLY_SAVED_PREPROCESSOR = f"""
WITH {_LABELLED}, {_UNLABELLED}
SELECT account_id, {_INPUTS}, n_unseen, n_filled
FROM ({_encode_and_impute("undecided", "labelled", ACCOUNT_INPUTS, _AUDIT_COLUMNS)})"""

_LABELLED_FEATURES = f"""{feature_ctes("activity")},
labelled AS (SELECT * FROM features WHERE churn IN (0, 1))"""

CHURN_DESIGN_MATRIX = f"""
WITH {_LABELLED_FEATURES}
SELECT row_id, {assign_split("row_id")} AS split, [{", ".join(MODEL_INPUTS)}] AS features,
    churn::DOUBLE AS label
FROM ({_encode_and_impute("labelled", "labelled", MODEL_INPUTS, "row_id, churn")})"""

TRAIN_TEST_SPLIT = """
SELECT row_id,
    if(row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= (count(*) OVER () + 4) // 5,
        'test', 'train') AS split
FROM activity"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH usable AS (SELECT * FROM activity WHERE customer_id IS NOT NULL AND churn IN (0, 1)),
sides AS (
    SELECT 'row' AS scheme, {assign_split("row_id")} AS split, customer_id, churn FROM usable
    UNION ALL SELECT 'customer', {assign_split("customer_id")}, customer_id, churn FROM usable
),
marked AS (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY scheme, customer_id) = 2 AS shared FROM sides
)
SELECT scheme, split, count(churn) AS n_rows, count(DISTINCT customer_id) AS customers,
    avg(churn) AS churn_rate, count(DISTINCT customer_id) FILTER (shared) AS shared_customers,
    count(*) FILTER (shared) AS shared_rows
FROM (VALUES ('row', 'train'), ('row', 'test'), ('customer', 'train'), ('customer', 'test'))
    grid(scheme, split)
LEFT JOIN marked USING (scheme, split) GROUP BY scheme, split"""

_CORRELATION_COLUMNS = (
    *[name for name in MODEL_INPUTS if name not in TEXT_INPUTS],
    "churn",
)
FEATURE_CORRELATIONS = f"""
WITH {_LABELLED_FEATURES},
cells AS (
    UNPIVOT (SELECT row_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in _CORRELATION_COLUMNS)} FROM labelled)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE value
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        if(least(stddev_pop(a.value), stddev_pop(b.value)) < 1e-9, NULL, corr(a.value, b.value))
            AS r
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY 1, 2
),
names AS (SELECT feature FROM {feature_positions(_CORRELATION_COLUMNS)}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM names a JOIN names b ON a.feature < b.feature
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_rows, {zero_if_negligible("r")} AS correlation
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)"""

FEATURE_DRIFT = f"""
WITH {_LABELLED}, {_UNLABELLED},
cells AS (
    SELECT feature, {finite_or_null("value")} AS x, true AS is_base
    FROM ({unpivot_features("labelled", NUMERIC_INPUTS)})
    UNION ALL
    SELECT feature, {finite_or_null("value")}, false FROM ({unpivot_features("undecided", NUMERIC_INPUTS)})
),
ranked AS (
    SELECT feature, x, cume_dist() OVER (PARTITION BY feature ORDER BY x) AS covered
    FROM cells WHERE is_base AND x IS NOT NULL
),
cuts AS (
    SELECT feature, list_distinct([min(x) FILTER (covered >= 0.25), min(x) FILTER (covered >= 0.5),
        min(x) FILTER (covered >= 0.75)]) AS cuts
    FROM ranked GROUP BY feature
),
shares AS (
    SELECT feature, if(x IS NULL, -1, coalesce(len([c FOR c IN cuts IF c < x]), 0)) AS bin,
        count(*) FILTER (is_base) / nullif((SELECT count(*) FROM labelled), 0) AS base_share,
        count(*) FILTER (NOT is_base) / nullif((SELECT count(*) FROM undecided), 0) AS new_share
    FROM cells LEFT JOIN cuts USING (feature) GROUP BY 1, 2
),
raised AS (
    SELECT *, if(base_share < 0.0001, 0.0001, base_share) AS b,
        if(new_share < 0.0001, 0.0001, new_share) AS n
    FROM shares
)
SELECT feature, sum((n - b) * ln(n / b)) AS stability_index,
    sum(base_share * (bin = -1)::INT) AS base_missing,
    sum(new_share * (bin = -1)::INT) AS new_missing
FROM {feature_positions(NUMERIC_INPUTS)} LEFT JOIN raised USING (feature) GROUP BY feature"""
