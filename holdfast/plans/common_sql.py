"""DuckDB SQL fragments shared across job definitions."""

TEXT_INPUTS = ("customer_id", "plan_type", "district", "payment_method")
NUMERIC_INPUTS = (
    "age",
    "monthly_fee",
    "discount_rate",
    "usage_hours",
    "usage_growth",
    "support_calls",
    "payment_delay",
    "balance",
    "auto_renew",
    "terms_version",
)
ACCOUNT_INPUTS = TEXT_INPUTS + NUMERIC_INPUTS

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
SUMMARY_METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, replacing NaN and infinity with null."""
    return f"if(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def zero_if_negligible(expr: str, tolerance: float = 1e-9) -> str:
    """Return SQL that replaces near-zero values with 0 to remove floating-point noise."""
    return f"if(abs({expr}) < {tolerance}, 0, {expr})"


def whole_days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def plan_group(plan_col: str) -> str:
    """Return SQL that maps a plan to its tier, or to ``Other`` if it is null or unrecognized."""
    return f"if({plan_col} IN ('Basic', 'Standard', 'Premium'), {plan_col}, 'Other')"


def assign_split(key_col: str) -> str:
    """Return SQL that assigns a row to the ``train`` or ``test`` split by hashing its key."""
    return f"if(md5('42:' || {key_col}) < '33333334', 'test', 'train')"


def unpivot_features(table: str, columns: tuple[str, ...]) -> str:
    """Return SQL that unpivots columns into rows of ``feature``, ``place`` (index) and ``value``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {position} AS place, {name} AS value FROM {table}"
        for position, name in enumerate(columns)
    )


def feature_positions(columns: tuple[str, ...]) -> str:
    """Return a ``VALUES`` table mapping each column name (``feature``) to its index (``place``)."""
    values = ", ".join(
        f"('{name}', {position})" for position, name in enumerate(columns)
    )
    return f"(VALUES {values}) inputs(feature, place)"


DATED = f"""dated AS (
    SELECT *, {finite_or_null("transaction_amount")} AS amount
    FROM activity WHERE customer_id IS NOT NULL AND date IS NOT NULL
)"""
CLASS_ENTRIES = """entries AS (
    SELECT DISTINCT * FROM score_log
    WHERE model_name IS NOT NULL AND label IN (0, 1) AND prediction IN (0, 1)
)"""
