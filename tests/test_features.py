import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.functions.dates import epoch_micros, timestamp_ntz_literal, elapsed_days
from holdfast.operators.backtest import compute_point_in_time_features, build_snapshots
from holdfast.operators.calendar_spend import compute_trailing_spend
from holdfast.operators.features import (
    ALL_FEATURES,
    MODEL_SCHEMA,
    derive_features,
    latest_features,
    model_features,
)
from holdfast.operators.plan_moves import build_plan_intervals
from holdfast.plans import features as jobs
from holdfast.settings import TASK_ROWS_KEY, FeatureSettings
from holdfast.sources.tables import SCHEMAS, read_table, create_local_table
from tests.awkward_tables import write_tables
from tests.support import (
    large_table_settings,
    assert_same_rows,
    configured,
    get_physical_plan,
)

NEW_YEAR = datetime(2023, 1, 1)

# Deliberately unsorted. A has a null amount and a three-way tie for the plan mode; C has no plan.
EXAMPLE_ROWS = [
    (8, "B", datetime(2023, 12, 1), datetime(2023, 11, 1), 3200.5, "Standard", 0),
    (5, "A", datetime(2023, 5, 1), NEW_YEAR, 200, "Premium", 1),
    (10, "C", datetime(2023, 2, 28), NEW_YEAR, 30, None, 1),
    (1, "A", datetime(2023, 1, 1), NEW_YEAR, 40, "Premium", 1),
    (3, "A", datetime(2023, 3, 1), NEW_YEAR, 60, None, 1),
    (2, "A", datetime(2023, 2, 1), NEW_YEAR, None, "Basic", 1),
    (9, "C", datetime(2023, 2, 1), NEW_YEAR, 10, None, 1),
    (7, "A", datetime(2023, 7, 1), NEW_YEAR, 100, "Standard", 1),
    (4, "A", datetime(2023, 4, 1), NEW_YEAR, 150, "Basic", 1),
    (6, "A", datetime(2023, 6, 1), NEW_YEAR, 50, "Standard", 1),
]
# Hand-computed values for row_id 1 to 10.
EXPECTED_FEATURES = {
    "transaction_amount": [40, 100, 60, 150, 200, 50, 100, 3200.5, 10, 30],
    "plan_type": ["Premium", *["Basic"] * 3, "Premium", *["Standard"] * 3, None, None],
    "is_downgraded": [0, 1, 0, 0, 0, 1, 0, 0, 0, 0],
    "is_upgraded": [1, 0, 0, 0, 1, 0, 0, 0, 0, 0],
    "high_churn_risk": [0, 1, 1, 1, 1, 1, 1, 0, 0, 0],
    "plan_switch_count": [*[2] * 7, 0, -1, -1],
    "transaction_level": [0, 1, 1, 3, 5, 5, 6, 32, 0, 0],
    "transaction_gap": [
        *[None, 7.870968, 4.135593, 2.711111, 2.033333, 1.615894, 1.348066],
        *[3.033333, 11.838710, 6.327586],
    ],
    "spending_variability": [*[0.580230] * 7, 0, 0.707107, 0.707107],
    "loyalty_score": [
        *[0, 1446.666667, 3933.333333, 10500, 22000, 30200, 42233.333333],
        *[96015, None, None],
    ],
    "transaction_trend_score": [
        0,
        0,
        0,
        15.833333,
        26.666667,
        33.333333,
        6.666667,
        0,
        0,
        0,
    ],
    "total_transactions": [*[7] * 7, 1, 2, 2],
    "premium_ratio": [*[2 / 7] * 7, 0, 0, 0],
    "standard_ratio": [*[2 / 7] * 7, 1, 0, 0],
    "basic_ratio": [*[3 / 7] * 7, 0, 0, 0],
}


def make_customer_history(spark, amounts, days_apart=1):
    """Build an activity DataFrame for one customer with the given transaction amounts."""
    rows = [
        (
            i,
            "A",
            NEW_YEAR + timedelta(days=i * days_apart),
            NEW_YEAR,
            amount,
            "Basic",
            0,
        )
        for i, amount in enumerate(amounts)
    ]
    return create_local_table(spark, SCHEMAS["activity"], rows)


def collect_columns(df):
    return df.orderBy("row_id").toArrow().to_pydict()


def test_features_match_hand_computed_values(spark):
    derived = collect_columns(
        derive_features(create_local_table(spark, SCHEMAS["activity"], EXAMPLE_ROWS))
    )
    assert len(ALL_FEATURES) == 29
    for name, expected in EXPECTED_FEATURES.items():
        assert derived[name] == pytest.approx(expected, abs=1e-6), name


def test_model_features_match_declared_schema(spark):
    assert (
        model_features(make_customer_history(spark, [1])).dtypes
        == create_local_table(spark, MODEL_SCHEMA).dtypes
    )


def test_spend_levels_are_right_closed_and_null_without_positive_spend(spark):
    derived = collect_columns(
        derive_features(
            make_customer_history(spark, [-5, 5, 100, 0.01, 3099.99, 0.01, 1e300])
        )
    )
    assert derived["transaction_level"] == [None, None, 0, 1, 31, 32, 32]


def test_handles_customer_without_valid_amounts(spark):
    derived = collect_columns(
        derive_features(
            make_customer_history(spark, [None, float("nan"), float("inf")])
        )
    )
    for name in ("transaction_amount", "cumulative_transaction", "transaction_level"):
        assert derived[name] == [None] * 3
    assert derived["total_transactions"] == derived["std_transaction_amount"] == [0] * 3


def test_spending_variability_is_null_for_near_zero_mean(spark):
    derived = collect_columns(
        derive_features(make_customer_history(spark, [0.1, 0.2, -0.3]))
    )
    assert derived["spending_variability"] == [None] * 3


def test_feature_settings_are_applied_and_validated(spark):
    settings = FeatureSettings(
        as_of=datetime(2023, 1, 10),
        short_window=1,
        long_window=2,
        risk_days=2,
        level_width=10,
    )
    derived = collect_columns(
        derive_features(
            make_customer_history(spark, [10, 30, 20], days_apart=2), settings
        )
    )
    assert derived["days_since_last_txn"] == [5, 5, 5]
    assert derived["transaction_trend_score"] == [0, 10, -5]
    assert derived["high_churn_risk"] == [0, 1, 1]
    assert derived["transaction_level"] == [0, 3, 5]
    with pytest.raises(ValueError):
        FeatureSettings(short_window=7)


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (datetime(2023, 1, 1, 23), datetime(2023, 1, 2, 1)),
        (datetime(2023, 1, 2, 1), datetime(2023, 1, 1, 23)),
        (datetime(2023, 1, 3), datetime(2023, 1, 1)),
        (datetime(2023, 3, 11, 3), datetime(2023, 3, 12, 2, 30)),
        (datetime(1, 1, 1, 0, 0, 0, 1), datetime(9999, 12, 31)),
    ],
)
def test_time_arithmetic_floors_and_ignores_daylight_saving(spark, start, end):
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(end)
    [row] = (
        spark.range(1)
        .select(
            elapsed_days(start_ts, end_ts),
            epoch_micros(end_ts) - epoch_micros(start_ts),
        )
        .collect()
    )
    assert tuple(row) == (
        (end - start).days,
        (end - start) // timedelta(microseconds=1),
    )


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, small_tables):
    plan = get_physical_plan(
        derive_features(read_table(spark, small_tables, "activity"))
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_inactivity_gaps_prunes_columns_and_pushes_down_filters(spark, small_tables):
    plan = get_physical_plan(jobs.inactivity_gaps(spark, small_tables))
    assert (
        "ReadSchema: struct<row_id:bigint,customer_id:string,date:timestamp_ntz>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_features_are_independent_of_partitioning_and_row_order(spark, awkward_tables):
    activity = read_table(spark, awkward_tables, "activity")
    shuffled_df = activity.repartition(7).sortWithinPartitions(F.hash("row_id"))
    assert_same_rows(
        derive_features(shuffled_df).collect(), derive_features(activity).collect()
    )


def test_backtest_features_do_not_leak_future_rows(spark, awkward_tables):
    activity = read_table(spark, awkward_tables, "activity")
    pre_cutoff_df = activity.where(
        F.col("date") < timestamp_ntz_literal(datetime(2023, 9, 1))
    )
    actual_df = compute_point_in_time_features(activity).join(
        pre_cutoff_df, "row_id", "left_semi"
    )
    assert_same_rows(
        actual_df.collect(), compute_point_in_time_features(pre_cutoff_df).collect()
    )
    cutoffs = [date(2023, 5, 17), date(2023, 9, 1)]
    assert_same_rows(
        build_snapshots(activity, cutoffs).collect(),
        build_snapshots(pre_cutoff_df, cutoffs).collect(),
    )


@pytest.mark.parametrize(
    "settings", [{}, large_table_settings(1)], ids=["whole", "split"]
)
@pytest.mark.parametrize("huge", [4e15, 1e18, 1e300])
def test_large_amount_outside_window_causes_no_precision_loss(spark, huge, settings):
    amounts = [0.25, 0.01, 0.03, 19.99, 49.0, 1.0]
    with configured(spark, settings):
        spend = collect_columns(
            compute_trailing_spend(
                make_customer_history(spark, [huge, *amounts], days_apart=90)
            )
        )
    assert spend["n_90d"] == [1] * 7
    assert spend["avg_90d"] == [huge, *amounts]
    assert spend["avg_180d"][2:] == pytest.approx(
        [0.13, 0.02, 10.01, 34.495, 25], abs=1e-12
    )


def test_segmented_plan_scans_activity_three_times(spark, awkward_tables):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    activity = read_table(spark, awkward_tables, "activity")
    with configured(spark, large_table_settings(4)):
        derive_features(activity.mapInArrow(count_reads, activity.schema)).collect()
    assert rows_read.value == 3 * activity.count()


def test_rows_with_null_customer_id_are_quarantined(spark, awkward_tables, tmp_path):
    cleaned_df = jobs.clean_activity(spark, awkward_tables, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        quarantined_df.count()
        == quarantined_df.where("customer_id IS NULL").count()
        > 0
    )
    total = read_table(spark, awkward_tables, "activity").count()
    assert cleaned_df.count() + quarantined_df.count() == total


def test_rerun_overwrites_snapshot_partitions_and_keeps_older_ones(
    spark, awkward_tables, tmp_path
):
    initial_rows = jobs.monthly_feature_snapshots(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    rerun_rows = jobs.monthly_feature_snapshots(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    assert_same_rows(rerun_rows, initial_rows)
    assert len(list((tmp_path / "snapshots").glob("cutoff=*"))) == 12

    next_month = datetime(2024, 4, 1)
    next_month_df = jobs.monthly_feature_snapshots(
        spark, awkward_tables, str(tmp_path), next_month
    )
    assert next_month_df.select("cutoff").distinct().count() == 12
    assert len(list((tmp_path / "snapshots").glob("cutoff=*"))) == 13


def test_rerun_clears_stale_snapshot_partitions(spark, tmp_path):
    for month, expected in ((3, 12), (9, 6)):
        (tables_dir := tmp_path / f"tables-{month}").mkdir()
        row = (1, "A", datetime(2023, month, 15), None, 1.0, None, 0)
        tables = write_tables(tables_dir, {"activity": [row]})
        assert (
            jobs.monthly_feature_snapshots(spark, tables, str(tmp_path)).count()
            == expected
        )


def make_skewed_histories(spark, num_rows):
    """Build activity with eight rows per customer, plus a hot key holding 20% of all rows."""
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        "if(id % 5 = 0, 'busy', string(id DIV 10)) AS customer_id",
        "timestampadd(DAY, pmod(hash(id), 400), TIMESTAMP_NTZ '2023-01-01') AS date",
        "double(id % 13) AS transaction_amount",
        "if(pmod(hash(id, 1), 3) = 0, 'Basic', 'Premium') AS plan_type",
    )


def get_customer_partition_counts(df):
    exchange_pattern = (
        r"Exchange hashpartitioning\(customer_id[^)]*, (\d+)\), REPARTITION_BY_NUM"
    )
    return [int(count) for count in re.findall(exchange_pattern, get_physical_plan(df))]


@pytest.mark.parametrize(
    "settings", [{}, large_table_settings(50)], ids=["whole", "split"]
)
def test_trailing_spend_partition_count_scales_with_input_size(spark, settings):
    activity = make_skewed_histories(spark, 2000)
    expected = compute_trailing_spend(activity).collect()
    with configured(spark, {**settings, TASK_ROWS_KEY: 400}):
        spend = compute_trailing_spend(activity)
        assert max(get_customer_partition_counts(spend)) >= 16
        assert_same_rows(spend.collect(), expected)


@pytest.mark.parametrize(
    "settings", [{}, large_table_settings(50)], ids=["whole", "split"]
)
def test_plan_interval_partition_counts_scale_with_input_size(spark, settings):
    activity = make_skewed_histories(spark, 20_000)
    expected = build_plan_intervals(activity).collect()
    assert sum(interval.n_rows for interval in expected) == 20_000
    with configured(spark, {**settings, TASK_ROWS_KEY: 1000}):
        intervals = build_plan_intervals(activity)
        partition_counts = get_customer_partition_counts(intervals)
        assert len(partition_counts) >= 2 and min(partition_counts) >= 16
        assert_same_rows(intervals.collect(), expected)


@pytest.mark.parametrize("settings", [{}, large_table_settings(4)])
def test_latest_features_compute_moving_averages_on_recent_rows_only(spark, settings):
    # Each customer's non-null dates end at a different offset, before or after a segment boundary.
    activity = spark.range(240).selectExpr(
        "id AS row_id",
        "string(id % 8) AS customer_id",
        "if(id DIV 8 < id % 8 * 5, timestamp_ntz'2023-01-01' + make_dt_interval(id), NULL) AS date",
        "timestamp_ntz'2022-01-01' AS issuing_date",
        "double(nullif(id * id % 11, 0)) AS transaction_amount",
        "array('Basic', 'Premium', NULL)[int(id % 3)] AS plan_type",
        "int(id % 2) AS churn",
    )
    expected = derive_features(activity).where("is_latest").collect()
    with configured(spark, settings):
        latest_df = latest_features(activity)
        assert_same_rows(latest_df.collect(), expected)
        lag_input_plan = get_physical_plan(latest_df).rpartition("lag(")[2]
    assert re.search(r"Filter .*_dated", lag_input_plan)
