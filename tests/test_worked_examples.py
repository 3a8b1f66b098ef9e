"""Test reports against small hand-computed examples covering ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from holdfast.plans import customers, evaluation, features, preparation
from tests.awkward_tables import SCHEMAS, write_tables
from tests.support import assert_same_rows, configured

JAN, FEB, MAR, APR, MAY = (datetime(2023, month, 1) for month in range(1, 6))
NEW_YEAR = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_transaction(
    customer, when=JAN, amount=10.0, plan="Basic", churn=0, issued=JAN
):
    return customer, when, issued, amount, plan, churn


def plans(customer, *plan_types):
    """Build one transaction per given plan on consecutive days starting 1 January."""
    return [
        make_transaction(customer, JAN + timedelta(days), plan=plan)
        for days, plan in enumerate(plan_types)
    ]


def entry(score_id, label, probability=None, said=0, model="M", customer="A", when=MAR):
    return score_id, model, customer, when, probability, said, label


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, activity=(), **tables):
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(activity, 1)]
        return job(
            spark, write_tables(tmp_path, {"activity": rows_with_ids, **tables})
        ).collect()

    return run_job


def test_quality_report_counts_each_defect_by_month(run):
    activity = [
        make_transaction("A", amount=-0.5, plan="basic", churn=2),
        make_transaction(
            "A", FEB - ONE_MICROSECOND, amount=-math.inf, plan=None, issued=FEB
        ),
        make_transaction(None, None, amount=math.nan, churn=None, issued=None),
    ]
    assert sorted(run(customers.activity_quality_report, activity)) == [
        ("2023-01", 2, 1, 0, 0, 1, 1, 1, 1, 1, 1),
        ("unknown", 1, 0, 1, 1, 0, 1, 0, 0, 1, 0),
    ]


def test_duplicate_audit_distinguishes_null_from_nan(run):
    activity = [
        make_transaction("A", amount=amount)
        for amount in (math.nan, None, math.nan, None)
    ]
    activity += [
        make_transaction("A", JAN + ONE_MICROSECOND),
        make_transaction("a"),
        make_transaction("B"),
        make_transaction("B"),
    ]
    activity += [make_transaction("C", None), make_transaction("C", None)]
    assert sorted(run(customers.duplicate_key_audit, activity)) == [
        ("A", JAN, 4, 2, 1, 4),
        ("B", JAN, 2, 1, 7, 8),
    ]


def test_fill_accuracy_uses_leave_one_out_validation(run):
    # Leave-one-out mean errors are 15, 0 and 15. A held-out Basic is imputed correctly by the
    # tie-break; Premium is not.
    amount_plan_pairs = (
        (10.0, "Basic"),
        (20.0, "Basic"),
        (30.0, "Premium"),
        (None, None),
    )
    activity = [
        *(make_transaction("A", JAN, *pair) for pair in amount_plan_pairs),
        make_transaction("B"),
    ]
    assert_same_rows(
        run(customers.fill_accuracy, activity),
        [
            ("transaction_amount", 2, 1, 3, math.sqrt(150)),
            ("plan_type", 2, 1, 3, 1 / 3),
        ],
    )


def test_churn_window_runs_from_new_year_through_28_february(run):
    leap_day = datetime(2024, 2, 29)
    activity = [
        *[
            make_transaction("A"),
            make_transaction("A", NEW_YEAR),
            make_transaction("A", leap_day - ONE_MICROSECOND, churn=1),
        ],
        *[
            make_transaction("B", NEW_YEAR - ONE_MICROSECOND, churn=1),
            make_transaction("B", leap_day, churn=9),
        ],
        *[make_transaction("C", churn=None), make_transaction("D", NEW_YEAR)],
    ]
    assert sorted(run(customers.churn_window_labels, activity)) == [
        ("A", JAN, 2, 0, 1, False),
        ("B", NEW_YEAR - ONE_MICROSECOND, 0, 1, 1, True),
        ("C", JAN, 0, 1, None, None),
    ]


def test_plan_transitions_include_imputed_plans(run):
    activity = plans("A", "Basic", None, None, "Premium") + plans("B", "Basic", "Basic")
    assert sorted(
        run(customers.plan_transition_matrix, activity + plans("C", None, None))
    ) == [
        ("Basic", "Basic", 3, 2, 0.75),
        ("Basic", "Premium", 1, 1, 0.25),
    ]


def test_plan_periods_ignore_null_plans_and_break_ties_by_row_id(run):
    activity = plans("A", "Basic", None, "Basic") + [
        make_transaction("A", FEB, plan="x"),
        make_transaction("A", FEB),
    ]
    assert sorted(run(customers.plan_spells, activity)) == [
        ("A", 1, "Basic", JAN, FEB, 2),
        ("A", 2, "x", FEB, FEB, 1),
        ("A", 3, "Basic", FEB, None, 1),
    ]


def test_customer_flow_includes_an_empty_month(run):
    events = (
        ("A", JAN),
        ("A", JAN),
        ("B", JAN),
        ("A", FEB),
        ("B", APR),
        ("C", APR),
        ("D", None),
    )
    assert sorted(
        run(customers.monthly_customer_flow, [make_transaction(*e) for e in events])
    ) == [
        (date(2023, 1, 1), 2, 2, 0, 0, 0, None),
        (date(2023, 2, 1), 1, 0, 1, 0, 1, 0.5),
        (date(2023, 3, 1), 0, 0, 0, 0, 1, 1.0),
        (date(2023, 4, 1), 2, 1, 0, 1, 0, None),
    ]


def test_cohort_size_includes_customers_whose_rows_are_all_filtered_out(run):
    activity = [
        make_transaction("A", FEB, 5.0, issued=MAR - ONE_MICROSECOND),
        make_transaction("A", APR, math.inf, issued=MAY),
        make_transaction("B", JAN, issued=FEB),
        make_transaction("C", FEB, issued=None),
    ]
    assert sorted(run(customers.cohort_retention, activity)) == [
        (date(2023, 2, 1), 0, 2, 1, 0.5, 5.0),
        (date(2023, 2, 1), 2, 2, 1, 0.5, 0.0),
    ]


def test_segment_spend_buckets_are_right_inclusive(run):
    activity = [
        *[
            make_transaction("A", JAN, 60.0, "Premium"),
            make_transaction("A", FEB, 40.0, churn=1),
        ],
        *[
            make_transaction("B", amount=1.0),
            make_transaction("C", amount=100.01, churn=9),
        ],
        make_transaction("D", amount=0.0, plan=None),
    ]
    assert sorted(run(customers.churn_by_segment, activity)) == [
        ("Basic", 0, 2, 2, 1, 0.5, 1),
        ("Basic", 1, 1, 0, 0, None, 0),
        ("Other", -1, 1, 1, 0, 0.0, 0),
    ]


def test_survival_handles_delayed_entry_and_right_censoring(run):
    issued = datetime(2024, 3, 1) - timedelta(days=120)

    def make_row(customer, tenure_days, churn):
        return make_transaction(
            customer, issued + timedelta(tenure_days), churn=churn, issued=issued
        )

    activity = [
        make_row("A", -5, 1),
        make_row("A", 59, 9),
        make_row("B", 0, 1),
        make_row("B", 1, 0),
    ]
    activity += [make_row("C", 90, 1), make_transaction("D", issued=None)]
    assert sorted(row[1:] for row in run(customers.tenure_survival, activity)) == [
        (0, 2, 0, 0, 1.0),
        (1, 2, 1, 0, 0.5),
        (2, 1, 0, 0, 0.5),
        (3, 2, 1, 0, 0.25),
        (4, 1, 0, 1, 0.25),
    ]


def test_modal_plan_breaks_ties_by_lowest_value(run):
    activity = (
        plans("A", "basic", "Premium", None) + plans("B", "", "x") + plans("C", None)
    )
    assert sorted(run(features.customer_modal_plan, activity)) == [
        ("A", "Premium", 1, 1, 3),
        ("B", "", 1, 0, 2),
        ("C", None, 0, 1, 1),
    ]


def test_plan_profile_sorts_null_dates_last(run):
    activity = [
        make_transaction("A", None, plan="x"),
        *plans("A", None, "Premium", "Basic"),
    ]
    assert sorted(run(features.customer_plan_profile, activity + plans("B", None))) == [
        ("A", "Basic", "x", 2, 0.25, 0.0, 0.5),
        ("B", None, None, -1, 0.0, 0.0, 0.0),
    ]


def test_future_transaction_changes_only_full_history_features(run):
    activity = [
        make_transaction("A", FEB, churn=1),
        make_transaction("A", MAR, churn=1),
        make_transaction("B", FEB),
    ]
    activity += [
        make_transaction("A", NEW_YEAR, plan="Premium"),
        make_transaction("B", None),
    ]
    audit = {row.feature: row[1:] for row in run(features.lookahead_audit, activity)}
    changed = "transaction_gap loyalty_score total_transactions premium_ratio basic_ratio".split()
    assert len(audit) == 13
    for name, counts in audit.items():
        assert counts == (
            (3, 2, 1, 1.0, 0.0) if name in changed else (3, 0, 0, 0.0, 0.0)
        )


def test_leakage_audit_detects_customer_in_both_train_and_test(run):
    # For these keys, the hash-based splits assign row 8 and customer D to the test set.
    activity = (
        [make_transaction("D")] * 5
        + [make_transaction("A", churn=y) for y in (0, 1, 1, 9)]
        + [make_transaction(None)]
    )
    assert sorted(run(preparation.split_leakage_audit, activity)) == [
        ("customer", "test", 5, 1, 0.0, 0, 0),
        ("customer", "train", 3, 1, 2 / 3, 0, 0),
        ("row", "test", 1, 1, 1.0, 1, 1),
        ("row", "train", 7, 2, 1 / 7, 1, 2),
    ]


def test_correlations_use_pairwise_complete_rows(run):
    pairs = (1.0, 0), (2.0, 0), (3.0, 1), (None, 1), (9.0, 9)
    activity = [
        make_transaction(f"C{i}", amount=x, churn=y) for i, (x, y) in enumerate(pairs)
    ]
    correlations = {
        row[:2]: row[2:] for row in run(preparation.feature_correlations, activity)
    }
    assert len(correlations) == 78
    assert correlations["churn", "transaction_amount"] == (
        3,
        pytest.approx(math.sqrt(3) / 2),
    )
    assert correlations["basic_ratio", "churn"] == (4, None)
    assert correlations["churn", "transaction_gap"] == (0, None)


def test_drift_compares_quartile_bin_proportions_and_null_rates(run):
    ages = (10, 0), (20, 1), (30, 0), (40, 1), (10, None), (None, None), (99, -1)
    accounts = [
        tuple(
            {"account_id": i, "age": age, "churn": y}.get(c)
            for c in SCHEMAS["account_profiles"]
        )
        for i, (age, y) in enumerate(ages)
    ]
    drift = {
        row[0]: row[1:]
        for row in run(preparation.feature_drift, account_profiles=accounts)
    }
    expected_psi = (
        0.25 * math.log(2) + 3 * 0.2499 * math.log(2500) + 0.4999 * math.log(5000)
    )
    assert drift["age"] == (pytest.approx(expected_psi), 0, 0.5)
    assert drift["balance"] == (0, 1, 1)


def test_gap_rule_counts_whole_days(run):
    second_ts = JAN + timedelta(days=28)
    third_ts = second_ts + timedelta(days=28) - ONE_MICROSECOND
    activity = [
        make_transaction("A", churn=None),
        make_transaction("A", second_ts, churn=1),
        make_transaction("A", third_ts),
    ]
    curve = sorted(run(evaluation.risk_rule_evaluation, activity))
    assert len(curve) == 120
    assert curve[26:29] == [
        (27, 1, 1, 0, 0, 0.5, 2 / 3),
        (28, 1, 0, 0, 1, 1.0, 1.0),
        (29, 0, 0, 1, 1, 0.5, 0.0),
    ]


def test_threshold_sweep_flags_only_scores_strictly_above_threshold(run):
    log = [entry(1, 0, 0.29), entry(2, 1, 0.57), entry(2, 1, 0.57), entry(3, 1, 1.5)]
    sweep = sorted(row[1:] for row in run(evaluation.threshold_sweep, score_log=log))
    assert [sweep[pct - 1] for pct in (28, 29, 56, 57)] == [
        (28, 2, 1, 0.5, 1.0, 2 / 3, False),
        (29, 1, 1, 1.0, 1.0, 1.0, True),
        (56, 1, 1, 1.0, 1.0, 1.0, False),
        (57, 0, 0, 0.0, 0.0, 0.0, False),
    ]


def test_deciles_break_ties_by_id(run):
    log = [
        entry(2, 1, 0.5),
        entry(1, 0, 0.5),
        entry(3, 1, 0.9),
        entry(4, 0, 0.1, model="N"),
    ]
    assert_same_rows(
        run(evaluation.risk_deciles, score_log=log),
        [
            ("M", 1, 1, 1, 0.9, 1.0, 1.5, 0.5),
            ("M", 4, 1, 0, 0.5, 0.0, 0.0, 0.5),
            ("M", 7, 1, 1, 0.5, 1.0, 1.5, 1.0),
            ("N", 1, 1, 0, 0.1, 0.0, None, None),
        ],
    )


def test_calibration_pools_adjacent_violators_and_interpolates(run):
    # Isotonic regression fits the labels 0, 1, 0, 1 as 0, 0.5, 0.5, 1.
    log = [entry(i, i % 2, 0.2 * (i + 1)) for i in range(4)]
    holdout_rows = (
        (10, 0, 0.1),
        (11, 1, 0.3),
        (12, -1, 0.5),
        (13, None, 0.9),
        (14, 1, math.nan),
    )
    log += [entry(*row, when=NEW_YEAR) for row in (*holdout_rows, (15, 1, 0.4, 0, "N"))]
    assert_same_rows(
        run(evaluation.calibrated_scores, score_log=log + log),
        [
            (10, "M", 0, 0.1, 0.0, 4, 0.25, 0.28125),
            (11, "M", 1, 0.3, 0.25, 4, 0.25, 0.28125),
            (12, "M", None, 0.5, 0.5, 4, 0.25, 0.28125),
            (13, "M", None, 0.9, 1.0, 4, 0.25, 0.28125),
            (15, "N", 1, 0.4, 0.4, 0, 0.36, 0.36),
        ],
    )


def test_multi_partition_calibration_matches_min_max_formula(spark, run):
    rng = np.random.default_rng(0)
    xs = np.sort(rng.random(60))
    ys = (rng.random(60) < xs).astype(float)
    log = [entry(i, y, x) for i, (x, y) in enumerate(zip(xs, ys))]
    log += [entry(100 + i, None, x, when=NEW_YEAR) for i, x in enumerate(xs)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        calibrated_rows = sorted(run(evaluation.calibrated_scores, score_log=log))
    for i, row in zip(range(60), calibrated_rows, strict=True):
        min_means = [
            min(ys[a : b + 1].mean() for b in range(i, 60)) for a in range(i + 1)
        ]
        assert row.calibrated == pytest.approx(max(min_means))


def test_model_comparison_uses_latest_prediction_per_case(run):
    log = [entry(1, 1, said=1), entry(2, 1, said=0), entry(3, 1, said=1, model="N")]
    log += [entry(4, 0, when=MAY), entry(5, 0, model="N", when=MAY)]
    log += [entry(6, 0, customer=None), entry(7, 0, model="N", customer=None)]
    assert run(evaluation.model_head_to_head, score_log=log) == [
        ("M", "N", 2, 1, 0, 1, 0, 0.5)
    ]


def test_metrics_by_plan_uses_inclusive_as_of_join(run):
    activity = [
        make_transaction("A", FEB),
        make_transaction("A", FEB, plan="x"),
        make_transaction("A", MAR, plan=None),
    ]
    log = [
        entry(1, 1, when=FEB - ONE_MICROSECOND),
        entry(2, 1, said=1, when=FEB),
        entry(3, 1, when=APR),
    ]
    log.append(entry(4, 0, customer=None))
    assert sorted(run(evaluation.metrics_by_plan, activity, score_log=log)) == [
        ("M", "Other", 2, 2, 0.5, 2 / 3),
        ("M", "Unknown", 2, 1, 0.5, 0.0),
    ]


def test_retention_targets_rank_by_revenue_then_by_customer(run):
    activity = [
        make_transaction("B", amount=amount)
        for amount in (900.0, 10.0, math.nan, 20.0, 30.0)
    ]
    activity += [
        make_transaction("A", amount=15.0),
        make_transaction("C"),
        make_transaction("D", amount=-5.0),
    ]
    scores = ("B", 0.1), ("B", 0.75), ("A", 1.0), ("C", 0.5), ("D", 0.9)
    log = [
        entry(i, None, p, 0, "BoostedV2", customer)
        for i, (customer, p) in enumerate(scores)
    ]
    assert sorted(run(evaluation.retention_targets, activity, score_log=log)) == [
        ("Basic", 1, "A", 1.0, 15.0, 15.0),
        ("Basic", 2, "B", 0.75, 20.0, 15.0),
    ]
