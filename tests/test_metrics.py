import json

import numpy as np
import pytest

from holdfast.operators import metrics
from holdfast.operators.bootstrap import compute_bootstrap_intervals
from holdfast.plans.evaluation import metric_confidence_intervals
from holdfast.sources.reports import read_reports, write_reports
from holdfast.sources.tables import create_local_table
from tests.support import assert_same_rows

CONFUSION_COUNTS_SCHEMA = (
    "model_name string, tp bigint, fp bigint, fn bigint, tn bigint"
)


def entry(precision, recall, f1, support):
    values = {
        "precision": precision,
        "recall": recall,
        "f1-score": f1,
        "support": support,
    }
    return pytest.approx(values, abs=1e-12)


def test_report_matches_known_confusion_matrix(spark, tmp_path):
    pairs = [(0, 0)] * 161 + [(0, 1)] * 3 + [(1, 0)] * 14 + [(1, 1)] * 62
    schema = "model_name string, label int, prediction int"
    predictions_df = create_local_table(
        spark, schema, [("Trees", *pair) for pair in pairs]
    )
    write_reports(
        metrics.confusion_counts(predictions_df, ["model_name"]), str(tmp_path)
    )

    [report_path] = tmp_path.glob("report=Trees_metrics.json/*.json")
    report = json.loads(report_path.read_text())
    retained_metrics = np.array([161 / 175, 161 / 164, 322 / 339])
    churned_metrics = np.array([62 / 65, 62 / 76, 124 / 141])
    assert list(report.items()) == [
        ("0.0", entry(*retained_metrics, 164)),
        ("1.0", entry(*churned_metrics, 76)),
        ("accuracy", 223 / 240),
        ("macro avg", entry(*(retained_metrics + churned_metrics) / 2, 240)),
        (
            "weighted avg",
            entry(*(retained_metrics * 164 + churned_metrics * 76) / 240, 240),
        ),
        ("f1_score", 124 / 141),
    ]
    assert isinstance(report["1.0"]["support"], float)


def test_write_reports_overwrites_existing_reports(spark, tmp_path):
    write_reports(
        create_local_table(spark, CONFUSION_COUNTS_SCHEMA, [("Old", 1, 1, 1, 1)]),
        str(tmp_path),
    )
    write_reports(
        create_local_table(spark, CONFUSION_COUNTS_SCHEMA, [("New", 0, 0, 0, 4)]),
        str(tmp_path),
    )
    metric_rows = read_reports(spark, str(tmp_path)).collect()
    assert [row.model_name for row in metric_rows] == ["New"] * 18


def test_intervals_match_reference_customer_level_bootstrap(spark):
    rng = np.random.default_rng(5)
    # A customer's rows share one label and prediction; the first customer has about 10% of rows.
    row_counts = np.r_[250, rng.integers(1, 6, 799)]
    labels = rng.integers(0, 2, 800)
    predictions = np.where(rng.random(800) < 0.8, labels, 1 - labels)
    predictions_df = create_local_table(
        spark,
        "model_name string, customer_id string, label int, prediction int",
        [
            ("M", f"C{c}", labels[c], predictions[c])
            for c in np.repeat(np.arange(800), row_counts)
        ],
    )
    [result] = compute_bootstrap_intervals(predictions_df).collect()

    weights = (
        np.vstack([np.ones(800), rng.multinomial(800, np.full(800, 1 / 800), 5000)])
        * row_counts
    )
    reference_metrics = {
        "accuracy": weights @ (labels == predictions) / weights.sum(axis=1),
        "f1": 2 * weights @ (labels & predictions) / (weights @ (labels + predictions)),
    }
    assert result.customers == 800
    for name, (point_estimate, *replicates) in reference_metrics.items():
        low, high = np.percentile(replicates, [2.5, 97.5])
        assert result[name] == pytest.approx(point_estimate)
        bounds = (result[f"{name}_low"], result[f"{name}_high"])
        assert bounds == pytest.approx((low, high), abs=(high - low) / 8)
    assert_same_rows(
        compute_bootstrap_intervals(predictions_df.repartition(5)).collect(), [result]
    )


def test_interval_bounds_are_ordered_for_models_with_few_customers(
    spark, awkward_tables
):
    for row in metric_confidence_intervals(spark, awkward_tables).collect():
        assert 0 <= row.accuracy_low <= row.accuracy_high <= 1
        assert 0 <= row.f1_low <= row.f1_high <= 1
