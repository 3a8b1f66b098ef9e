import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from holdfast import cli, workflow
from holdfast.ml.classifiers import LEARNERS, ChurnModel
from holdfast.ml.preparation import Scaler
from holdfast.operators.features import MODEL_COLUMNS, MODEL_INPUTS, model_features
from holdfast.sources.tables import read_table
from tests.planted import FAST_LEARNERS, make_synthetic_churn_df
from tests.support import assert_same_rows, get_physical_plan

VALID_ROW_PREDICATE = "customer_id <> '' AND churn IN (0, 1) AND plan_type <> '' AND abs(transaction_amount) < 1e9"


@pytest.fixture(scope="module")
def activity(spark, small_tables):
    return read_table(spark, small_tables, "activity").where(VALID_ROW_PREDICATE)


@pytest.fixture(scope="module")
def export(activity, tmp_path_factory):
    """Write activity to one CSV without row IDs, append a malformed row and return the path."""
    path = tmp_path_factory.mktemp("export") / "activity.csv"
    activity_pdf = activity.orderBy("row_id").drop("row_id").toPandas()
    path.write_text(
        activity_pdf.to_csv(index=False) + "C1,soon,,1,Basic,0\n", encoding="utf-8"
    )
    return str(path)


def test_features_from_csv_match_features_from_table(spark, activity, export, tmp_path):
    expected = model_features(activity).orderBy("row_id").collect()
    for _ in range(2):
        actual = workflow.export_features(spark, export, str(tmp_path)).collect()
        assert_same_rows(actual, [(i, *row[1:]) for i, row in enumerate(expected, 1)])
    [rejected_row] = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert rejected_row.reason == "bad_date"


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_workflow_artifacts_match_returned_predictions(
    spark, export, tmp_path, learner
):
    pred_pdf = workflow.run(spark, export, str(tmp_path), learner).toPandas()

    metrics = json.loads((tmp_path / f"{learner.name}_metrics.json").read_text())
    assert metrics["accuracy"] == pytest.approx(
        (pred_pdf.label == pred_pdf.prediction).mean()
    )
    for cell in json.loads(
        (tmp_path / f"{learner.name}_confusion_matrix.json").read_text()
    ):
        cell_mask = (pred_pdf.label == cell["actual"]) & (
            pred_pdf.prediction == cell["predicted"]
        )
        assert cell["n"] == cell_mask.sum()

    explanation = (
        spark.read.parquet(str(tmp_path / "explanations")).orderBy("rank").collect()
    )
    [explained_row] = pred_pdf.dropna(subset="top_feature").itertuples()
    assert [row.row_id for row in explanation] == [explained_row.row_id] * 10
    assert explanation[0].feature == explained_row.top_feature
    assert explanation[0].probability == explained_row.probability

    model_dir = str(tmp_path / learner.name)
    assert tuple(ChurnModel.load(spark, model_dir).preprocessor.inputs) == MODEL_INPUTS
    assert (
        tuple(Scaler.load(spark, ChurnModel.saved_version(spark, model_dir)).means)
        == MODEL_INPUTS
    )
    assert list((tmp_path / "feature_dataset").glob("*.csv"))


def test_train_on_table_preserves_arbitrary_column_names(spark, tmp_path):
    column_mapping = {"x3": "usage.hours", "x4": "days `late`", "id": "plan.type"}
    base_df = make_synthetic_churn_df(spark).withColumn("id", F.expr("string(id % 3)"))
    input_df = base_df.union(base_df.limit(2)).union(
        base_df.limit(4).withColumn("churn", F.lit(9))
    )
    input_df = input_df.withColumnsRenamed(column_mapping)
    result_pdf = workflow.train_on_table(
        input_df, str(tmp_path), FAST_LEARNERS[0]
    ).toPandas()

    test_pdf = result_pdf[result_pdf.split == "test"]
    assert (len(result_pdf), len(test_pdf), result_pdf.probability.count()) == (
        3002,
        601,
        601,
    )
    metrics = json.loads((tmp_path / "boosted_metrics.json").read_text())
    assert metrics["accuracy"] == pytest.approx(
        (test_pdf.churn == test_pdf.prediction).mean()
    )
    assert metrics["accuracy"] > 0.97
    [top_features] = result_pdf.top_features.dropna()
    assert (top_features[0], len(set(top_features))) == ("usage.hours", 10)
    assert spark.read.parquet(str(tmp_path / "set_aside")).count() == 4
    assert (
        "plan.type"
        in ChurnModel.load(spark, str(tmp_path / "boosted")).preprocessor.n_classes
    )

    with pytest.raises(ValueError, match="probability"):
        workflow.train_on_table(
            input_df.withColumnRenamed("x0", "Probability"), str(tmp_path)
        )


def test_cli_trains_on_csv_input(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setitem(LEARNERS, "boosted", FAST_LEARNERS[0])
    path = tmp_path / "table.csv"
    make_synthetic_churn_df(spark).drop("id").toPandas().add_prefix("a.b ").rename(
        columns={"a.b churn": "churn"}
    ).to_csv(path, index=False)
    cli.main(
        [
            "train",
            "--input",
            str(path),
            "--format",
            "csv",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "precision" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out/explanations")).count() == 10


def test_rejects_unknown_model_before_writing_output(spark, export, tmp_path):
    with pytest.raises(ValueError, match="Unknown model type"):
        workflow.run(spark, export, str(tmp_path), "perceptron")
    assert not list(tmp_path.iterdir())


def test_rejects_output_path_inside_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="must not lie in"):
        workflow.export_features(spark, str(tmp_path), str(tmp_path / "out"))


def test_cli_ingests_exports_and_writes_features(spark, export, tmp_path, capsys):
    for command, expected_output in (
        ("ingest", "activity.csv"),
        ("features", "loyalty_score"),
    ):
        path_args = [
            "--input",
            str(Path(export).parent),
            "--output",
            str(tmp_path / command),
        ]
        cli.main([command, *path_args])
        assert expected_output in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "churn_features" in capsys.readouterr().out
    cli.main(
        ["job", "label_encode", "--input", small_tables, "--output", str(tmp_path)]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["encoders", "result"]
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.JOBS if f"| `{name}` |" not in readme] == []


def test_workflow_hashes_ids_only_when_materializing_features(spark, export, tmp_path):
    with patch.object(workflow, "_train", wraps=workflow._train) as train_spy:
        workflow.run(spark, export, str(tmp_path), FAST_LEARNERS[0])
    holdout = train_spy.call_args.args[0]
    assert "md5" not in get_physical_plan(holdout.train) + get_physical_plan(
        holdout.test
    )
    features_df = spark.read.csv(str(tmp_path / "feature_dataset"), header=True)
    assert features_df.columns == list(MODEL_COLUMNS)
