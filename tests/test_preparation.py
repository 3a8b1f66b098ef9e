import hashlib
import math

import numpy as np
import pytest

from holdfast.ml import splits
from holdfast.ml.preparation import Preprocessor, Scaler
from holdfast.ml.training import Holdout
from holdfast.operators.features import MODEL_INPUTS
from holdfast.plans import preparation as jobs
from holdfast.sources.tables import read_table, create_local_table
from tests.support import get_physical_plan

SCHEMA = "id int, owner string, fee double, churn int"


def test_saved_preprocessor_handles_unseen_and_missing_values(spark, tmp_path):
    train_rows = [
        (1, "C1", 1.0, 0),
        (2, "C2", math.inf, 1),
        (3, "C10", 2.0, 0),
        (4, None, None, 1),
    ]
    Preprocessor.fit(
        create_local_table(spark, SCHEMA, [(1, "stale", 9.0, 0)]), "id"
    ).save(str(tmp_path))
    Preprocessor.fit(create_local_table(spark, SCHEMA, train_rows), "id").save(
        str(tmp_path)
    )

    df = create_local_table(spark, SCHEMA, [*train_rows, (5, "c1", math.nan, None)])
    prepared_df = Preprocessor.load(spark, str(tmp_path)).transform_and_count(df)
    assert sorted(map(tuple, prepared_df.collect())) == [
        (1, 0.0, 1.0, 0, 0, 0),
        (2, 2.0, 1.5, 1, 0, 1),
        (3, 1.0, 2.0, 0, 0, 0),
        (4, 3.0, 1.5, 1, 0, 1),
        (5, 3.0, 1.5, None, 1, 1),
    ]


def test_loaded_preprocessor_can_overwrite_its_source_path(spark, tmp_path):
    df = create_local_table(spark, SCHEMA, [(1, "A", 1.0, 0), (2, "B", 2.0, 1)])
    model_dir = str(tmp_path / "my model")
    Preprocessor.fit(df, "id").save(model_dir)
    loaded = Preprocessor.load(spark, model_dir)
    loaded.save(f"file://{model_dir}/")
    for preprocessor in (loaded, Preprocessor.load(spark, model_dir)):
        assert sorted(row.owner for row in preprocessor.transform(df).collect()) == [
            0,
            1,
        ]


@pytest.mark.parametrize(("inputs", "expected"), [(["owner"], [0.0]), (["fee"], [0.1])])
def test_preprocessor_supports_all_categorical_or_all_numeric_inputs(
    spark, inputs, expected
):
    df = create_local_table(
        spark, SCHEMA, [(i, "C1", 0.1 if i else None, 0) for i in range(4)]
    )
    features = Preprocessor.fit(df, "id", inputs).with_features(df)
    assert [row.features for row in features.collect()] == [expected] * 4


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(
    spark, tmp_path
):
    train_df = create_local_table(
        spark, "x double, constant double", [(1, 5), (2, 5), (3, 5)]
    )
    Scaler.fit(train_df, train_df.columns).save(spark, str(tmp_path))
    df = train_df.union(
        create_local_table(spark, "x double, constant double", [(2, 7)])
    )
    scaled = Scaler.load(spark, str(tmp_path)).transform(df).toArrow().to_pydict()
    assert scaled["x"] == pytest.approx([-1.224745, 0, 1.224745, 0])
    assert scaled["constant"] == [0, 0, 0, 2]


def test_design_matrix_metadata_lists_input_columns(spark, awkward_tables):
    matrix = jobs.churn_design_matrix(spark, awkward_tables)
    assert matrix.schema["features"].metadata == {"inputs": list(MODEL_INPUTS)}


def test_unlabelled_accounts_are_quarantined(spark, awkward_tables, tmp_path):
    prepared_df = jobs.prepare_training_table(spark, awkward_tables, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert {row.churn for row in quarantined_df.collect()} == {None, -1}
    total = read_table(spark, awkward_tables, "account_profiles").count()
    assert prepared_df.count() + quarantined_df.count() == total


@pytest.mark.parametrize(
    ("n", "share", "n_test"), [(1, 0.2, 1), (15, 0.2, 3), (30_001, 0.7, 21_001)]
)
def test_exact_split_selects_lowest_hashes_without_shuffle(
    spark, monkeypatch, n, share, n_test
):
    monkeypatch.setattr(splits, "_MAX_CANDIDATES", 2)
    split_df = splits.with_exact_split(spark.range(n), "id", share, seed=7)
    sorted_ids = sorted(
        range(n), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    assert "Exchange" not in get_physical_plan(split_df)
    assert {row.id for row in split_df.where("split = 'test'").collect()} == set(
        sorted_ids[:n_test]
    )


def test_holdout_split_by_customer_has_no_train_test_overlap(spark, awkward_tables):
    accounts = splits.labelled(read_table(spark, awkward_tables, "account_profiles"))
    holdout = Holdout.split(
        accounts, "customer_id", Preprocessor.fit(accounts, "account_id")
    )
    assert holdout.train.join(holdout.test, "customer_id").isEmpty()
    assert holdout.train.count() + holdout.test.count() == accounts.count()


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    accounts = read_table(spark, tables_dir, "account_profiles").toPandas()
    estimates = jobs.approx_quartile_cuts(spark, tables_dir).collect()
    assert len(estimates) == 10
    for feature, n, min_value, *quartiles, max_value in estimates:
        values = accounts[feature].to_numpy(float)
        values = values[np.isfinite(values)]
        assert n == len(values)
        if n == 0:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1
