from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from holdfast.operators.latest import top_k_per_group
from holdfast.operators.lookup import make_semi_join_filter, lookup
from holdfast.sources.scratch import materialize
from tests.support import (
    large_table_settings,
    assert_same_rows,
    configured,
    get_physical_plan,
)


@pytest.fixture
def rows(spark):
    """Build skewed input where a matched key, an unmatched key and null each hold 25% of rows."""
    key_expr = "CASE id % 4 WHEN 0 THEN 'k1' WHEN 1 THEN 'new' WHEN 2 THEN concat('k', id % 301) END"
    return spark.range(8000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(200).selectExpr("concat('k', id) AS key", "id * 10 AS code")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, table, how):
    expected = rows.join(table, "key", how).collect()
    with configured(spark, large_table_settings(100)):
        assert_same_rows(
            lookup(rows, table, "key", spread_by="id", how=how).collect(), expected
        )


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, rows, table):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(rows, table, "key", spread_by="id")
    )
    with configured(spark, large_table_settings(100)):
        assert "SortMergeJoin" in get_physical_plan(
            lookup(rows, table, "key", spread_by="id")
        )


def test_hot_keys_are_salted_across_partitions(spark, rows, table):
    with configured(
        spark, {**large_table_settings(100), "spark.sql.adaptive.enabled": False}
    ):
        joined_df = lookup(rows, table, "key", spread_by="id")
        joined_df = joined_df.withColumn("task", F.spark_partition_id())
        partition_counts = dict(
            joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert (
        min(partition_counts["k1"], partition_counts["new"], partition_counts[None])
        >= 5
    )


def test_semi_join_key_range_is_pushed_down_to_scan(spark, rows):
    filtered_df = make_semi_join_filter(spark.range(40, 50, 3), "id")(materialize(rows))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in get_physical_plan(
        filtered_df
    )
    assert sorted(row.id for row in filtered_df.collect()) == [40, 43, 46, 49]


def test_top_k_applies_partial_limit_before_shuffle(rows):
    top_k_df = top_k_per_group(rows, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_k_df).split("Exchange")[1]
    assert [
        row.id for row in top_k_df.where("key = 'new'").orderBy("rank").collect()
    ] == [7997, 7993]


def test_unmatched_rows_are_filtered_before_shuffle(spark, rows):
    keys_df = spark.range(0, 8000, 20)
    with configured(spark, large_table_settings(100)):
        with patch("holdfast.operators.lookup.lookup", wraps=lookup) as lookup_spy:
            filtered_df = make_semi_join_filter(keys_df, "id")(rows)
        assert lookup_spy.call_args.args[0].count() < 410
        int_key_filtered_df = make_semi_join_filter(
            keys_df.selectExpr("int(id) AS id"), "id"
        )(rows)
        for df in (filtered_df, int_key_filtered_df):
            assert sorted(row.id for row in df.collect()) == list(range(0, 8000, 20))


def test_semi_join_is_exact_with_saturated_bloom_filter(spark, rows):
    with configured(spark, large_table_settings(100)), patch(
        "holdfast.operators.lookup._FILTER_WORDS", 1
    ):
        assert (
            make_semi_join_filter(spark.range(0, 8000, 20), "id")(rows).count() == 400
        )
