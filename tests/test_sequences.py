import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import skew
from holdfast.operators.sequences import (
    Sequences,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from tests.support import (
    large_table_settings,
    assert_same_rows,
    configured,
    get_physical_plan,
)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where half the rows share a hot key and half of those tie on `time`."""
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 'heavy', concat('k', id % 997)) AS key",
        "CASE WHEN id % 4 = 0 THEN 50 WHEN id % 11 > 0 THEN pmod(hash(id), 100) END AS time",
        "if(id % 7 = 0, NULL, pmod(hash(id, 1), 19) - 9) AS value",
    )


@pytest.mark.parametrize(
    ("n", "segment_rows"), [(900, 1), (3000, 7), (20_000, 400), (500, 9999)]
)
def test_results_match_native_window_functions(spark, n, segment_rows):
    df = make_skewed_df(spark, n)
    running_window = Window.partitionBy("key").orderBy("time", "id")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected = df.withColumns(
        {
            "mean": F.avg("value").over(full_window),
            "place": F.row_number().over(running_window),
            "total": F.sum("value").over(running_window),
            "lowest": F.min("value").over(running_window),
            "highest": F.max("id").over(running_window),
            "value_mode": F.mode("value", deterministic=True).over(full_window),
            "value_distinct": F.size(F.collect_set("value").over(full_window)),
            "third_last": F.lag("id", 3).over(running_window),
            "moving": F.avg("value").over(running_window.rowsBetween(-3, 0)),
        }
    )

    with configured(spark, large_table_settings(segment_rows)):
        sequences = Sequences.of(df, ["key"], ["time", "id"], lookback=3).aggregate(
            overall={"mean": F.avg("value")},
            running={
                "place": running_count(),
                "total": running_sum("value"),
                "lowest": running_min("value"),
                "highest": running_max("id"),
            },
            tally="value",
        )
    trailing_columns = {
        "third_last": F.lag("id", 3).over(sequences.window),
        "moving": F.avg("value").over(sequences.window.rowsBetween(-3, 0)),
    }
    actual = sequences.with_columns(trailing_columns).rows()

    assert sequences.is_split == (segment_rows < n)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.select(expected.columns).collect(), expected.collect())


def test_hot_key_is_split_across_partitions_by_default(spark):
    num_rows = 600_000
    sequences = Sequences.of(make_skewed_df(spark, num_rows), ["key"], ["time", "id"])
    numbered_df = sequences.aggregate(running={"place": running_count()}).rows()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("place"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < num_rows / 4
    assert max(row_number for _, _, row_number in partition_stats) == num_rows / 2


def test_segmented_plan_has_one_shuffle_and_one_sort(spark):
    with configured(spark, large_table_settings(50)):
        sequences = Sequences.of(
            make_skewed_df(spark, 2000), ["key"], [-F.col("time"), "id"], 2
        )
    with_first_lag = sequences.with_columns(
        {"before": F.lag("value").over(sequences.window)}
    )
    with_second_lag = with_first_lag.with_columns(
        {"earlier": F.lag("before").over(sequences.window)}
    )
    plan = get_physical_plan(with_second_lag.rows())
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_segment_size_grows_to_respect_max_segments(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 20)
    with configured(spark, large_table_settings(10)):
        skew_stats = skew.measure_skew(make_skewed_df(spark, 10_000), ["key"])
    assert (skew_stats.segment_rows, skew_stats.most_segments) == (500, 10)
    with pytest.raises(RuntimeError):
        skew.materialize_segments(spark.range(41))
