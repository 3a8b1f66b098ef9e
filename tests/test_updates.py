"""Streaming results are independent of batch boundaries, arrival order and restarts."""

import math
from datetime import datetime, timedelta

import pytest
from holdfast.sources.tables import SCHEMAS, create_local_table
from holdfast.streaming.customers import ActivitySessions
from holdfast.streaming.feed import MonthlyTotals
from holdfast.streaming.monitoring import WeeklyMetrics
from holdfast.streaming.replay import files_per_batch


def test_late_row_merges_sessions_and_exact_28_day_gap_splits_them(spark, tmp_path):
    def day(offset):
        return datetime(2023, 3, 1) + timedelta(days=offset)

    def make_batch(*day_offsets):
        rows = [(n, "A", day(n), None, 1.0, None, None) for n in day_offsets]
        return create_local_table(spark, SCHEMAS["activity"], rows)

    job = ActivitySessions(spark, str(tmp_path))
    job.apply(make_batch(0, 50, 78), commit=1)
    assert job.result().count() == 3
    job.apply(make_batch(27), commit=2)
    assert sorted(map(tuple, job.result().collect())) == [
        ("A", day(0), day(50), 3, 3.0, True),
        ("A", day(78), day(78), 1, 1.0, False),
    ]


def test_sessions_scan_first_batch_once_and_later_batches_twice(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    job = ActivitySessions(spark, str(tmp_path))
    for commit, expected in [(1, 1), (2, 2), (3, 2)]:
        row = (commit, "A", datetime(2023, 3, commit), None, 1.0, None, None)
        source_rdd = spark.sparkContext.parallelize([row], 1).map(count_read)
        read_count.value = 0
        job.apply(spark.createDataFrame(source_rdd, SCHEMAS["activity"]), commit)
        assert read_count.value == expected
    assert [row.n_rows for row in job.result().collect()] == [3]


def test_sessions_count_duplicates_and_skip_invalid_rows_and_empty_batches(
    spark, tmp_path
):
    march = datetime(2023, 3, 1)
    may = datetime(2023, 5, 1)
    invalid_rows = [(None, datetime(2024, 1, 1), 5.0), ("A", None, 5.0)]
    batches = [
        [],
        [("A", march, 2.0), ("A", march, 2.0), ("", may, math.nan), *invalid_rows],
        invalid_rows,
        [],
        [("A", march, 2.0), ("", may, None)],
    ]
    job = ActivitySessions(spark, str(tmp_path))
    for commit, batch in enumerate(batches, start=1):
        rows = [
            (1, customer, date, None, amount, None, None)
            for customer, date, amount in batch
        ]
        job.apply(create_local_table(spark, SCHEMAS["activity"], rows), commit)
    assert sorted(map(tuple, job.result().collect())) == [
        ("", may, may, 2, 0.0, False),
        ("A", march, march, 3, 6.0, True),
    ]


def test_correction_retracts_old_month_and_stale_version_is_ignored(spark, tmp_path):
    def make_feed_batch(day, month, amount):
        row = (
            day,
            datetime(2024, 3, day),
            1,
            "A",
            datetime(2023, month, 5),
            None,
            amount,
            "x",
            0,
        )
        return create_local_table(spark, SCHEMAS["activity_feed"], [row, row])

    base_rows = [(1, "A", datetime(2023, 1, 5), None, 10.0, "Basic", 0)]
    job = MonthlyTotals(
        str(tmp_path), create_local_table(spark, SCHEMAS["activity"], base_rows)
    )
    job.apply(make_feed_batch(day=9, month=2, amount=20.0), commit=1)
    job.apply(make_feed_batch(day=8, month=3, amount=30.0), commit=2)
    [total] = job.result().collect()
    assert (total.month.month, *total[1:]) == (2, "Other", 1, 1, 20.0)


@pytest.mark.parametrize("typo", [1e12, 1e18, -1e300, 5e-324])
def test_correcting_extreme_amount_leaves_no_rounding_error_in_revenue(
    spark, tmp_path, typo
):
    def make_feed_batch(*versions):
        rows = [
            (n, datetime(2024, 3, n), 2, "A", may, None, amt, "x", 0)
            for n, amt in versions
        ]
        return create_local_table(spark, SCHEMAS["activity_feed"], rows)

    may = datetime(2023, 5, 5)
    base_df = create_local_table(
        spark, SCHEMAS["activity"], [(1, "A", may, None, 19.99, "x", 0)]
    )
    job = MonthlyTotals(str(tmp_path), base_df)
    job.apply(make_feed_batch((1, typo)), commit=1)
    assert job.result().first().revenue == typo + 19.99
    job.apply(make_feed_batch((2, 10.0)), commit=2)
    assert job.result().first()[2:] == (2, 2, 19.99 + 10.0)


def test_deduplicates_scores_across_restarts_without_state_store(spark, tmp_path):
    def append_and_process(*entries):
        rows = [
            (i, "M", "A", datetime(2024, 1, 3), None, pred, 1.0) for i, pred in entries
        ]
        create_local_table(spark, SCHEMAS["score_log"], rows).write.parquet(
            landing, mode="append"
        )
        stream_df = spark.readStream.schema(SCHEMAS["score_log"]).parquet(landing)
        return (
            WeeklyMetrics(spark, str(tmp_path / "job")).catch_up(stream_df).first()[2:6]
        )

    landing = str(tmp_path / "landing")
    assert append_and_process((1, 1.0), (1, 1.0)) == (1, 0, 0, 0)
    assert append_and_process((1, 1.0), (2, 0.0)) == (1, 0, 1, 0)
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_replay_uses_three_or_four_batches_across_file_counts():
    assert {math.ceil(n / files_per_batch(n)) for n in range(3, 200)} == {3, 4}
