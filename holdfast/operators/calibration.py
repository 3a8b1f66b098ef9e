"""Isotonic regression calibration of logged probabilities, for all models at once."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_ntz_literal
from holdfast.functions.numeric import snap_to_zero, is_binary_label
from holdfast.kernels import pool_violators
from holdfast.operators.lookup import lookup
from holdfast.operators.score_log import is_probability
from holdfast.sources.scratch import materialize

_POOLS_SCHEMA = "model_name string, low double, high double, n bigint, ones bigint"


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing curve per model, returning ``n_fit`` and its ``knots`` (``x``, ``y``).

    Labelled scores are counted per distinct probability and range-partitioned. Adjacent violators
    pooled within a partition must also be pooled globally, so each task pools its own partition.
    One task per model then merges the few remaining pools.
    """

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pool_violators(pa.Table.from_batches([batch])).to_batches()

    points_df = scores.groupBy("model_name", F.col("probability").alias("low")).agg(
        F.max("probability").alias("high"),
        F.count("*").alias("n"),
        F.sum("label").alias("ones"),
    )
    partial_pools_df = (
        materialize(points_df)
        .orderBy("model_name", "low")
        .mapInArrow(pool_batches, _POOLS_SCHEMA)
    )
    pools_df = partial_pools_df.groupBy("model_name").applyInArrow(
        lambda table: pool_violators(table.sort_by("low")), _POOLS_SCHEMA
    )
    endpoints_expr = (
        "array(struct(low AS x, ones / n AS y), struct(high AS x, ones / n AS y))"
    )
    knots = F.sort_array(F.flatten(F.collect_list(F.expr(endpoints_expr))))
    return pools_df.groupBy("model_name").agg(
        F.sum("n").alias("n_fit"), knots.alias("knots")
    )


def calibrate(probability: Column, knots: Column) -> Column:
    """Interpolate linearly between knots, clamping at the ends. Without knots, return the input."""

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(knots, index + step)["x"] <= probability, index + step
        ).otherwise(index)

    def interpolate(index: Column) -> Column:
        left = F.get(knots, index)
        right = F.get(knots, index + 1)
        fraction = F.try_divide(probability - left["x"], right["x"] - left["x"])
        return left["y"] + F.coalesce(fraction * (right["y"] - left["y"]), F.lit(0.0))

    step_sizes = F.lit([1 << bit for bit in reversed(range(26))])
    return F.coalesce(
        F.aggregate(step_sizes, F.lit(0), binary_search_step, interpolate), probability
    )


def calibrate_after_cutoff(score_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return scores logged at or after the cutoff, ``calibrated`` on the labels of earlier scores.

    Each row also includes its model's Brier score before and after calibration, computed over the
    labelled scores at or after the cutoff.
    """
    label = F.when(is_binary_label("label"), F.col("label")).cast("int").alias("label")
    valid_df = score_log.where(F.isnotnull("model_name") & is_probability())
    scores_df = valid_df.select(
        "score_id", "model_name", "scored_at", label, "probability"
    ).distinct()
    is_holdout = F.col("scored_at") >= timestamp_ntz_literal(cutoff)
    curves_df = materialize(
        fit_calibration(scores_df.where(~is_holdout & F.isnotnull("label")))
    )

    calibrated_df = lookup(
        scores_df.where(is_holdout), curves_df, "model_name", spread_by="score_id"
    ).select(
        "score_id",
        "model_name",
        "label",
        "probability",
        snap_to_zero(calibrate(F.col("probability"), F.col("knots"))).alias(
            "calibrated"
        ),
        F.coalesce("n_fit", F.lit(0)).alias("n_fit"),
    )
    calibrated_df = materialize(calibrated_df)
    brier_columns = {"brier_before": "probability", "brier_after": "calibrated"}
    brier_df = calibrated_df.groupBy("model_name").agg(
        *[
            snap_to_zero(F.expr(f"avg(pow({p} - label, 2))")).alias(name)
            for name, p in brier_columns.items()
        ]
    )
    evaluated_df = lookup(
        calibrated_df, materialize(brier_df), "model_name", spread_by="score_id"
    )
    return evaluated_df.select(*calibrated_df.columns, *brier_columns)
