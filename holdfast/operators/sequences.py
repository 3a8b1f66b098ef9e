"""Skew-aware window functions that stay parallel when one key holds most of the table.

A standard window sends all rows of a key to one task. Here a heavy key is range-partitioned into
segments of about equal size, and the window runs per segment. Three things keep the results exact:

* Each segment includes a copy of the previous segment's last rows, so lags and moving averages work
  across the boundary. These overlap rows are dropped at the end.
* Running aggregates are combined with those of earlier segments, stored as one row per segment.
* Per-key aggregates of heavy keys come from a grouped aggregation, one row per heavy key.

Both helper tables are bounded by ``skew.MAX_SEGMENTS`` and are broadcast, so the rows themselves
are shuffled and sorted once, with the task count scaled to the row count. Without heavy keys the
query plan is that of a standard window::

    history = Sequences.of(df, ["customer_id"], ["date", "row_id"], lookback=1)
    history = history.aggregate(running={"balance": running_sum("amount")})
    history.with_columns({"previous": F.lag("amount").over(history.window)}).rows()
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.hashing import SEED
from holdfast.functions.numeric import as_column
from holdfast.operators.skew import (
    SAMPLES_PER_SEGMENT,
    SkewProfile,
    materialize_segments,
    estimate_size_and_skew,
    initial_sample_rate,
    repartition_by_size,
)
from holdfast.sources.scratch import materialize

# Null for the rows of keys that are not split.
_SEGMENT = "_segment"
_OVERLAP = "_borrowed"
_POSITION = "_position"
_ORDER = "_order_"
# Maximum branching factor of the range search tree used to assign rows to segments.
_MAX_FAN_OUT = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be resumed from the partial result of the preceding rows."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum that ignores nulls. It is null until the first non-null value."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Define a running count of all rows, or of those matching ``condition``."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def most_frequent(value: str, frequency: str) -> Column:
    """Aggregate value counts to their non-null mode, breaking ties by the lowest value."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(frequency), value))
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and sorted. Create with :meth:`of`; get results with :meth:`rows`.

    Attributes:
        frame: The data, including overlap rows and any added columns.
        keys: The partition columns that identify a sequence.
        order: The sort columns within a sequence.
        n_rows: The estimated row count.
        heavy_input: The input rows of the keys that are split, if there are any.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    heavy_input: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        lookback: int = 0,
    ) -> Self:
        """Partition a DataFrame for window functions, splitting heavy keys into segments.

        One column-pruned scan draws a sample to estimate key sizes and choose segment boundaries.
        If a key is heavy, a second scan materializes its rows so the helper tables need no rescan.

        Args:
            df: The input. It is read more than once, so materialize it if it is costly to compute.
            keys: Partition columns that identify a sequence. They should not contain nulls.
            order: Ascending sort expressions, unique within a key.
            lookback: How many preceding rows an expression over :attr:`window` may read.
        """
        # Successive windows share one sort only if they order by exactly the same columns.
        order_exprs = {
            f"{_ORDER}{i}": column
            for i, column in enumerate(order)
            if isinstance(column, Column)
        }
        order_names = [
            column if isinstance(column, str) else f"{_ORDER}{i}"
            for i, column in enumerate(order)
        ]
        df = df.withColumns(order_exprs)
        with_position = df.withColumn(_POSITION, F.struct(*order_names))

        samples_per_segment = max(SAMPLES_PER_SEGMENT, 8 * lookback)
        sample_rate = initial_sample_rate(df.sparkSession, samples_per_segment)
        sample = (
            with_position.select(*keys, _POSITION).sample(sample_rate, SEED).persist()
        )
        try:
            n_rows, skew = estimate_size_and_skew(sample, keys, samples_per_segment)
            if skew is None:
                return cls(
                    repartition_by_size(df, keys, n_rows),
                    tuple(keys),
                    tuple(order_names),
                    n_rows,
                )
            subsample = sample.sample(skew.sample_rate / sample_rate, SEED + 1)
            segments = materialize_segments(
                _compute_segment_bounds(subsample, keys, skew, lookback)
            )
        finally:
            sample.unpersist()

        heavy_keys = F.broadcast(segments.where("_number = 0"))
        heavy_rows = with_position.join(heavy_keys, _key_join_conditions(keys), "semi")
        heavy_rows = materialize(_assign_segments(heavy_rows, keys, segments, skew))
        unsplit_rows = df.join(heavy_keys, _key_join_conditions(keys), "anti")
        unsplit_rows = unsplit_rows.withColumn(_OVERLAP, F.lit(False))
        frame = unsplit_rows.unionByName(heavy_rows, allowMissingColumns=True)
        frame = repartition_by_size(frame, [*keys, _SEGMENT], n_rows)
        return cls(
            frame,
            tuple(keys),
            tuple(order_names),
            n_rows,
            heavy_rows.where(~F.col(_OVERLAP)),
        )

    @property
    def is_split(self) -> bool:
        """Whether any key is split into segments."""
        return self.heavy_input is not None

    @property
    def window(self) -> WindowSpec:
        """The window spec for lags and trailing frames of at most ``lookback`` preceding rows."""
        partition_columns = (*self.keys, _SEGMENT) if self.is_split else self.keys
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns, computed from the row itself or over :attr:`window`."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def where(self, condition: Column) -> Self:
        """Filter the rows seen by later expressions over :attr:`window`.

        Call :meth:`aggregate` before filtering, not after.
        """
        return replace(self, frame=self.frame.where(condition))

    def aggregate(
        self,
        *,
        overall: Mapping[str, Column] | None = None,
        running: Mapping[str, RunningAggregate] | None = None,
        tally: str | None = None,
    ) -> Self:
        """Add per-key aggregate columns to each row.

        Args:
            overall: Single aggregate functions of input columns, over all the key's rows.
            running: Aggregates over the rows up to and including each row.
            tally: An input column whose most frequent value and number of distinct values per key
                are added as ``<column>_mode`` and ``<column>_distinct``.
        """
        overall, running = dict(overall or {}), dict(running or {})
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        columns = {name: expr.over(full_window) for name, expr in overall.items()}
        for name, spec in running.items():
            non_overlap_value = (
                F.when(~F.col(_OVERLAP), spec.value) if self.is_split else spec.value
            )
            columns[name] = spec.aggregate(non_overlap_value).over(running_window)
        if tally:
            # mode and collect_set hold a key's distinct values in memory, so exclude heavy keys.
            value = (
                F.when(F.isnull(_SEGMENT), F.col(tally))
                if self.is_split
                else F.col(tally)
            )
            columns[f"{tally}_mode"] = F.mode(value, deterministic=True).over(
                full_window
            )
            columns[f"{tally}_distinct"] = F.size(
                F.collect_set(value).over(full_window)
            )
        frame = self.frame.withColumns(columns)

        if self.is_split:
            heavy_rows = self.heavy_input
            if overall:
                aggregates = [expr.alias(name) for name, expr in overall.items()]
                frame = _apply_key_totals(
                    frame, heavy_rows.groupBy(*self.keys).agg(*aggregates), self.keys
                )
            if tally:
                frame = _apply_key_totals(
                    frame,
                    _compute_mode_and_distinct_count(heavy_rows, self.keys, tally),
                    self.keys,
                )
            if running:
                segmented = self.frame.where(
                    F.col(_SEGMENT).isNotNull() & ~F.col(_OVERLAP)
                )
                frame = _propagate_running_aggregates(
                    frame, segmented, self.keys, running
                )
        return replace(self, frame=frame)

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping overlap rows and internal columns."""
        result = self.frame.where(~F.col(_OVERLAP)) if self.is_split else self.frame
        return result.drop(
            _SEGMENT,
            _OVERLAP,
            *[name for name in self.order if name.startswith(_ORDER)],
        )


def _tree_level_spans(skew: SkewProfile) -> list[int]:
    """Return the number of segments per range at each search tree level, from the root down."""
    levels = math.ceil(math.log(skew.most_segments, _MAX_FAN_OUT))
    fan_out = math.ceil(skew.most_segments ** (1 / levels))
    return [fan_out**level for level in reversed(range(levels))]


def _key_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [F.col(key) == F.col(f"_of_{key}") for key in keys]


def _compute_segment_bounds(
    sample: DataFrame, keys: Sequence[str], skew: SkewProfile, lookback: int
) -> DataFrame:
    """Return one row per heavy-key segment with its boundary positions; null means unbounded.

    The overlap starts ``lookback`` sampled rows before the segment. The sample is a subset of the
    input, so the overlap has at least that many rows regardless of which were sampled.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(_POSITION)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = sample.withColumns(
        {
            "_place": F.row_number().over(ordered_window) - 1,
            "_sampled": F.count("*").over(full_window),
            "_borrow_from": F.lag(_POSITION, lookback).over(ordered_window),
        }
    )
    segment_starts = numbered.where(
        (F.col("_sampled") > skew.heavy_samples)
        & (F.col("_place") % skew.samples_per_segment == 0)
    )
    has_previous_segment = F.col("_place") > 0
    return segment_starts.select(
        *[F.col(key).alias(f"_of_{key}") for key in keys],
        (F.col("_place") / skew.samples_per_segment).cast("int").alias("_number"),
        F.when(has_previous_segment, F.col("_borrow_from")).alias("_borrow_from"),
        F.when(has_previous_segment, F.col(_POSITION)).alias("_start"),
        *[
            F.lead(_POSITION, span).over(ordered_window).alias(f"_end_{span}")
            for span in _tree_level_spans(skew)
        ],
    )


def _assign_segments(
    df: DataFrame, keys: Sequence[str], segments: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Assign heavy-key rows to segments, replicating overlap rows into later segments."""
    position = F.col(_POSITION)
    segment_id = F.col("_number")
    true = F.lit(True)
    # Cast to the stored type once to avoid a cast in every comparison.
    df = df.withColumn(_POSITION, position.cast(segments.schema["_start"].dataType))
    for parent_span, span in pairwise([None, *_tree_level_spans(skew)]):
        join_conditions = [
            *_key_join_conditions(keys),
            F.coalesce(position >= F.col("_borrow_from"), true),
            F.coalesce(position < F.col(f"_end_{span}"), true),
        ]
        if parent_span is not None:
            join_conditions.append(
                F.col(_SEGMENT) == segment_id - segment_id % parent_span
            )
        is_overlap = (position < F.col("_start")).eqNullSafe(true)
        df = (
            df.join(
                F.broadcast(segments.where(segment_id % span == 0)),
                join_conditions,
                "left",
            )
            .withColumns({_SEGMENT: segment_id, _OVERLAP: is_overlap})
            .drop(*segments.columns)
        )
    return df.drop(_POSITION)


def _compute_mode_and_distinct_count(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    value_counts = df.groupBy(*keys, column).agg(F.count("*").alias("_frequency"))
    return value_counts.groupBy(*keys).agg(
        most_frequent(column, "_frequency").alias(f"{column}_mode"),
        F.count(column).cast("int").alias(f"{column}_distinct"),
    )


def _apply_key_totals(
    frame: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace per-segment aggregates with per-key aggregates on the rows of heavy keys."""
    aliases = {name: f"_whole_{name}" for name in totals.columns if name not in keys}
    is_heavy = F.col(_SEGMENT).isNotNull()
    replacements = {
        name: F.when(is_heavy, F.col(alias)).otherwise(F.col(name))
        for name, alias in aliases.items()
    }
    joined = frame.join(
        F.broadcast(totals.withColumnsRenamed(aliases)), list(keys), "left"
    )
    return joined.withColumns(replacements).drop(*aliases.values())


def _propagate_running_aggregates(
    frame: DataFrame,
    segmented: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine each segment's running aggregates with those of the preceding segments."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aliases = {name: f"_carried_{name}" for name in running}
    per_segment = segmented.groupBy(*keys, _SEGMENT).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in running.items()]
    )
    prefix_aggregates = per_segment.select(
        *keys,
        _SEGMENT,
        *[
            running[name].aggregate(name).over(preceding_window).alias(alias)
            for name, alias in aliases.items()
        ],
    )
    combined = {
        name: spec.combine(F.col(aliases[name]), F.col(name))
        for name, spec in running.items()
    }
    joined = frame.join(F.broadcast(prefix_aggregates), [*keys, _SEGMENT], "left")
    return joined.withColumns(combined).drop(*aliases.values())
