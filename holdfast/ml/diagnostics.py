"""Feature diagnostics for detecting redundancy, leakage and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import NOISE_TOLERANCE, snap_to_zero
from holdfast.operators.quantiles import exact_quantiles, stacked, stacked_bin
from holdfast.sources.tables import create_local_table

_MISSING_BIN = -1
# Keeps the logarithm finite when a bin is empty in either dataset.
_MIN_BIN_FRACTION = 0.0001


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    index_a, index_b = (F.lit(list(indices))[F.col("pair")] for indices in zip(*pairs))
    # A null row ensures every pair is reported for empty input without affecting the aggregates.
    placeholder = create_local_table(df.sparkSession, "values array<double>", [(None,)])
    values = placeholder.union(
        df.select(F.array(*[F.col(c).cast("double") for c in names]))
    )

    # Aggregating all pairs as separate columns is too wide for whole-stage codegen. Explode to one
    # row per pair instead; partial aggregation combines those rows before the shuffle.
    paired = values.withColumn(
        "pair", F.explode(F.lit(list(range(len(pairs)))))
    ).select(
        "pair", F.col("values")[index_a].alias("a"), F.col("values")[index_b].alias("b")
    )
    moments = paired.groupBy("pair").agg(
        F.regr_count("a", "b").alias("n_rows"),
        F.regr_syy("a", "b").alias("squares_a"),
        F.regr_sxx("a", "b").alias("squares_b"),
        F.regr_sxy("a", "b").alias("products"),
    )
    pearson = F.expr(
        "greatest(-1, least(1, products / sqrt(squares_a) / sqrt(squares_b)))"
    )
    has_variance = (
        F.expr("sqrt(try_divide(least(squares_a, squares_b), n_rows))")
        >= NOISE_TOLERANCE
    )
    return moments.select(
        F.lit(names)[index_a].alias("feature_a"),
        F.lit(names)[index_b].alias("feature_b"),
        "n_rows",
        F.when(has_variance, snap_to_zero(pearson)).alias("correlation"),
    )


def population_stability(
    base: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) and missing rates for each numeric column.

    PSI compares ``new`` to ``base`` over the baseline's quartile bins plus a missing-value bin.
    """
    quartiles = exact_quantiles(base, columns, method="observed")
    bin_index = F.nvl(
        stacked_bin([sorted(set(quartiles[c])) for c in columns]), F.lit(_MISSING_BIN)
    )
    # Zero-count rows ensure every column is reported even if both datasets are empty.
    placeholders = create_local_table(
        base.sparkSession,
        "column int, bin int, base int, new int",
        [(i, _MISSING_BIN, 0, 0) for i in range(len(columns))],
    )
    counts = (
        placeholders.union(
            stacked(base, columns).select("column", bin_index, F.lit(1), F.lit(0))
        )
        .union(stacked(new, columns).select("column", bin_index, F.lit(0), F.lit(1)))
        .groupBy("column", "bin")
        .agg(F.sum("base").alias("base"), F.sum("new").alias("new"))
    )

    column_window = Window.partitionBy("column")
    bin_fractions = counts.withColumns(
        {
            dataset: F.try_divide(dataset, F.sum(dataset).over(column_window))
            for dataset in ("base", "new")
        }
    )
    expected, actual = (
        F.when(F.col(c) < _MIN_BIN_FRACTION, _MIN_BIN_FRACTION).otherwise(F.col(c))
        for c in ("base", "new")
    )
    is_missing = F.col("bin") == _MISSING_BIN
    return bin_fractions.groupBy(
        F.lit(list(columns))[F.col("column")].alias("feature")
    ).agg(
        F.sum((actual - expected) * F.log(actual / expected)).alias("stability_index"),
        F.max(F.when(is_missing, F.col("base"))).alias("base_missing"),
        F.max(F.when(is_missing, F.col("new"))).alias("new_missing"),
    )
