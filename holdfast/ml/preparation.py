"""Feature preprocessing for any table: ordinal encoding, mean imputation and standardisation.

``StringIndexer`` keeps each dictionary in one process, which rules out high-cardinality columns
such as customer ids. Here dictionaries are ranked across the cluster, saved as Parquet, and joined.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.concurrency import run_concurrently
from holdfast.functions.numeric import (
    NOISE_TOLERANCE,
    snap_to_zero,
    finite_or_null,
    named,
)
from holdfast.ml.splits import LABEL
from holdfast.operators.lookup import estimate_broadcast_bytes, lookup
from holdfast.operators.sequences import Sequences, running_count
from holdfast.sources.files import is_within_folder, read_json, write_json
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_table

DICTIONARY_SCHEMA = "column_name string, code bigint, value string, n_rows bigint"
STATE_SCHEMA = (
    "feature string, input_index int, n_classes bigint, "
    "fill_value double, train_mean double, train_std double"
)


def input_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return all columns except the id and the label, in schema order."""
    return [name for name in df.columns if name not in (id_column, LABEL)]


def text_columns(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return the string input columns."""
    return [name for name in inputs if isinstance(df.schema[name].dataType, StringType)]


def numeric_columns(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return the non-string input columns."""
    string_columns = text_columns(df, inputs)
    return [name for name in inputs if name not in string_columns]


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign ordinal codes to each column's distinct values, in code-point order with nulls last."""
    if not columns:
        return create_local_table(df.sparkSession, DICTIONARY_SCHEMA)
    map_args = [expr for name in columns for expr in (F.lit(name), named(name))]
    unpivoted = df.select(
        F.explode(F.create_map(*map_args)).alias("column_name", "value")
    )
    counts = unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    ordered = Sequences.of(
        materialize(counts), ["column_name"], [F.isnull("value"), "value"]
    )
    ranked = ordered.aggregate(running={"place": running_count()}).rows()
    return ranked.selectExpr("column_name", "place - 1 AS code", "value", "n_rows")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted ordinal encoders and imputation values.

    Attributes:
        id_column: The column that identifies a row.
        inputs: The input column names, in order.
        n_classes: Category count per string input, also used as the code for unseen values.
        dictionary_bytes: Dictionary size per string input, used to choose the join strategy.
        fill_values: Replacement for null and non-finite values, per numeric input.
        dictionaries: The value-to-code mappings, with schema ``DICTIONARY_SCHEMA``.
    """

    id_column: str
    inputs: list[str]
    n_classes: dict[str, int]
    dictionary_bytes: dict[str, int]
    fill_values: dict[str, float]
    dictionaries: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, id_column: str, inputs: Sequence[str] | None = None
    ) -> Self:
        """Fit the encoders and imputer on ``df``. ``inputs`` defaults to :func:`input_columns`."""
        inputs = list(inputs or input_columns(df, id_column))
        string_columns = text_columns(df, inputs)
        dictionaries, fill_values = run_concurrently(
            df.sparkSession,
            [
                lambda: materialize(build_dictionaries(df, string_columns)),
                lambda: _finite_means(df, numeric_columns(df, inputs)),
            ],
        )
        stats = dictionaries.groupBy("column_name").agg(
            F.count("value"), estimate_broadcast_bytes("value")
        )
        n_classes = dict.fromkeys(string_columns, 0)
        dictionary_bytes = dict.fromkeys(string_columns, 0)
        for name, cardinality, size_bytes in stats.collect():
            n_classes[name], dictionary_bytes[name] = cardinality, size_bytes
        return cls(
            id_column, inputs, n_classes, dictionary_bytes, fill_values, dictionaries
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a preprocessor written by :meth:`save`. The training data is not needed."""
        dictionaries = spark.read.schema(DICTIONARY_SCHEMA).parquet(
            f"{folder}/encoders"
        )
        return cls(
            **read_json(spark, f"{folder}/imputer.json"), dictionaries=dictionaries
        )

    def save(self, folder: str) -> None:
        """Write ``encoders`` and ``imputer.json`` to ``folder``, overwriting any previous save."""
        spark = self.dictionaries.sparkSession
        encoders_path = f"{folder}/encoders"
        # Dictionaries loaded from this folder are still read lazily from it, so don't overwrite them.
        source_files = self.dictionaries.inputFiles()[:1]
        if not any(
            is_within_folder(spark, unquote(path), encoders_path)
            for path in source_files
        ):
            self.dictionaries.write.parquet(encoders_path, mode="overwrite")
        state = {
            name: value for name, value in vars(self).items() if name != "dictionaries"
        }
        write_json(spark, f"{folder}/imputer.json", state)

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode or impute each input as a finite double, leaving other columns unchanged."""
        return (
            self._with_codes(df)
            .withColumns(self._values())
            .select(*map(named, df.columns))
        )

    def transform_and_count(self, df: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but add per-row counts of unseen categories and imputed values."""
        is_unseen = [
            named(name).isNotNull() & _code_column(name).isNull()
            for name in self.n_classes
        ]
        is_imputed = [finite_or_null(named(name)).isNull() for name in self.fill_values]
        counts = {
            "n_unseen": _count_true(is_unseen),
            "n_filled": _count_true(is_imputed),
        }
        prepared_df = self._with_codes(df).withColumns({**self._values(), **counts})
        return prepared_df.select(*map(named, df.columns), *counts)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed inputs as a ``features`` array, with their names in its metadata."""
        features = F.array(*self._values().values())
        features_with_metadata = features.alias(
            "features", metadata={"inputs": self.inputs}
        )
        return self._with_codes(df).select(
            *map(named, df.columns), features_with_metadata
        )

    def _with_codes(self, df: DataFrame) -> DataFrame:
        for name, size_bytes in self.dictionary_bytes.items():
            entries = self.dictionaries.where(F.col("column_name") == name)
            codes = entries.select("value", "code").toDF("_value", f"_code_{name}")
            keyed_df = df.withColumn("_value", named(name))
            df = lookup(
                keyed_df,
                codes,
                "_value",
                spread_by=self.id_column,
                table_bytes=size_bytes,
            )
        return df

    def _values(self) -> dict[str, Column]:
        return {
            name: (
                F.coalesce(_code_column(name), F.lit(self.n_classes[name])).cast(
                    "double"
                )
                if name in self.n_classes
                else F.coalesce(
                    finite_or_null(named(name)), F.lit(self.fill_values[name])
                )
            )
            for name in self.inputs
        }


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation per preprocessed input; ``None`` if fit on no rows."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: Sequence[str]) -> Self:
        """Compute means and standard deviations from the preprocessed training set."""
        columns = [named(name) for name in inputs]
        moments = F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
        [(means, stddevs)] = train_df.agg(*moments).collect()
        return cls(dict(zip(inputs, means)), dict(zip(inputs, stddevs)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scaler written by :meth:`save`."""
        return cls(**read_json(spark, f"{folder}/scaler.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``scaler.json`` to ``folder``, overwriting any previous save."""
        write_json(spark, f"{folder}/scaler.json", asdict(self))

    def transform(self, prepared_df: DataFrame) -> DataFrame:
        """Standardise each input to its z-score. Constant inputs are centred but not scaled."""
        z_scores = {}
        for name, stddev in self.deviations.items():
            scale = stddev if stddev and stddev >= NOISE_TOLERANCE else 1.0
            z_scores[name] = snap_to_zero(
                (named(name) - F.lit(self.means[name])) / scale
            )
        return prepared_df.withColumns(z_scores)


def describe_state(preprocessor: Preprocessor, scaler: Scaler) -> DataFrame:
    """Return one row of fitted parameters per input, with schema ``STATE_SCHEMA``."""
    rows = [
        (
            name,
            index,
            preprocessor.n_classes.get(name),
            preprocessor.fill_values.get(name),
            scaler.means[name],
            scaler.deviations[name],
        )
        for index, name in enumerate(preprocessor.inputs)
    ]
    state = create_local_table(
        preprocessor.dictionaries.sparkSession, STATE_SCHEMA, rows
    )
    return state.withColumns(
        {c: snap_to_zero(c) for c in ("fill_value", "train_mean", "train_std")}
    )


def _finite_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    if not columns:
        return {}
    # Clamp the mean to [min, max] so that rounding error cannot add variance to a constant column.
    means = [
        F.least(F.greatest(F.avg(c), F.min(c)), F.max(c)) for c in map(named, columns)
    ]
    [values] = (
        df.select(*[finite_or_null(named(c)).alias(c) for c in columns])
        .agg(*means)
        .collect()
    )
    return {name: value or 0.0 for name, value in zip(columns, values)}


def _code_column(name: str) -> Column:
    return named(f"_code_{name}")


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
