"""Model training and holdout evaluation on a labelled table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.hashing import is_held_out
from holdfast.ml.classifiers import BOOSTED, ChurnModel, Learner
from holdfast.ml.preparation import Preprocessor, Scaler
from holdfast.ml.splits import LABEL, labelled
from holdfast.operators.metrics import confusion_cells, confusion_counts, nested_report
from holdfast.sources.files import write_json
from holdfast.sources.tables import create_local_table

COUNTS_SCHEMA = "model_type string, tp bigint, fp bigint, fn bigint, tn bigint"


@dataclass(frozen=True)
class Holdout:
    """A table's raw training and test sets, and the preprocessor shared by its models."""

    train: DataFrame
    test: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str, inputs: Sequence[str] | None = None
    ) -> Self:
        """Hold out about 20% of the rows labelled 0 or 1, by hashing their id.

        The preprocessor is fitted on the inputs of both splits and does not use the labels.
        """
        labelled_df = labelled(df)
        return cls.split(
            labelled_df, id_column, Preprocessor.fit(labelled_df, id_column, inputs)
        )

    @classmethod
    def marked(
        cls, df: DataFrame, id_column: str, inputs: Sequence[str] | None = None
    ) -> Self:
        """Like :meth:`of`, but use a stored ``split`` column to avoid rehashing ids on each pass."""
        labelled_df = labelled(df)
        splits = (
            labelled_df.where(F.col("split") == name).drop("split")
            for name in ("train", "test")
        )
        return cls(
            *splits, Preprocessor.fit(labelled_df.drop("split"), id_column, inputs)
        )

    @classmethod
    def split(cls, df: DataFrame, key: str, preprocessor: Preprocessor) -> Self:
        """Split labelled rows by ``key``, such as a customer id, holding out about 20% of keys."""
        held_out = is_held_out(key)
        return cls(df.where(~held_out), df.where(held_out), preprocessor)

    def prepared_train(self) -> DataFrame:
        """Return the training set with its inputs encoded and imputed."""
        return self.preprocessor.transform(self.train)

    def fit_scaler(self) -> Scaler:
        """Fit a scaler on the training set only."""
        return Scaler.fit(self.prepared_train(), self.preprocessor.inputs)

    def fit(self, learner: Learner = BOOSTED) -> ChurnModel:
        """Fit a model on the full training set."""
        return ChurnModel.fit(self.train, self.preprocessor, learner)

    def predict(self, model: ChurnModel) -> DataFrame:
        """Score the test set, adding ``label``, ``probability`` and ``prediction`` columns."""
        return model.score(self.test).withColumn("label", F.col(LABEL).cast("int"))

    def compare(
        self, learners: Sequence[Learner], folder: str | None = None
    ) -> DataFrame:
        """Fit each learner and return its test confusion counts, with schema ``COUNTS_SCHEMA``.

        If ``folder`` is given, each model is also saved there under its name, with its metrics.
        """

        def evaluate_model(model: ChurnModel) -> tuple:
            [counts] = confusion_counts(self.predict(model)).collect()
            if folder is not None:
                save_model_with_metrics(model, counts, folder)
            return (model.name, *counts)

        spark = self.train.sparkSession
        models = ChurnModel.fit_each(self.train, self.preprocessor, learners)
        rows = run_concurrently(
            spark, [partial(evaluate_model, model) for model in models]
        )
        return create_local_table(spark, COUNTS_SCHEMA, rows)


def save_model_with_metrics(
    model: ChurnModel, counts: Sequence[int], folder: str, scaler: Scaler | None = None
) -> None:
    """Save a model as ``<name>``, ``<name>_metrics.json`` and ``<name>_confusion_matrix.json``.

    ``counts`` are its ``tp``, ``fp``, ``fn`` and ``tn`` on held-out rows.
    """
    spark = model.preprocessor.dictionaries.sparkSession
    counts_df = create_local_table(spark, COUNTS_SCHEMA, [(model.name, *counts)])
    [report] = nested_report(counts_df).collect()
    cells = [cell.asDict() for cell in confusion_cells(counts_df).collect()]
    model.save(f"{folder}/{model.name}", scaler)
    write_json(
        spark, f"{folder}/{model.name}_metrics.json", report.asDict(recursive=True)
    )
    write_json(spark, f"{folder}/{model.name}_confusion_matrix.json", cells)
