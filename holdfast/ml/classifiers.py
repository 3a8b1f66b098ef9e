"""Churn classifier lookup, training, scoring and persistence."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial
from typing import Any, Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.hashing import SEED
from holdfast.ml import boosting, forest
from holdfast.ml.binned import BinnedRows, binned
from holdfast.ml.histograms import MAX_BINS
from holdfast.ml.preparation import Preprocessor, Scaler
from holdfast.ml.splits import LABEL
from holdfast.settings import min_binned_rows
from holdfast.sources.files import (
    list_complete_subfolders,
    mark_complete,
    read_json,
    write_json,
)
from holdfast.sources.scratch import checkpoint

DECISION_THRESHOLD = 0.5

Classifier = GBTClassificationModel | RandomForestClassificationModel
_ESTIMATORS = {"boosted": GBTClassifier, "forest": RandomForestClassifier}
_READERS = {
    "boosted": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
}
_BINNED_TRAINERS = {"boosted": boosting, "forest": forest}
# All histograms for a level are held in memory at once, and their size doubles with each level.
_MAX_BINNED_DEPTH = 10

# Every tree level is a Spark job, so scheduling overhead dominates for small tasks.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# Declaring both classes keeps the model binary even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Learner:
    """A model type (``boosted`` or ``forest``) and its MLlib estimator parameters."""

    name: str
    params: Mapping[str, Any] = field(default_factory=dict)

    def with_params(self, **params: Any) -> Self:
        """Return a copy with the given parameters overridden."""
        return replace(self, params={**self.params, **params})

    def estimator(self) -> GBTClassifier | RandomForestClassifier:
        """Create an MLlib estimator with these parameters."""
        return _ESTIMATORS[self.name](**{"seed": SEED, **self.params})

    def fit(self, matrix: DataFrame) -> Classifier:
        """Fit a new estimator to a :func:`training_matrix`."""
        return self.estimator().fit(matrix)

    def suits_bins(self) -> bool:
        """Return whether the binned trainer supports all of the configured parameters."""
        get_param = self.params.get
        return (
            self.params.keys() <= _BINNED_TRAINERS[self.name].PARAMS
            and get_param("maxIter", 1) > 0
            and 0 < get_param("stepSize", 1) <= 1
            and get_param("numTrees", 2) > 1
            and get_param("featureSubsetStrategy", "sqrt") == "sqrt"
            and 0 < get_param("maxDepth", 1) <= _MAX_BINNED_DEPTH
            and 1 < get_param("maxBins", 2) <= MAX_BINS
        )


BOOSTED = Learner(
    "boosted", {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "maxBins": 256}
)
FOREST = Learner(
    "forest",
    {
        "numTrees": 100,
        "maxDepth": 10,
        "featureSubsetStrategy": "sqrt",
        "maxBins": 64,
        # Avoids resending all trees to every task at each level.
        "cacheNodeIds": True,
    },
)
LEARNERS = {learner.name: learner for learner in (BOOSTED, FOREST)}
# For tables with one row per customer or account, where 100 deep boosted trees overfit (see
# ``validation.compute_learning_curve``).
COMPACT_BOOSTED = BOOSTED.with_params(maxIter=20, maxDepth=4)


def get_learner(model_type: str) -> Learner:
    """Return the default learner for a model type (case-insensitive)."""
    if model_type.lower() not in LEARNERS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {', '.join(LEARNERS)}"
        )
    return LEARNERS[model_type.lower()]


def to_mllib_vectors(rows: DataFrame) -> DataFrame:
    """Convert labelled rows with a ``features`` array to MLlib's vector and label columns."""
    return rows.select(
        array_to_vector("features").alias("features"),
        F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )


def training_matrix(train: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` training rows, apply :func:`to_mllib_vectors` and checkpoint.

    Rows are partitioned and sorted by id, so the model is independent of the storage layout.
    However, MLlib seeds each task separately, so the model can vary with cluster size.
    """
    if n_rows == 0:
        raise ValueError("There are no labelled rows to train on")
    cores = train.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    partitioned = train.repartition(n_partitions, id_column).sortWithinPartitions(
        id_column
    )
    return checkpoint(to_mllib_vectors(partitioned))


def fit_classifiers(
    train: DataFrame, id_column: str, n_rows: int, learners: Sequence[Learner]
) -> list[Classifier]:
    """Fit learners concurrently on all ``n_rows`` labelled rows with a ``features`` array.

    MLlib's estimators start jobs faster, but cache several objects per row and per tree.
    Large tables therefore use the binned trainers, which produce the same model types.
    """
    spark = train.sparkSession
    with ExitStack() as stack:

        @cache
        def get_binned_rows(bins: int, min_task_rows: int) -> BinnedRows:
            return stack.enter_context(
                binned(train, id_column, n_rows, bins, min_task_rows)
            )

        def build_fit_task(learner: Learner) -> Callable[[], Classifier]:
            trainer = _BINNED_TRAINERS[learner.name]
            if (
                n_rows < min_binned_rows(spark, trainer.MIN_ROWS)
                or not learner.suits_bins()
            ):
                return partial(learner.fit, get_matrix())
            estimator = learner.estimator()
            rows = get_binned_rows(estimator.getMaxBins(), trainer.MIN_TASK_ROWS)
            return partial(trainer.fit, spark, estimator, rows)

        get_matrix = cache(partial(training_matrix, train, id_column, n_rows))
        return run_concurrently(
            spark, [build_fit_task(learner) for learner in learners]
        )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and its feature preprocessor."""

    learner: Learner
    preprocessor: Preprocessor
    classifier: Classifier

    @property
    def name(self) -> str:
        """The model type."""
        return self.learner.name

    @classmethod
    def fit(
        cls, train: DataFrame, preprocessor: Preprocessor, learner: Learner = BOOSTED
    ) -> Self:
        """Fit on all raw, labelled ``train`` rows, without feature scaling."""
        [model] = cls.fit_each(train, preprocessor, [learner])
        return model

    @classmethod
    def fit_each(
        cls, train: DataFrame, preprocessor: Preprocessor, learners: Sequence[Learner]
    ) -> list[Self]:
        """Fit several learners concurrently, preprocessing the data only once."""
        features = preprocessor.with_features(train)
        classifiers = fit_classifiers(
            features, preprocessor.id_column, train.count(), learners
        )
        return [
            cls(learner, preprocessor, model)
            for learner, model in zip(learners, classifiers)
        ]

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a completed :meth:`save`."""
        return bool(list_complete_subfolders(spark, folder))

    @staticmethod
    def saved_version(spark: SparkSession, folder: str) -> str:
        """Return the path of the latest completed :meth:`save` in the folder."""
        versions = list_complete_subfolders(spark, folder)
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {folder}")
        return f"{folder}/{max(versions)}"

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model at :meth:`saved_version`. The training data is not needed."""
        version_path = cls.saved_version(spark, folder)
        learner = Learner(**read_json(spark, f"{version_path}/model.json"))
        classifier = (
            _READERS[learner.name]
            .read()
            .session(spark)
            .load(f"{version_path}/classifier")
        )
        return cls(learner, Preprocessor.load(spark, version_path), classifier)

    def save(self, folder: str, scaler: Scaler | None = None) -> None:
        """Save the preprocessor, classifier and settings as the next version in the folder.

        The completion marker is written last, so readers load the previous version until then.
        """
        spark = self.preprocessor.dictionaries.sparkSession
        next_version = (
            max(map(int, list_complete_subfolders(spark, folder)), default=0) + 1
        )
        version_path = f"{folder}/{next_version:06d}"
        self.preprocessor.save(version_path)
        if scaler is not None:
            scaler.save(spark, version_path)
        self.classifier.write().session(spark).overwrite().save(
            f"{version_path}/classifier"
        )
        write_json(spark, f"{version_path}/model.json", asdict(self.learner))
        mark_complete(spark, version_path)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn ``probability`` and binary ``prediction`` to raw rows."""
        return self.score_prepared(self.preprocessor.with_features(rows)).drop(
            "features"
        )

    def score_prepared(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that already have a preprocessed ``features`` column."""
        prediction = (F.col("probability") > DECISION_THRESHOLD).cast("int")
        return self.with_probability(rows).withColumn("prediction", prediction)

    def with_probability(
        self, rows: DataFrame, features: str = "features"
    ) -> DataFrame:
        """Add the churn ``probability`` to rows with a preprocessed feature array."""
        classifier = (
            self.classifier.copy()
            .setFeaturesCol("_vector")
            .setRawPredictionCol("")
            .setPredictionCol("")
            .setProbabilityCol("_chances")
        )
        scored = classifier.transform(
            rows.withColumn("_vector", array_to_vector(features))
        )
        probability = vector_to_array("_chances")[1]
        return scored.withColumn("probability", probability).drop("_vector", "_chances")
