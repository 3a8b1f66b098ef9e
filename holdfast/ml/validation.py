"""Cross-validation, leakage checks, learning curves, feature importance and a baseline model."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.hashing import SEED, seeded_md5, seeded_hash32, is_held_out
from holdfast.functions.measures import MIN_PROBABILITY
from holdfast.ml.classifiers import (
    BOOSTED,
    ChurnModel,
    Learner,
    to_mllib_vectors,
    fit_classifiers,
    training_matrix,
)
from holdfast.ml.preparation import Preprocessor
from holdfast.ml.splits import LABEL, labelled
from holdfast.ml.training import Holdout
from holdfast.operators.latest import top_k_per_group
from holdfast.operators.metrics import confusion_counts, summary
from holdfast.operators.ranking import compute_probability_metrics
from holdfast.operators.sequences import Sequences
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_table


def cross_validate(
    df: DataFrame,
    id_column: str,
    inputs: Sequence[str],
    learners: Sequence[Learner],
    n_folds: int = 5,
) -> DataFrame:
    """Compute each learner's accuracy and F1 per fold, fitting it and its preprocessor on the rest.

    ``chosen`` marks the learner with the highest mean F1, with ties going to the first by name.
    """
    fold = (seeded_hash32(id_column) % n_folds).alias("fold")
    folds_df = materialize(labelled(df).select(id_column, *inputs, LABEL, fold))

    def evaluate_fold(fold_id: int) -> DataFrame:
        train_df = folds_df.where(F.col("fold") != fold_id)
        test_df = folds_df.where(F.col("fold") == fold_id)
        holdout = Holdout(
            train_df, test_df, Preprocessor.fit(train_df, id_column, inputs)
        )
        return holdout.compare(learners).withColumn("fold", F.lit(fold_id))

    counts = run_concurrently(
        df.sparkSession, [partial(evaluate_fold, i) for i in range(n_folds)]
    )
    scores = summary(reduce(DataFrame.unionByName, counts)).withColumn(
        "mean_f1", F.avg("f1").over(Window.partitionBy("model_type"))
    )
    rank_window = Window.partitionBy("fold").orderBy(F.desc("mean_f1"), "model_type")
    return scores.select(
        "model_type",
        "fold",
        F.col("n").alias("n_test"),
        F.col("churners").alias("n_churned"),
        "accuracy",
        "f1",
        (F.row_number().over(rank_window) == 1).alias("chosen"),
    )


def evaluate_group_leakage(
    df: DataFrame, id_column: str, group_column: str, learner: Learner = BOOSTED
) -> DataFrame:
    """Compare test accuracy and F1 between groups ``seen`` in training and unseen groups.

    A model can memorise a customer who appears in both splits; the gap between the two results
    shows how much this inflates the metrics. Each group is tested on one row, so none dominates.
    """
    row_holdout = Holdout.of(df, id_column)
    is_seen = ~is_held_out(group_column)
    test_df = top_k_per_group(
        row_holdout.test, [group_column], [seeded_md5(id_column)], 1
    )
    holdout = Holdout(
        row_holdout.train.where(is_seen),
        test_df.withColumn("seen", is_seen),
        row_holdout.preprocessor,
    )
    counts = confusion_counts(holdout.predict(holdout.fit(learner)), ["seen"])
    return summary(counts).select(
        "seen", F.col("n").alias("n_test"), "accuracy", "f1", "majority_accuracy"
    )


def compute_learning_curve(holdout: Holdout, learner: Learner = BOOSTED) -> DataFrame:
    """Compute train and test log loss per boosting round; ``best`` marks the early stopping point."""
    spark = holdout.train.sparkSession
    preprocessor = holdout.preprocessor
    n_train = holdout.train.count()
    n_test = holdout.test.count()
    features = preprocessor.with_features(holdout.train)
    [classifier] = fit_classifiers(features, preprocessor.id_column, n_train, [learner])

    train_losses = _compute_staged_log_loss(classifier, to_mllib_vectors(features))
    test_losses, best_index = [None] * len(train_losses), 0
    if n_test:
        test_df = to_mllib_vectors(preprocessor.with_features(holdout.test))
        test_losses = _compute_staged_log_loss(classifier, test_df)
        best_index = test_losses.index(min(test_losses))
    return create_local_table(
        spark,
        "round_no int, n_train bigint, n_test bigint, "
        "train_log_loss double, test_log_loss double, best boolean",
        [
            (i + 1, n_train, n_test, *losses, i == best_index)
            for i, losses in enumerate(zip(train_losses, test_losses))
        ],
    )


def compute_permutation_importance(
    model: ChurnModel, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature is permuted across the test set.

    Rows are ordered randomly and each takes the previous row's value, wrapping around at the start.
    This cyclic shift permutes the values across the whole table with one distributed sort.
    """
    inputs = model.preprocessor.inputs
    id_column = model.preprocessor.id_column
    prepared_df = materialize(
        model.preprocessor.with_features(test_df).select(
            F.lit(0).alias("circle"),
            F.xxhash64(id_column, F.lit(seed)).alias("seat"),
            F.col(id_column).alias("id"),
            F.col(LABEL).alias("label"),
            "features",
        )
    )
    ordered = Sequences.of(
        prepared_df, ["circle"], ["seat", "id"], lookback=1
    ).aggregate(overall={"last": F.max_by("features", F.struct("seat", "id"))})
    shifted_features = F.coalesce(F.lag("features").over(ordered.window), "last")
    shifted_df = ordered.with_columns({"neighbour": shifted_features}).rows()

    # Variant -1 permutes no feature, so it gives the baseline AUC.
    feature_exprs = [
        F.expr(f"if(variant = {i}, neighbour, features)[{i}]")
        for i in range(len(inputs))
    ]
    variants = shifted_df.withColumn(
        "variant", F.explode(F.lit(list(range(-1, len(inputs)))))
    ).select("variant", "label", F.array(*feature_exprs).alias("features"))
    metrics = compute_probability_metrics(
        model.with_probability(variants), ["variant"]
    ).collect()
    auc_by_variant = {row.variant: row.roc_auc for row in metrics}
    n_test = metrics[0].n if metrics else 0

    importance_df = create_local_table(
        test_df.sparkSession,
        "place int, feature string, n_test bigint, base_auc double, shuffled_auc double",
        [
            (i, name, n_test, auc_by_variant.get(-1), auc_by_variant.get(i))
            for i, name in enumerate(inputs)
        ],
    ).withColumn("importance", F.expr("base_auc - shuffled_auc"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "place"))
    return importance_df.withColumn("rank", rank).drop("place")


def fit_logistic_baseline(holdout: Holdout, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on standardised training data and return its odds ratios.

    Minimises mean log loss plus ``l2_penalty * sum(coef**2)``. Returns no rows if a class is absent.
    """
    spark = holdout.train.sparkSession
    inputs = holdout.preprocessor.inputs
    schema = "term string, odds_ratio double, n_train bigint, train_log_loss double"
    [(n_train, n_churned)] = holdout.train.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).collect()
    if n_churned in (0, n_train):
        return create_local_table(spark, schema)

    scaled_df = holdout.fit_scaler().transform(holdout.prepared_train())
    features = scaled_df.withColumn("features", F.array(*inputs))
    matrix = training_matrix(features, holdout.preprocessor.id_column, n_train)
    # Double the penalty because MLlib halves its L2 term.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12
    )
    model = estimator.fit(matrix)

    coefficients = model.coefficients.toArray().tolist()
    loss = model.summary.objectiveHistory[-1] - l2_penalty * sum(
        c * c for c in coefficients
    )
    terms = [*zip(inputs, coefficients), ("intercept", model.intercept)]
    return create_local_table(
        spark, schema, [(term, math.exp(c), n_train, loss) for term, c in terms]
    )


def _compute_staged_log_loss(
    classifier: GBTClassificationModel, matrix: DataFrame
) -> list[float]:
    """Compute the mean log loss after each boosting round from each row's leaf indices.

    MLlib indexes a tree's leaves in the order they appear in ``toDebugString``.
    """
    tree_leaf_values = [
        [
            weight * float(value)
            for value in re.findall(r"Predict: (\S+)", tree.toDebugString)
        ]
        for tree, weight in zip(classifier.trees, classifier.treeWeights)
    ]
    leaf_values = np.concatenate(tree_leaf_values)
    offsets = np.cumsum([0, *map(len, tree_leaf_values[:-1])])
    max_loss = -math.log(MIN_PROBABILITY)

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows, loss_sums = 0, np.zeros(len(offsets))
        for batch in batches:
            leaves = (
                batch[0].flatten().to_numpy().astype(np.intp).reshape(-1, len(offsets))
            )
            margin_scale = 2 - 4 * batch[1].to_numpy()[:, None]
            odds = np.exp(
                np.minimum(
                    margin_scale * leaf_values.take(leaves + offsets).cumsum(axis=1),
                    max_loss,
                )
            )
            n_rows = n_rows + len(batch)
            loss_sums = loss_sums + np.log1p(odds).sum(axis=0)
        tree_ids = np.arange(len(offsets))
        yield pa.record_batch(
            {"place": tree_ids, "n": np.full_like(tree_ids, n_rows), "loss": loss_sums}
        )

    leaf_model = classifier.copy().setRawPredictionCol("").setProbabilityCol("")
    leaves_df = leaf_model.setLeafCol("leaves").transform(matrix)
    partial_sums = leaves_df.select(
        vector_to_array("leaves").alias("leaves"), "label"
    ).mapInArrow(sum_partition_losses, "place long, n long, loss double")
    mean_losses = partial_sums.groupBy("place").agg(F.sum("loss") / F.sum("n"))
    return [mean for _, mean in sorted(mean_losses.collect())]
