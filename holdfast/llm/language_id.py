"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample by FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad Click Prediction", 2013), and
the softmax temperature is calibrated on a held-out split of that sample (Guo et al., "On
Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    iter_chunks,
    flatten_code_points,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from holdfast.llm.corpus import balanced_sample, map_texts

UNDETERMINED = "und"
MAX_ORDER = 3
FEATURE_BITS = 18
# Augment the training data with excerpts of these lengths so the model also handles short texts.
EXCERPT_CHARS = (12, 30, 80)
CALIBRATION_FOLDS = 5

_FEATURES = 1 << FEATURE_BITS
# Small enough to fit in the CPU cache, and to pack a row index and a feature index into
# 32 bits.
_CHUNK_BYTES = 128 << 10
_BATCH_ROWS = 64


class _Sparse(NamedTuple):
    """A compressed sparse row (CSR) matrix: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "_Sparse":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return _Sparse(
            self.features[positions], self.values[positions], sizes_to_offsets(sizes)
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((len(is_nonempty), *entries.shape[1:]))
        sums[is_nonempty] = np.add.reduceat(entries, self.offsets[:-1][is_nonempty])
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights.take(self.features, axis=0) * self.values[:, None])


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: learning rate, elastic-net penalties and number of epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size is bounded by hashed features times languages.

    Attributes:
        languages: Sorted class labels.
        idf: Inverse document frequency of each feature.
        slots: Maps each feature to its row in ``weights``; row 0 is all zeros.
        weights: Weight matrix with one column per language.
        temperature: Softmax temperature by which the logits are divided.
    """

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        vectors = _tf_idf(texts, self.idf)
        logits = vectors._replace(features=self.slots[vectors.features]).times(
            self.weights
        )
        probs = _softmax(logits / self.temperature)
        can_predict = (np.diff(vectors.offsets) > 0) & bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return labels[
            np.where(can_predict, probs.argmax(axis=1), -1)
        ], can_predict * probs.max(axis=1)


def fit_language_identifier(
    labelled_df: DataFrame,
    max_rows: int = 6000,
    settings: FtrlConfig = FtrlConfig(),
    seed: int = 42,
) -> LanguageIdentifier:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null ``lang``.

    Args:
        labelled_df: Documents with a ``lang`` column.
        max_rows: Maximum size of the sample used to fit the weights and temperature.
        settings: FTRL hyperparameters.
        seed: Random seed for shuffling the training examples.
    """
    labelled_df = labelled_df.select("doc_id", "text", F.col("lang").alias("label"))
    labelled_df = labelled_df.dropna(subset="label")
    idf = _compute_idf(labelled_df)
    examples = _build_training_examples(
        balanced_sample(labelled_df, labelled_df, max_rows), idf
    )
    languages, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = pc.list_flatten(examples["features"])
    seen_features = pc.unique(features).sort()
    seen_features, features = (
        seen_features.to_numpy(),
        pc.index_in(features, seen_features).to_numpy(),
    )
    sizes = pc.list_value_length(examples["features"]).to_numpy()
    vectors = _Sparse(
        features,
        pc.list_flatten(examples["values"]).to_numpy(),
        sizes_to_offsets(sizes),
    )

    is_holdout = _calibration_mask(examples["doc_id"].to_numpy(), class_ids)
    order = np.lexsort((examples["view"].to_numpy(), examples["doc_id"].to_numpy()))
    shape = len(seen_features), max(len(languages), 1)
    weights = _fit_ftrl(
        vectors, class_ids, order[~is_holdout[order]], shape, settings, seed
    )
    temperature = _fit_temperature(
        vectors.take(np.flatnonzero(is_holdout)).times(weights), class_ids[is_holdout]
    )

    is_nonzero = weights.any(axis=1)
    slots = np.zeros(_FEATURES, np.int32)
    slots[seen_features[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    compact_weights = np.vstack([np.zeros(shape[1]), weights[is_nonzero]]).astype(
        np.float32
    )
    return LanguageIdentifier(
        languages.tolist(), idf, slots, compact_weights, temperature
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, ``lang_pred`` and its calibrated ``score`` for every row.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first.
    """
    return map_texts(
        docs, model.predict, "lang_pred string, score double", keep_cols, _CHUNK_BYTES
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def is_identified(texts: pa.Array) -> list[np.ndarray]:
        labels, scores = model.predict(texts)
        return [(labels != UNDETERMINED) & (scores >= min_score)]

    temp_col = "_" * (1 + max(map(len, docs.columns)))
    flagged_df = map_texts(
        docs, is_identified, f"{temp_col} boolean", docs.columns, _CHUNK_BYTES
    )
    return flagged_df.where(temp_col).drop(temp_col)


def _count_ngrams(texts: pa.Array) -> _Sparse:
    """Count hashed character n-grams after lowercasing and collapsing non-letters to one space."""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    is_letter = is_letter[keep_mask]
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes)

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for lag in range(MAX_ORDER):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[lag:]) * np.uint32(
            0x9E3779B1
        )
        is_valid = row_bits[lag:] == row_bits[: len(hashes)] if lag else is_letter
        keys.append((row_bits[lag:] | hashes >> (32 - FEATURE_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    bounds = find_run_boundaries(keys)
    unique_keys = keys[bounds[:-1]]
    offsets = np.searchsorted(
        unique_keys >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return _Sparse(
        (unique_keys & (_FEATURES - 1)).astype(np.int32), np.diff(bounds), offsets
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _Sparse:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF, using an extra slot after the last feature for the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            texts = chunk["text"].cast(pa.string()).fill_null("")
            np.add.at(doc_freqs, _count_ngrams(texts).features, 1)
            doc_freqs[-1] += len(chunk)
        present = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": present, "holders": doc_freqs[present]})

    texts_df = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _build_training_examples(sample_df: DataFrame, idf: np.ndarray) -> pa.Table:
    """Collect TF-IDF vectors for the sampled texts and their excerpts."""

    def extract_excerpt(n_chars: int) -> Column:
        max_start = F.greatest(F.length("text") - n_chars + 1, F.lit(1))
        start = F.pmod(F.hash("text", F.lit(n_chars)), max_start) + 1
        return F.substring("text", start, n_chars)

    def vectorize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        vectors = _tf_idf(texts, idf)
        return to_list_array(vectors.features, vectors.offsets), to_list_array(
            vectors.values, vectors.offsets
        )

    views = F.posexplode(F.array("text", *map(extract_excerpt, EXCERPT_CHARS))).alias(
        "view", "text"
    )
    schema = "features array<int>, values array<float>"
    keep_cols = ("doc_id", "view", "label")
    examples_df = map_texts(
        sample_df.select("doc_id", "label", views),
        vectorize,
        schema,
        keep_cols,
        _CHUNK_BYTES,
    )
    return examples_df.toArrow()


def _calibration_mask(doc_ids: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return a holdout mask for examples of every fifth document per language, never the first."""
    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in np.unique(class_ids):
        _, doc_ranks = np.unique(doc_ids[class_ids == class_id], return_inverse=True)
        is_holdout[class_ids == class_id] = (
            doc_ranks % CALIBRATION_FOLDS == CALIBRATION_FOLDS - 1
        )
    return is_holdout


def _fit_ftrl(
    vectors: _Sparse,
    class_ids: np.ndarray,
    train_indices: np.ndarray,
    shape: tuple[int, int],
    settings: FtrlConfig,
    seed: int,
) -> np.ndarray:
    """Fit weights on the training rows with mini-batch FTRL, updating only active features."""
    linear_acc = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = linear_acc[features] - np.clip(
            linear_acc[features], -settings.l1, settings.l1
        )
        denominator = (
            settings.beta + np.sqrt(grad_sq_sum[features])
        ) / settings.alpha + settings.l2
        return -soft_thresholded / denominator

    rng = np.random.default_rng(seed)
    order = np.concatenate(
        [rng.permutation(train_indices) for _ in range(settings.epochs)]
    )
    for start in range(0, len(order), _BATCH_ROWS):
        batch_indices = order[start : start + _BATCH_ROWS]
        batch = vectors.take(batch_indices)
        active, columns = np.unique(batch.features, return_inverse=True)
        dense = np.zeros((len(batch_indices), len(active)), np.float32)
        dense[
            np.repeat(np.arange(len(batch_indices)), np.diff(batch.offsets)), columns
        ] = batch.values

        weights = compute_weights(active)
        errors = _softmax(dense @ weights)
        errors[np.arange(len(batch_indices)), class_ids[batch_indices]] -= 1
        gradient = dense.T @ errors
        new_grad_sq_sum = grad_sq_sum[active] + gradient**2
        sigma = (
            np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[active])
        ) / settings.alpha
        linear_acc[active] += gradient - sigma * weights
        grad_sq_sum[active] = new_grad_sq_sum
    return compute_weights(slice(None))


def _fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Grid-search [1/8, 8] for the temperature with the lowest log loss; return 1 if no examples."""

    def log_loss(temperature: float) -> float:
        probs = _softmax(logits / temperature)[np.arange(len(class_ids)), class_ids]
        return -np.log(np.maximum(probs, 1e-300)).mean()

    return (
        float(min(np.geomspace(1 / 8, 8, 121), key=log_loss)) if len(class_ids) else 1.0
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
