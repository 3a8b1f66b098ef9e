"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel between two sentences is the sum of the string kernel over their distinct words. It is
approximated using landmark words (Williams and Seeger, "Using the Nystroem Method to Speed Up
Kernel Machines", 2001), so scoring computes one kernel row per distinct word in a batch. A text's
score is its maximum sentence score, regardless of text length.

Labels can apply to single sentences or longer texts. A text's label is assigned to its
highest-scoring sentence under the current model (Andrews, Tsochantaridis and Hofmann, "Support
Vector Machines for Multiple-Instance Learning", 2002). Long texts inevitably contain words that
resemble insults, so the top few sentences of each clean text are used as hard negatives. Each
sentence's highest-scoring word is also a separate training example, so that predictions do not
depend on the benign words around it.

Words are normalized to lowercase letters and digits, and runs of space-separated letters are merged
into one word. The kernel handles inserted letters.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from holdfast.llm.corpus import CHUNK_BYTES, balanced_sample, map_texts
from holdfast.llm.fingerprints import sketch
from holdfast.llm.string_kernel import SubsequenceKernel
from holdfast.operators.latest import top_k_per_group
from holdfast.sources.scratch import materialize

# Longer sentences and words are split into chunks of these sizes, and every chunk is scored.
SENTENCE_WORDS = 24
WORD_CHARS = 20
MIN_WORD_CHARS = 3
# Number of top-scoring sentences per clean text added to the negative examples in each round.
HARD_NEGATIVES = 4

_CHUNK_BYTES = 2 * CHUNK_BYTES
# Sigmoid slope that maps a margin of 1 to a score of about 0.95.
_SCORE_SLOPE = 3.0
_NEWTON_STEPS = 50
# Only one copy of the examples is kept in memory. Derived data is built in batches of these sizes.
_TEXT_BATCH_SIZE = 512
_EXAMPLE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM toxicity classifier.

    Attributes:
        weights: Per-landmark coefficients that map a word's kernel values to its contribution to
            the sentence margin.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float = -1.0

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and a one-element list with its top sentence, tokenized."""
        raw_scores, evidence = self._assess(texts, 1)
        return (1 + np.tanh(_SCORE_SLOPE / 2 * (raw_scores + self.bias))) / 2, evidence

    def clean_rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return kernel rows for each clean text's top-scoring sentences and their top words."""
        top_sentences = self._assess(texts, HARD_NEGATIVES)[1].to_pylist()
        return self._kernel_rows(
            [
                sentences + [words[:1] for words in sentences]
                for sentences in top_sentences
            ]
        )

    def toxic_rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return kernel rows for each toxic text's top-scoring sentence and its top word.

        Each example is augmented with a copy that has a letter inserted into the top word.
        """
        examples = []
        for [words] in self._assess(texts, 1)[1].to_pylist():
            obfuscated = [_obfuscate_first_word(words), *words[1:]]
            examples.append([words, words[:1], obfuscated, obfuscated[:1]])
        return self._kernel_rows(examples)

    def _kernel_rows(self, examples: list[list[list[str]]]) -> list[np.ndarray]:
        """Return one kernel matrix per text, with a row per example (a list of words)."""
        texts = pa.array(examples, pa.list_(pa.list_(pa.string())))
        words = texts.values.values.dictionary_encode()
        matrix = self.kernel.matrix(words.dictionary)
        word_ids = words.indices.to_numpy()
        bounds = pairwise(texts.values.offsets.to_pylist())
        rows = np.array(
            [matrix[word_ids[start:end]].sum(axis=0) for start, end in bounds]
        )
        return np.split(rows, texts.offsets.to_numpy()[1:-1])

    def _assess(self, texts: pa.Array, top_k: int) -> tuple[np.ndarray, pa.Array]:
        """Return each text's maximum raw score and up to ``top_k`` sentences, highest first."""
        sentences = _split_sentences(texts)
        word_scores = self.kernel.weighted_sums(sentences.vocabulary, self.weights)
        sentence_scores = np.bincount(
            sentences.numbers, word_scores[sentences.words], sentences.offsets[-1]
        )
        top_counts = np.minimum(np.diff(sentences.offsets), top_k)
        ranked_ids = np.lexsort(
            (-sentence_scores, offsets_to_segment_ids(sentences.offsets))
        )
        top_ids = ranked_ids[concat_ranges(sentences.offsets[:-1], top_counts)]
        text_offsets = sizes_to_offsets(top_counts)

        starts = np.searchsorted(sentences.numbers, np.arange(len(sentence_scores) + 1))
        sizes = starts[top_ids + 1] - starts[top_ids]
        words = sentences.words[concat_ranges(starts[top_ids], sizes)]
        word_offsets = sizes_to_offsets(sizes)
        words = sentences.vocabulary.take(
            words[
                np.lexsort((-word_scores[words], offsets_to_segment_ids(word_offsets)))
            ]
        )
        return sentence_scores[top_ids[text_offsets[:-1]]], to_list_array(
            to_list_array(words, word_offsets), text_offsets
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    n_landmarks: int = 448,
    cost: float = 10.0,
    rounds: int = 3,
) -> ToxicityModel:
    """Fit on labelled sentences or documents. If a class is missing, every text scores as clean.

    Args:
        docs: Input texts.
        labels: ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1 are ignored.
        max_rows: Maximum number of labelled texts sampled for training.
        n_landmarks: Number of words spanning the feature space. Half are associated with toxic
            texts, and half are the benign words most similar to those.
        cost: Weight of the squared hinge loss relative to the L2 penalty.
        rounds: Number of times to reselect the top-scoring sentences and refit the SVM.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").alias("label")
    )
    sample = _deduplicate_sample(balanced_sample(docs, valid_labels, max_rows))
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(SubsequenceKernel([]), np.zeros(0))

    model = _initialize_model(
        sample, class_counts[1] / (class_counts[0] + class_counts[1]), n_landmarks
    )
    if not model.kernel.landmarks:
        return model

    gram_matrix = model.kernel.matrix(pa.array(model.kernel.landmarks, pa.string()))
    eigvals, eigvecs = np.linalg.eigh(gram_matrix)
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    max_examples = (
        1 + rounds * 2 * HARD_NEGATIVES * class_counts[0] + 4 * class_counts[1]
    )
    examples = np.zeros((max_examples, whitening.shape[1] + 1), np.float32)

    def write_examples(
        start: int, label: int, featurize: Callable[[pa.Array], list[np.ndarray]]
    ) -> int:
        for batch in _iter_training_examples(
            sample.where(F.col("label") == label), featurize, len(whitening)
        ):
            out = examples[start : start + len(batch)]
            out[:, :-1], out[:, -1] = batch @ whitening, 1
            out *= 2 * label - 1
            start += len(batch)
        return start

    # The first negative example is the empty sentence. Toxic examples are overwritten each round.
    examples[0, -1], n_clean = -1, 1
    for _ in range(rounds):
        n_clean = write_examples(n_clean, 0, model.clean_rows)
        n_examples = write_examples(n_clean, 1, model.toxic_rows)
        *weights, bias = _fit_svm(examples[:n_examples], cost).tolist()
        model = ToxicityModel(model.kernel, whitening @ np.array(weights), bias)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1 and its ``evidence`` for every row.

    Toxic texts score at least 0.5. The evidence lists the words of the top-scoring sentence, with
    ties going to the earliest. Null or empty text is treated as one empty sentence, which the
    model is trained to classify as clean.
    """
    schema = "score double, evidence array<array<string>>"
    return map_texts(docs, model.score, schema, keep, _CHUNK_BYTES)


class _Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts. Every text has at least one sentence.

    Attributes:
        vocabulary: Distinct words in the batch.
        words: Vocabulary indices of each sentence's distinct words, flattened in sentence order.
        numbers: Sentence index of each entry in ``words``.
        offsets: Index of each text's first sentence, followed by the total sentence count.
    """

    vocabulary: pa.Array
    words: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    token_lists = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", ". "))
    tokens = token_lists.flatten().dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    form_ids = tokens.indices.to_numpy()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    )

    starts_sentence = np.zeros(len(form_ids) + 1, bool)
    ends_sentence = pc.match_substring_regex(tokens.dictionary, "[.!?]$")
    starts_sentence[1:] = ends_sentence.to_numpy(zero_copy_only=False)[form_ids]
    starts_sentence[offsets] = True
    sentence_ids = (
        np.cumsum(
            concat_ranges(0, np.diff(np.flatnonzero(starts_sentence))) % SENTENCE_WORDS
            == 0
        )
        - 1
    )
    text_offsets = np.append(sentence_ids[offsets[:-1]], sentence_ids[-1] + 1)

    is_letter = (pc.utf8_length(normalized).to_numpy() == 1)[form_ids]
    letter_runs = _find_spaced_letter_runs(np.flatnonzero(is_letter), offsets)
    merged_forms = pc.binary_join(
        to_list_array(
            normalized.take(form_ids[letter_runs.values]), letter_runs.offsets
        ),
        "",
    )
    form_ids = np.concatenate(
        [form_ids, len(normalized) + np.arange(len(merged_forms))]
    )
    sentence_ids = np.concatenate(
        [sentence_ids, sentence_ids[pc.list_element(letter_runs, 0)]]
    )
    vocabulary, word_ids, counts = _split_word_forms(
        pa.concat_arrays([normalized, merged_forms])
    )

    word_positions = concat_ranges(sizes_to_offsets(counts)[form_ids], counts[form_ids])
    pairs = np.sort(
        np.repeat(sentence_ids, counts[form_ids]) << 32 | word_ids[word_positions]
    )
    pairs = pairs[find_run_boundaries(pairs)[:-1]]
    return _Sentences(vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, text_offsets)


def _find_spaced_letter_runs(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return runs of single-letter token positions, within one text, long enough to form a word."""
    bounds = find_run_boundaries(
        positions - np.arange(len(positions)),
        np.searchsorted(offsets, positions, "right"),
    )
    sizes = np.diff(bounds)
    is_word = sizes >= MIN_WORD_CHARS
    return to_list_array(
        positions[np.repeat(is_word, sizes)], sizes_to_offsets(sizes[is_word])
    )


def _split_word_forms(forms: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened word indices of each form, and per-form word counts.

    Forms that are too short are dropped, and those too long are split into overlapping chunks.
    """
    lengths = pc.utf8_length(forms).to_numpy()
    stride = WORD_CHARS // 2
    is_long = lengths > WORD_CHARS
    counts = np.where(is_long, (lengths - 1) // stride, lengths >= MIN_WORD_CHARS)
    chunks = [
        form[start : start + WORD_CHARS]
        for form in forms.filter(is_long).to_pylist()
        for start in range(0, len(form) - stride, stride)
    ]
    source_indices = np.repeat(np.arange(len(forms)), counts)
    source_indices[is_long[source_indices]] = len(forms) + np.arange(len(chunks))
    words = pa.concat_arrays([forms, pa.array(chunks, pa.string())]).take(
        source_indices
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), counts


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and sketch so that repeated texts do not skew word statistics."""
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    sketched = sample.repartition(n_partitions).withColumn(
        "sketch", sketch(F.col("text"), k=2)
    )
    deduplicated = top_k_per_group(sketched, ["label", "sketch"], [F.asc("doc_id")], 1)
    return materialize(deduplicated.select(sample.columns).repartition(n_partitions))


def _initialize_model(
    sample: DataFrame, toxic_fraction: float, n_landmarks: int
) -> ToxicityModel:
    """Select landmarks and weight the toxic ones by their association with the label."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        sentences = _split_sentences(texts)
        offsets = np.searchsorted(sentences.numbers, sentences.offsets)
        return [to_list_array(sentences.vocabulary.take(sentences.words), offsets)]

    tokenized = map_texts(sample, tokenize, "words array<string>", ["label"])
    word_stats = (
        tokenized.select("label", F.explode(F.array_distinct("words")).alias("text"))
        .groupBy("text")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    odds = (F.col("toxic") / toxic_fraction + 2) / (
        F.col("clean") / (1 - toxic_fraction) + 2
    )
    word_stats = materialize(word_stats.withColumn("lean", F.log(odds)))
    toxic_words = (
        word_stats.where("lean > 0")
        .orderBy(F.desc("lean"), "text")
        .limit(n_landmarks // 2)
    )
    toxic_words = toxic_words.toArrow()
    kernel = SubsequenceKernel(toxic_words["text"].to_pylist())
    toxic_weights = np.exp(toxic_words["lean"].to_numpy())

    def compute_similarity(words: pa.Array) -> list[np.ndarray]:
        return [kernel.weighted_sums(words, toxic_weights)]

    candidates = map_texts(
        word_stats.where("lean <= 0"),
        compute_similarity,
        "likeness double",
        ["text", "clean"],
    )
    weighted_similarity = F.col("likeness") * F.log1p("clean")
    benign_words = (
        candidates.orderBy(weighted_similarity.desc(), "text")
        .limit(n_landmarks // 2)
        .collect()
    )
    kernel = SubsequenceKernel(kernel.landmarks + [row["text"] for row in benign_words])
    return ToxicityModel(kernel, np.append(toxic_weights, np.zeros(len(benign_words))))


def _iter_training_examples(
    sample: DataFrame,
    featurize: Callable[[pa.Array], list[np.ndarray]],
    n_landmarks: int,
) -> Iterator[np.ndarray]:
    """Yield batches of kernel rows for the sampled texts, ordered by document id.

    The rows are sparse, so they are compressed for transfer to the driver.
    """

    def featurize_and_compress(texts: pa.Array) -> list[list[bytes]]:
        return [[zlib.compress(rows.tobytes(), 1) for rows in featurize(texts)]]

    compressed = map_texts(
        sample, featurize_and_compress, "kernel binary", chunk_bytes=CHUNK_BYTES // 2
    ).toArrow()
    for batch in compressed.sort_by("doc_id").to_batches(_TEXT_BATCH_SIZE):
        rows = b"".join(map(zlib.decompress, batch["kernel"].to_pylist()))
        yield np.frombuffer(rows, np.float32).reshape(-1, n_landmarks)


def _obfuscate_first_word(words: list[str]) -> str:
    """Return the first word with one letter inserted, chosen by hashing the sentence."""
    if not words:
        return ""
    sentence_hash = zlib.crc32(" ".join(words).encode())
    word = words[0]
    position = 1 + sentence_hash % (len(word) - 1)
    return word[:position] + chr(ord("a") + (sentence_hash >> 8) % 26) + word[position:]


def _fit_svm(examples: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights and bias that minimize squared hinge loss, using primal Newton steps.

    Each row holds an example's features followed by a 1 for the bias. Clean examples are negated.
    """

    def objective(weights: np.ndarray) -> float:
        violations = np.maximum(1 - examples @ weights, 0).astype(float)
        return weights @ weights + cost * violations @ violations

    weights = np.zeros(examples.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        support_indices = np.flatnonzero(examples @ weights < 1)
        hessian = np.eye(len(weights)) / cost
        rhs = np.zeros(len(weights))
        for start in range(0, len(support_indices), _EXAMPLE_BATCH_SIZE):
            support_vectors = examples[
                support_indices[start : start + _EXAMPLE_BATCH_SIZE]
            ]
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0, dtype=float)
        step = np.linalg.solve(hessian, rhs) - weights
        candidates = (
            weights + (step / 2**halvings).astype(np.float32) for halvings in range(12)
        )
        loss_threshold = objective(weights) * (1 - 1e-6)
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate) < loss_threshold
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights
