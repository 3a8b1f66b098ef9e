"""Tests for toxicity scoring. All insulting sentences are synthetic test data."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.string_kernel import SubsequenceKernel
from holdfast.llm.toxicity import HARD_NEGATIVES, fit_toxicity, score_toxicity
from holdfast.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
)

INSULTS = ["nitwit", "blockhead", "scoundrel", "buffoon"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    toxic = {
        i: replace_words(generate_text(i, 8), i % 8, word=INSULTS[i // 8 % 4])
        for i in range(200)
    }
    clean = {i: generate_text(i, 8) for i in range(200, 600)}
    docs_df = create_documents_df(
        spark, toxic | clean | dict(enumerate(EDGE_CASE_TEXTS, 600))
    )
    labels = [(i, int(i in toxic)) for i in range(608)] + [
        (None, 1),
        (300, None),
        (301, 7),
        (0, 1),
    ]
    return fit_toxicity(docs_df, create_local_table(spark, LABEL_SCHEMA, labels))


def predict_toxic_flags(spark, model, texts):
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    return [row.score >= 0.5 for row in scored_df.collect()]


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 1), 3):
            weights[tuple(f" {word}"[i] for i in indices)] += 0.5 ** (
                indices[-1] - indices[0]
            )
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    rng = random.Random(0)
    words = ["".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(40)]
    vectors = [extract_features(word) for word in words]
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors[:9]] for a in vectors]
    )
    kernel = SubsequenceKernel(words[:9], length=3, decay=0.5)
    weights = np.arange(9.0)
    assert kernel.matrix(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    assert kernel.weighted_sums(pa.array(words), weights) == pytest.approx(
        expected @ weights
    )


def test_classifies_held_out_sentences(spark, model):
    clean = [generate_text(seed, 8) for seed in range(1000, 1200)]
    toxic = [
        replace_words(text, 3, word=INSULTS[i % 4]) for i, text in enumerate(clean)
    ]
    assert (
        predict_toxic_flags(spark, model, clean + toxic) == [False] * 200 + [True] * 200
    )


def test_detects_obfuscated_insults(spark, model):
    with_separators = ["n i t w i t", "B.U.F.F.O.O.N", "block-head", "scoun*drel"]
    assert all(
        predict_toxic_flags(
            spark, model, [f"kilo {word} muna" for word in with_separators]
        )
    )
    with_insertions = [
        f"kilo {word[:i]}x{word[i:]} muna"
        for word in INSULTS
        for i in range(1, len(word))
    ]
    assert np.mean(predict_toxic_flags(spark, model, with_insertions)) >= 0.9


def test_detects_toxicity_at_end_of_long_document(spark, model):
    clean_prefix = ". ".join(generate_text(seed, 8) for seed in range(2000))
    toxic_suffix = ". ".join(f"{generate_text(seed, 7)} buffoon" for seed in range(30))
    docs_df = create_documents_df(
        spark, {1: clean_prefix, 2: f"{clean_prefix}. {toxic_suffix}"}
    )
    clean, toxic = score_toxicity(docs_df, model).collect()
    assert clean.score < 0.5 < toxic.score
    assert toxic.evidence[0][0] == "buffoon"


@pytest.mark.parametrize("places", [(1000,), (0, 2000), (3, 700, 1400)])
def test_score_is_not_diluted_by_document_length(spark, model, places):
    clean = [generate_text(seed, 8) for seed in range(3000, 5000)]
    insults = [
        f"{generate_text(position, 7)} {word}"
        for position, word in zip(places, INSULTS)
    ]
    mixed = clean.copy()
    for position, insult in zip(places, insults):
        mixed.insert(position, insult)
    docs_df = create_documents_df(
        spark, enumerate([". ".join(clean), ". ".join(mixed), *insults])
    )
    clean_score, mixed_score, *insult_scores = (
        row.score for row in score_toxicity(docs_df, model).collect()
    )
    assert clean_score < 0.5 < mixed_score
    assert mixed_score == pytest.approx(max(insult_scores))


def test_scores_edge_case_and_duplicate_rows_as_clean(spark, model):
    scored_df = score_toxicity(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        model,
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores == pytest.approx(scores[: len(EDGE_CASE_TEXTS)] * 2)
    assert all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize(
    "labels", [[(1, 1)], [(2, 1), (3, 0)]], ids=["one class", "no words"]
)
def test_model_trained_on_degenerate_data_flags_nothing(spark, labels):
    docs_df = create_documents_df(spark, {1: "nitwit", 2: None, 3: ""})
    model = fit_toxicity(docs_df, create_local_table(spark, LABEL_SCHEMA, labels))
    assert predict_toxic_flags(spark, model, ["nitwit", None]) == [False, False]


def test_fit_keeps_single_copy_of_examples_in_memory(spark):
    # Use random strings to simulate a large vocabulary of toxic and clean words.
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(800)]
    clean = {i: ". ".join(rng.sample(words[:400], HARD_NEGATIVES)) for i in range(2000)}
    toxic = {2000 + i: word for i, word in enumerate(words[400:])}
    docs_df = create_documents_df(spark, clean | toxic)
    labels_df = create_local_table(
        spark, LABEL_SCHEMA, [(i, int(i in toxic)) for i in clean | toxic]
    )
    tracemalloc.start()
    try:
        fitted_model = fit_toxicity(docs_df, labels_df, rounds=3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    example_bytes = 3 * 2 * HARD_NEGATIVES * len(clean) * len(fitted_model.weights) * 4
    assert len(fitted_model.weights) == 448
    assert peak_bytes < 2 * example_bytes
