import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.blocks import pack_records_to_table, build_records
from holdfast.llm.language_model import GibbsConfig, PitmanYorModel, _count_pairs
from holdfast.llm.seating import PitmanYorPrior
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, create_documents_df

WORDS = "a b c d e f".split()
FAST_GIBBS = GibbsConfig(burn_in=0, samples=2)


def generate_cyclic_text(seed, n_words):
    """Generate text that cycles through ``WORDS``, occasionally skipping ahead."""
    rng, position = random.Random(seed), 0
    steps = [rng.choice([1] * 9 + [3]) for _ in range(n_words)]
    return " ".join(WORDS[(position := position + step) % len(WORDS)] for step in steps)


def test_sampler_converges_to_chinese_restaurant_process_posterior():
    prior = PitmanYorPrior(0.6, 1.5)
    observations = [0, 0, 1, 0, 1, 0]
    parent_probs = np.array([0.5, 0.2])

    def enumerate_seatings(n_seated, tables, weight):
        """Yield the table counts and unnormalized probability of each possible seating arrangement."""
        if n_seated == len(observations):
            yield tuple(sum(dish == d for dish, _ in tables) for d in (0, 1)), weight
            return
        dish = observations[n_seated]
        new_table_weight = (
            prior.strength + prior.discount * len(tables)
        ) * parent_probs[dish]
        yield from enumerate_seatings(
            n_seated + 1, [*tables, (dish, 1)], weight * new_table_weight
        )
        for i, (table_dish, size) in enumerate(tables):
            if table_dish == dish:
                updated_tables = [*tables[:i], (dish, size + 1), *tables[i + 1 :]]
                yield from enumerate_seatings(
                    n_seated + 1, updated_tables, weight * (size - prior.discount)
                )

    exact_weights = Counter()
    for counts, weight in enumerate_seatings(0, [], 1.0):
        exact_weights[counts] += weight

    n, rng = 40_000, np.random.default_rng(0)
    dishes = np.repeat(np.arange(n), 2), np.tile([4, 2], n), np.ones(2 * n, int)
    tables = prior.reseat(*dishes, np.full(n, 2), np.tile(parent_probs, n), 15, rng)
    frequencies = Counter(map(tuple, tables.reshape(n, 2).tolist()))
    for counts, weight in exact_weights.items():
        assert frequencies[counts] / n == pytest.approx(
            weight / exact_weights.total(), abs=0.01
        )


@pytest.mark.parametrize("pull", [0.01, 5.0, 200.0, 20_000.0])
def test_sampled_table_counts_approximate_exact_mean_for_many_customers(pull):
    prior = PitmanYorPrior()
    counts = np.arange(1, 301)
    logits = prior.log_stirling(300)[300] + counts * math.log(pull)
    exact_mean = np.average(counts, weights=np.exp(logits - logits.max()))
    samples = prior._draw_many(
        np.full(9999, 300), np.full(9999, pull), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.06)


def test_scores_match_closed_form_for_corpus_without_repeats(spark):
    # Each restaurant has one customer at one table, and the parent has "a", "b" and the end token.
    model = PitmanYorModel.fit(
        create_documents_df(spark, {1: "a b"}),
        GibbsConfig(PitmanYorPrior(0.5, 1.0), 0, 1),
    )
    p_known = (0.5 + 2.5 / 4) / 4
    p_unknown = 2.5 / 4 / 4
    p_bigram = (0.5 + 1.5 * p_known) / 2
    backoff = 1.5 / 2
    expected = [
        p_bigram**3,
        (backoff * p_known) ** 3,
        backoff * p_unknown * p_known,
        backoff * p_known,
    ]
    scores = index_by_id(
        model.score(create_documents_df(spark, enumerate(["A b", "b a", "z", None])))
    )
    assert [10 ** scores[i].score for i in range(4)] == pytest.approx(
        expected, rel=1e-5
    )
    assert scores[0].perplexity == pytest.approx(1 / p_bigram)


def test_counts_and_perplexity_are_independent_of_partitioning(spark):
    train_texts = dict(
        enumerate(
            [
                *(generate_cyclic_text(seed, 60) for seed in range(60)),
                *EDGE_CASE_TEXTS[:-1],
            ]
        )
    )
    fluent_text = generate_cyclic_text(99, 500)
    texts = dict(
        enumerate(
            [fluent_text, " ".join(reversed(fluent_text.split())), *EDGE_CASE_TEXTS]
        )
    )
    train_df = create_documents_df(
        spark, [*train_texts.items(), (0, train_texts[0]), (None, "left out")]
    )
    expected = brute_force.unigram_scores(texts, train_texts.values())
    perplexities = []
    for head_words, bucket_tokens in ((1000, 10**6), (3, 200)):
        model = PitmanYorModel.fit(train_df, FAST_GIBBS, head_words, bucket_tokens)
        scores = index_by_id(
            model.score(create_documents_df(spark, texts), bucket_tokens)
        )
        for doc_id, row in scores.items():
            actual = row.n_tokens, row.n_known, model.shared.n_tokens, row.base_score
            assert actual == pytest.approx(expected[doc_id], rel=1e-12)
        assert scores[0].perplexity < 1.5 < 50 < scores[1].perplexity
        perplexities.append(scores[0].perplexity)
    assert perplexities[0] == pytest.approx(perplexities[1], rel=0.02)


def test_probabilities_sum_to_one_for_context_split_across_buckets(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.blocks.MAX_FAN_OUT", 8)
    train_df = create_documents_df(
        spark, {seed: generate_cyclic_text(seed, 40 + seed) for seed in range(40)}
    )
    model = PitmanYorModel.fit(train_df, FAST_GIBBS, head_words=4, bucket_tokens=200)

    tokens = [*WORDS, "unknown"]
    texts = ["", *tokens, *(f"{a} {b}" for a in tokens for b in tokens)]
    scores = index_by_id(model.score(create_documents_df(spark, enumerate(texts))))
    probs = {text: 10 ** scores[i].score for i, text in enumerate(texts)}

    # With p(a) = start(a) end(a) and p(a b) = start(a) next(a, b) end(b), each context's distribution
    # sums to one iff the end probabilities solve this system. The start distribution must then
    # also sum to one.
    ratios = np.array([[probs[f"{a} {b}"] / probs[a] for b in tokens] for a in tokens])
    inverse_end_probs = np.linalg.solve(
        np.eye(len(tokens)) - ratios, np.ones(len(tokens))
    )
    start_probs = np.array([probs[token] for token in tokens]) * inverse_end_probs
    assert probs[""] + start_probs.sum() == pytest.approx(1, abs=1e-3)


def test_resampling_small_bucket_does_not_copy_head_vocabulary(spark):
    n_words = 50_000
    config = GibbsConfig(burn_in=0, samples=1)
    text = " ".join(map(str, range(n_words)))
    shared = PitmanYorModel.fit(create_documents_df(spark, {1: text}), config).shared
    dishes = pack_records_to_table(
        build_records(config.dish, np.arange(5), 7, 2, 2, 1), 0
    )
    shared.reseat_contexts(0, dishes, dishes[:0])

    tracemalloc.start()
    try:
        shared.reseat_contexts(1, dishes, dishes[:0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < n_words * config.word.itemsize / 10


CODES = st.sampled_from([-(2**63), -(2**40), -2, -1, 0, 1, 2, 200_000])


@settings(deadline=None)
@given(st.lists(st.tuples(CODES, CODES, st.sampled_from([1, 2, 2**40]))))
def test_count_pairs_returns_exact_sorted_counts_for_ranks_and_hashes(rows):
    contexts, words, counts = np.array(rows, np.int64).reshape(-1, 3).T
    unweighted, weighted = Counter(), Counter()
    for context, word, count in rows:
        unweighted[context, word] += 1
        weighted[context, word] += count
    for weights, totals in ((None, unweighted), (counts, weighted)):
        expected = sorted((*pair, total) for pair, total in totals.items())
        assert _count_pairs(contexts, words, weights).tolist() == expected


def test_scores_are_independent_of_slice_size(spark, monkeypatch):
    texts = dict(
        enumerate(
            [*(generate_cyclic_text(seed, 60) for seed in range(30)), *EDGE_CASE_TEXTS]
        )
    )
    docs_df = create_documents_df(spark, texts).coalesce(1)

    def fit_and_score():
        model = PitmanYorModel.fit(
            docs_df.where("doc_id < 25"), GibbsConfig(burn_in=0, samples=1), 3
        )
        return np.array(sorted(model.score(docs_df).collect()))

    baseline = fit_and_score()
    monkeypatch.setattr("holdfast.llm.language_model._SLICE_BYTES", 300)
    assert fit_and_score() == pytest.approx(baseline, rel=1e-12)
