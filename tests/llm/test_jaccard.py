import random

import pytest

from holdfast.llm import jaccard
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard import JaccardJoin
from holdfast.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)


def generate_near_duplicate_chains(seed):
    """Generate clusters by lightly editing earlier texts, so near-duplicate pairs form chains."""
    rng = random.Random(seed)
    texts = [generate_text(cluster_id, rng.randint(15, 90)) for cluster_id in range(8)]
    while len(texts) < 220:
        words = rng.choice(texts).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            "xyz", k=rng.randint(0, 2)
        )
        texts.append(" ".join(words))
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  b", "a b", "a b c"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "threshold", "hot"), [(4, "0.85", 2000), (2, "0.9", 8)]
)
def test_clusters_and_edges_match_brute_force(
    spark, monkeypatch, words, threshold, hot
):
    monkeypatch.setattr(jaccard, "_HOT_COPIES", hot)
    texts = generate_near_duplicate_chains(words)
    rows = [*texts.items(), *list(texts.items())[:3], (None, "a b")]
    join = JaccardJoin.of(create_documents_df(spark, rows), words, float(threshold))

    edges = brute_force.links(texts, words, threshold)
    component_ids = brute_force.components(texts, edges)
    shingle_counts = {
        doc_id: len(brute_force.shingles(text, words)) for doc_id, text in texts.items()
    }
    assert index_by_id(join.classes()) == {
        i: (i, shingle_counts[i], component_ids[i]) for i in texts
    }

    duplicates = dict(join.copies.collect())
    assert all(
        texts[doc_id] == texts[canonical_id]
        for doc_id, canonical_id in duplicates.items()
    )
    expected_edges = [
        (*pair, score) for pair, score in edges.items() if not duplicates.keys() & pair
    ]
    assert sorted(join.links().collect()) == sorted(expected_edges)


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 23).split()
    second = generate_text(2, 23).split()
    texts = map(" ".join, (first, first[:20], second, second[:19]))
    clusters_df = JaccardJoin.of(
        create_documents_df(spark, enumerate(texts)), 4, 0.85
    ).classes()
    assert sorted(clusters_df.collect()) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_comparison_count_is_linear_for_many_near_duplicates(spark, monkeypatch):
    verify, pair_counts = JaccardJoin._verified, []

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    # Each variant meets the similarity threshold against the original, but most variant pairs do not.
    original = generate_text(1, 200)
    rng = random.Random(0)
    texts = {
        i: replace_words(original, *rng.sample(range(200), 4), word=f"w{i}")
        for i in range(1, 1000)
    }
    texts[0] = original
    clusters_df = JaccardJoin.of(create_documents_df(spark, texts)).classes()
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_long_chain_forms_one_connected_component(spark):
    ids = random.Random(0).sample(range(1000), 40)
    edges_df = create_local_table(
        spark, "a long, b long", [*zip(ids, ids[1:]), (2000, 2000), (3001, 3000)]
    )
    expected = {doc_id: min(ids) for doc_id in ids if doc_id != min(ids)} | {3001: 3000}
    assert dict(connected_components(edges_df).collect()) == expected
