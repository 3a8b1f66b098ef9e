import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import repeats
from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)


def assert_matches_reference(spark, texts, extra_rows=(), **options):
    actual = index_by_id(
        remove_repeats(
            create_documents_df(spark, [*texts.items(), *extra_rows]), **options
        )
    )
    expected = brute_force.remove_duplicate_spans(texts, options.get("min_bytes", 50))
    assert {doc_id: (row.spans, row.kept) for doc_id, row in actual.items()} == expected
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in actual.values())


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from([b"\0", b"\xff", b"\0\xff" * 9])), max_size=4))
def test_suffix_and_lcp_arrays_match_brute_force(doc_fragments):
    texts = [b"".join(fragments) for fragments in doc_fragments]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    suffix_array = build_suffix_array(data, offsets)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    adjacent_pairs = zip([b"", *sorted(suffixes)], sorted(suffixes))
    expected = [min(len(os.path.commonprefix(pair)), 30) for pair in adjacent_pairs]
    assert build_lcp_array(data, offsets, suffix_array, 30).tolist() == expected


def test_merge_runs_keeps_all_positions_from_earliest_document():
    def make_run(strings, first_doc_ids, positions):
        return SortedRun(
            np.array(strings),
            np.array(first_doc_ids),
            np.arange(len(first_doc_ids)),
            np.array(positions),
        )

    merged, duplicates = merge_runs(
        make_run([b"b", b"d", b"f"], [5, 5, 5], [10, 11, 12]),
        make_run([b"a", b"b", b"d", b"f", b"g"], [9, 4, 5, 6, 9], [20, 21, 22, 23, 24]),
    )
    assert merged.strings.tolist() == [b"a", b"b", b"d", b"f", b"g"]
    assert merged.firsts.tolist() == [9, 4, 5, 5, 9]
    occurrences = sorted(zip(merged.owners, merged.positions))
    assert occurrences == [(0, 20), (1, 21), (2, 11), (2, 22), (3, 12), (4, 24)]
    assert [pair for ids, starts in duplicates for pair in zip(ids, starts)] == [
        (5, 10),
        (6, 23),
    ]


def test_removes_only_full_length_matches_of_earlier_documents(spark):
    text = generate_text(1, 30_000)
    texts = {
        -5: text,
        2: f"#{text[100:149]}#",
        3: f"#{text[200:250]}#",
        4: text[300:350] + text[900:950],
        5: generate_text(2, 40) * 2,
        2**62: replace_words(text, 5000, 20_000),
        **dict(enumerate(EDGE_CASE_TEXTS * 2, 10)),
    }
    assert_matches_reference(spark, texts, extra_rows=[(5, texts[5]), (None, texts[5])])


@pytest.mark.parametrize("hot_copies", [8, 10**6], ids=["hot anchors", "large homes"])
def test_deduplicates_common_passage_across_shards(spark, monkeypatch, hot_copies):
    monkeypatch.setattr(repeats, "_HOT_COPIES", hot_copies)
    passage = generate_text(1, 30)
    rng = random.Random(0)
    texts = {
        i: f"{generate_text(i % 40, 3)} {passage} {generate_text(i, 5)} {passage[: rng.randrange(99)]}"
        for i in rng.sample(range(10**6), 150)
    }
    assert_matches_reference(spark, texts, shard_bytes=1000)


def test_finds_all_duplicates_in_random_small_alphabet_text(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.blocks.MAX_FAN_OUT", 4)
    rng = random.Random(1)
    texts = {i: "".join(rng.choices("a\0é", k=rng.randrange(150))) for i in range(150)}
    assert_matches_reference(spark, texts, min_bytes=13, shard_bytes=500)
