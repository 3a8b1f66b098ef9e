import math
import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm import decontamination
from holdfast.llm.decontamination import (
    FINGERPRINT_BITS,
    find_leaks,
    flag_contamination,
)
from holdfast.settings import BROADCAST_BYTES_KEY
from holdfast.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import configured


def create_benchmark_df(spark, rows):
    return create_local_table(spark, "item_id long, text string", rows)


def test_window_fingerprints_match_reference_simhash(spark):
    rng = random.Random(0)
    word_hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)]
    df = create_local_table(spark, "words array<long>", [(word_hashes,)])
    strides = {3: 2, 20: 4, 63: 4}
    actual = decontamination._fingerprint_windows(df, strides).drop("words").collect()

    def simhash(window):
        votes = [
            sum(word_hash >> bit & 1 for word_hash in window)
            for bit in range(FINGERPRINT_BITS)
        ]
        return sum(
            1 << bit for bit, count in enumerate(votes) if 2 * count > len(window)
        )

    windows = [
        (start, size)
        for size in strides
        for start in range(0, 71 - size, strides[size])
    ]
    assert sorted(actual) == sorted(
        (i, n, simhash(word_hashes[i : i + n])) for i, n in windows
    )


@pytest.mark.parametrize("radius", [3, 7])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng, pairs = random.Random(radius), []
    for _ in range(2000):
        target = rng.getrandbits(FINGERPRINT_BITS)
        noise = sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), radius))
        pairs.append((target, target ^ noise))
    keys = [decontamination._block_keys(F.col(name), F.lit(8)) for name in "ab"]
    flip_masks = set(
        decontamination._bit_flip_masks(radius // decontamination.INDEX_BLOCKS)
    )
    for index_keys, probe_keys in (
        create_local_table(spark, "a long, b long", pairs).select(keys).collect()
    ):
        assert any(a ^ b in flip_masks for a, b in zip(index_keys, probe_keys))


def test_batched_search_finds_items_of_any_length_at_any_offset(spark):
    items = {
        length: generate_text(length, length) for length in (*range(11, 70, 3), 400)
    }
    texts = {
        10 * length
        + offset: f"{generate_text(0, offset)} {text.upper()}, {generate_text(1, 4 - offset)}"
        for length, text in items.items()
        for offset in range(5)
    }
    clean_texts = {
        -1 - i: text
        for i, text in enumerate([generate_text(999, 30_000), *EDGE_CASE_TEXTS])
    }
    with configured(spark, {BROADCAST_BYTES_KEY: 0}):
        leaks_df = find_leaks(
            create_documents_df(spark, texts | clean_texts),
            create_benchmark_df(spark, items.items()),
        )
    assert len({path.rpartition("/")[0] for path in leaks_df.inputFiles()}) > 1
    assert sorted(leaks_df.collect()) == [
        (doc_id, doc_id // 10, 1.0) for doc_id in sorted(texts)
    ]


def test_near_duplicates_are_verified_by_weighted_shingle_overlap(spark):
    item = generate_text(1, 54)
    boilerplate = generate_text(2, 44)
    first, second = (f"{boilerplate} {generate_text(seed, 10)}" for seed in (3, 4))
    items = [
        (1, item),
        (9, item.upper()),
        (2, first),
        (3, second),
        (4, None),
        (None, "?"),
    ]
    texts = {
        position: f"{generate_text(5, position)} {replace_words(item, position)} x"
        for position in range(4, 50)
    }
    texts |= {100: replace_words(item, 10, 20, 30), 101: " ".join(item.split()[:45])}
    texts |= {102: boilerplate, 103: replace_words(first, 0), 104: f"{item} {first}"}
    docs_df = create_documents_df(spark, [*texts.items(), (4, texts[4]), (None, item)])
    actual = index_by_id(
        flag_contamination(
            docs_df, find_leaks(docs_df, create_benchmark_df(spark, items))
        )
    )

    assert all(actual[position][1:] == (True, [1], 0.9) for position in range(4, 50))
    assert actual[100][1:] == actual[102][1:] == (False, [], 0)
    assert actual[101].similarity == 0.82
    common_idf = math.log(1 + 3 / 2)
    rare_idf = math.log(1 + 3 / 1)
    assert actual[103].similarity == pytest.approx(
        1 - common_idf / (40 * common_idf + 10 * rare_idf)
    )
    assert actual[104].item_ids == [1, 2]


def test_short_item_matching_tolerates_20_percent_missing_shingles(spark):
    items = {n: generate_text(n, n) for n in range(15, 31)}
    variants = {}
    for n, text in items.items():
        words, max_missing = text.split(), (n - 4) // 5
        variants[n, "verbatim"] = text, True
        variants[n, "edited"] = replace_words(text, n // 2), n >= 29
        variants[n, "cut too far"] = " ".join(words[: -max_missing - 1]), False
        if n >= 22:
            variants[n, "end cut"] = " ".join(words[:-max_missing]), True
            variants[n, "start cut"] = " ".join(words[max_missing:]), True
    cases = [(key, offset) for key in variants for offset in range(4)]
    docs_df = create_documents_df(
        spark,
        enumerate(
            f"{generate_text(0, offset)} {variants[key][0]}" for key, offset in cases
        ),
    )
    leaks = index_by_id(find_leaks(docs_df, create_benchmark_df(spark, items.items())))
    assert {cases[i] for i in leaks} == {case for case in cases if variants[case[0]][1]}


def test_item_shorter_than_shingle_requires_full_match(spark):
    docs_df = create_documents_df(
        spark, {1: "so red fox runs", 2: "fox red runs", 3: "標準的な文"}
    )
    leaks_df = find_leaks(
        docs_df, create_benchmark_df(spark, [(7, "Red fox."), (8, "準的な")])
    )
    assert sorted(leaks_df.collect()) == [(1, 7, 1.0), (3, 8, 1.0)]
