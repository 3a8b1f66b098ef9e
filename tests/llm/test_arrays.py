import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import iter_chunks, split_words
from holdfast.llm.blocks import (
    BLOCK_SCHEMA,
    deliver,
    pack_records,
    pack_records_to_table,
    build_records,
    unpack_records,
)
from holdfast.llm.corpus import balanced_sample, deduplicate_by_id
from tests.llm.brute_force import split_on_whitespace
from tests.llm.samples import create_documents_df


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé \n\x00", max_size=40)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * size for size in range(1, 35)]
    words += [f"{word[:i]}b{word[i + 1 :]}" for word in words for i in range(len(word))]
    hashes = (
        split_words(pa.array([" ".join(words), " ".join(reversed(words))]))
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(words)
    assert hashes == hashes[::-1]


def test_iter_chunks_bounds_chunk_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * 500, None, "x" * 5000, "x" * 500, "x" * 500]}
    )
    assert [len(chunk) for chunk in iter_chunks([batch, batch[:0]], 1000)] == [3, 1, 1]


def test_pack_round_trip_preserves_order_within_bucket():
    dtype = np.dtype([("key", "<i8"), ("value", "<f4")])
    records = build_records(dtype, np.arange(-500, 500), 0.5)
    packed = pack_records(records, records["key"] % 3 * 70_000)
    assert packed["bucket"].to_pylist() == [0, 70_000, 140_000]
    assert (
        unpack_records(packed[1:2], dtype) == records[records["key"] % 3 == 1]
    ).all()
    assert len(unpack_records(pack_records(records[:0], 0), dtype)) == 0


def test_large_blocks_round_trip():
    keys = np.arange(100_001) * 2**40 - 7
    packed = pack_records(keys, np.arange(len(keys)) % 2)
    for bucket in (0, 1):
        assert np.array_equal(
            unpack_records(packed[bucket : bucket + 1], keys.dtype), keys[bucket::2]
        )


def test_deliver_routes_to_all_buckets_with_bounded_fan_out(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.blocks.MAX_FAN_OUT", 4)
    keys = np.arange(1000)
    packed = pack_records_to_table(keys, keys % 50)
    assert len(packed) == 4
    routed = deliver(spark.createDataFrame(packed, BLOCK_SCHEMA), buckets=50).toArrow()
    assert sorted(routed["bucket"].to_pylist()) == list(range(50))
    for i, bucket in enumerate(routed["bucket"].to_pylist()):
        assert (unpack_records(routed[i : i + 1], keys.dtype) == keys[bucket::50]).all()


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert sorted(deduplicate_by_id(docs_df).collect()) == [(1, "b"), (2, None)]


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    docs_df = create_documents_df(spark, dict.fromkeys(range(1000), "text"))
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id < 10, 1, if(doc_id > 20, 0, NULL)) AS label"
    )
    class_counts = dict(
        balanced_sample(docs_df, labels_df, 100).groupBy("label").count().collect()
    )
    assert class_counts.keys() == {0, 1}
    assert class_counts[1] == 10 and 30 < class_counts[0] < 70
