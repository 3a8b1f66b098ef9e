import pytest
from pyspark.sql import functions as F

from holdfast.llm import fingerprints
from holdfast.llm.fingerprints import fingerprint_documents, merge_sketches_by_group
from holdfast.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan


def compare(spark, *pairs, k=fingerprints.SKETCH_SIZE):
    a, b = F.col("a"), F.col("b")
    sketches = {"a": fingerprints.sketch(a, k), "b": fingerprints.sketch(b, k)}
    df = create_local_table(spark, "a string, b string", pairs).withColumns(sketches)
    metrics = fingerprints.estimate_jaccard(a, b, k), fingerprints.estimate_containment(
        a, b, k
    )
    return df.select(*metrics, fingerprints.estimate_cardinality(a, k)).collect()


def test_estimates_are_exact_for_small_sets(spark):
    pairs = (
        ("a b c d e f", "A, b c d e f g h!"),
        ("a b", "a b c"),
        (None, "?"),
        ("", "a"),
    )
    assert compare(spark, *pairs) == [(0.5, 1, 2), (0, 0, 1), (1, 1, 0), (0, 1, 0)]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    shared, left, right = (generate_text(seed, 10_000) for seed in range(3))
    pairs = (f"{shared} {left}", f"{shared} {right}"), (left, f"{left} {right}")
    overlap_metrics, subset_metrics = compare(spark, *pairs, k=512)
    assert overlap_metrics == pytest.approx((1 / 3, 1 / 2, 20_000), rel=0.15)
    assert subset_metrics == pytest.approx((1 / 2, 1, 10_000), rel=0.15)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(4, 3004).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    sketches_df = fingerprint_documents(
        create_documents_df(spark, [*chunks, *chunks, (2, None), (None, "a")])
    )
    merged_df = merge_sketches_by_group(sketches_df, "doc_id")
    expected_df = fingerprint_documents(
        create_documents_df(spark, {1: " ".join(words), 2: "", None: "a"})
    )
    assert index_by_id(merged_df) == index_by_id(expected_df.drop("n_shingles"))
    assert "Partial" in get_physical_plan(merged_df)

    half_sketches = (
        fingerprints.sketch(F.lit(" ".join(half)))
        for half in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
        == index_by_id(expected_df)[1].sketch
    )


def test_edge_case_texts_have_expected_shingle_counts(spark):
    sketches_df = fingerprint_documents(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert [row.n_shingles for row in sketches_df.collect()] == [0, 0, 0, 1, 0, 1, 1, 2]
    assert not any(
        node in get_physical_plan(sketches_df)
        for node in ("Exchange", "Python", "Arrow")
    )
