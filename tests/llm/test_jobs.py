"""Tests for the built-in jobs and the corpus pipeline, on the fixture tables and on empty tables."""

import hashlib
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.llm.__main__ import main
from holdfast.llm.license_texts import NAMES
from holdfast.llm.pieces import decode_documents, load_transducer
from holdfast.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.samples import index_by_id, replace_words, generate_text
from tests.support import area_under_roc

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, output_dir, **table_rows):
    for name, schema in SCHEMAS.items():
        create_local_table(spark, schema, table_rows.get(name, ())).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(small_tables):
    return pd.read_parquet(f"{small_tables}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no-rows"))


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.tokenized_documents,
        jobs.license_report,
        jobs.personal_data_report,
        jobs.benchmark_contamination,
        jobs.repeated_passages,
        jobs.near_duplicate_classes,
        jobs.language_model_scores,
        jobs.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_produces_empty_output(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_detects_toxic_documents_in_held_out_set(spark, medium_tables):
    scores_pdf = jobs.toxicity_scores(spark, medium_tables).toPandas()
    assert list(scores_pdf.held_out) == [
        fold(doc_id, 5) == 0 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.95
    assert area_under_roc(held_out_pdf.toxic, held_out_pdf.score) >= 0.9


def test_tokenization_round_trips_every_document(spark, small_tables, docs):
    rows = jobs.tokenized_documents(spark, small_tables).collect()
    assert [row.round_trip for row in rows] == [True] * len(docs)


def test_license_report_matches_brute_force(spark, small_tables, docs):
    report = index_by_id(jobs.license_report(spark, small_tables))
    base_licenses = {name: NAMES[name] for name in jobs.BASE_LICENSE_NAMES}
    for doc_id, text in docs.text.items():
        n_words, mentions = brute_force.find_license_mentions(text, base_licenses)
        offset_bounds = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        labels = ",".join(sorted({label for _, label in mentions}))
        assert report[doc_id][1:6] == (n_words, len(mentions), *offset_bounds, labels)


def test_personal_data_report_matches_brute_force(spark, small_tables, docs):
    report = index_by_id(jobs.personal_data_report(spark, small_tables))
    for doc_id, text in docs.text.items():
        spans = brute_force.find_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in jobs.BASE_PERSONAL_KINDS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )


def test_flags_documents_containing_benchmark_items(spark, small_tables, docs):
    items = pd.read_parquet(f"{small_tables}/benchmark.parquet").text
    expected_ids = {
        doc_id
        for doc_id, text in docs.text.items()
        if any(item in text for item in items)
    }
    actual = index_by_id(jobs.benchmark_contamination(spark, small_tables))
    assert actual.keys() == set(docs.index)
    assert (
        {doc_id for doc_id, row in actual.items() if row.contaminated}
        == expected_ids
        != set()
    )


def test_repeated_passages_match_brute_force(spark, small_tables, docs):
    actual = index_by_id(jobs.repeated_passages(spark, small_tables))
    for doc_id, (spans, remaining) in brute_force.remove_duplicate_spans(
        docs.text.to_dict()
    ).items():
        n_bytes = len(docs.text[doc_id].encode())
        expected = (
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        assert actual[doc_id][1:] == expected


def test_near_duplicate_classes_match_brute_force(spark, small_tables, docs):
    texts = docs.text.to_dict()
    actual = (
        jobs.near_duplicate_classes(spark, small_tables).drop("n_shingles").collect()
    )
    assert dict(actual) == brute_force.components(
        texts, brute_force.links(texts, 4, "0.85")
    )


def test_language_model_beats_unigram_baseline_on_held_out_set(
    spark, small_tables, docs
):
    scores = index_by_id(jobs.language_model_scores(spark, small_tables))
    train_texts = [text for doc_id, text in docs.text.items() if fold(doc_id, 10)]
    for doc_id, expected in brute_force.unigram_scores(
        docs.text.to_dict(), train_texts
    ).items():
        assert scores[doc_id][2:6] == pytest.approx(expected, rel=1e-12)
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )


def test_predicts_language_of_held_out_documents(spark, small_tables, docs):
    predictions = (
        jobs.document_languages(spark, small_tables).where("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        i for i in docs.index if fold(i, 4) == 2
    }
    assert sum(
        row.lang_pred == docs.lang[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)


def test_cli_writes_job_result(spark, small_tables, docs, tmp_path):
    main(["license_report", "--input", small_tables, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(docs)


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text(99, 30)
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(20)}
    # The email address is synthetic test data.
    texts = clean_texts | {
        20: None,
        21: "12 34",
        22: clean_texts[3],
        23: replace_words(clean_texts[4], 60),
        24: f"{generate_text(24, 50)} {item}",
        25: f"{generate_text(25, 50)} kim@example.org",
    }
    pairs = [*texts.items(), (5, clean_texts[5]), (None, generate_text(26, 50))]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None, 1)
        for doc_id, text in pairs
    ]
    input_dir = write_tables(spark, tmp_path, documents=rows, benchmark=[(1, item)])

    result_df = corpus_pipeline.run(spark, input_dir)
    decoded = index_by_id(decode_documents(result_df, load_transducer(spark)))
    expected = clean_texts | {25: f"{generate_text(25, 50)} <EMAIL>"}
    assert {doc_id: row.text for doc_id, row in decoded.items()} == expected
    assert all(
        (row.n_chars, row.score) == (len(row.text), 1) for row in decoded.values()
    )
