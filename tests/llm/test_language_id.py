import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import language_id
from holdfast.llm.language_id import (
    FtrlConfig,
    fit_language_identifier,
    identify_languages,
    filter_by_language_score,
)
from holdfast.sources.tables import create_local_table
from tests.llm.samples import create_documents_df, generate_text

# Three synthetic languages, two of which share half their syllables.
SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "ba de ki zö sch ung",
    "cc": "по ли да не то ра",
}


def generate_labelled_texts(seeds, n_words):
    languages = list(SYLLABLES)
    return [
        (i, generate_text(i, n_words, SYLLABLES[languages[i % 3]]), languages[i % 3])
        for i in seeds
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = generate_labelled_texts(range(300), 30)
    edge_cases = [
        rows[0],
        (None, "ba", "aa"),
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "xyz", None),
    ]
    return create_local_table(
        spark, "doc_id long, text string, lang string", rows + edge_cases
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_identifier(labelled)


def test_predicts_language_of_held_out_texts(spark, model):
    rows = generate_labelled_texts(range(1000, 1300), 12) + generate_labelled_texts(
        [1], 100_000
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(i, text.upper()) for i, text, _ in rows]), model
    )
    assert [row.lang_pred for row in predictions_df.collect()] == [
        lang for *_, lang in rows
    ]


def test_ngrams_are_counted_within_each_text():
    texts = ["Aa, aa!", "", "12", "b"]
    ngram_counts = language_id._count_ngrams(pa.array(texts))
    # " aa aa " has "a" four times; " a", "aa", "a ", " aa" and "aa " twice; and "a a" once.
    assert ngram_counts.offsets.tolist() == [0, 7, 7, 7, 11]
    assert sorted(ngram_counts.values[:7]) == [1, 2, 2, 2, 2, 2, 4]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    texts = [None, "", "12 ?! 😀", "未知", "поли", "поли"]
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    predictions = identify_languages(docs_df, model).collect()
    assert [row[1:] for row in predictions[:4]] == [
        *[("und", 0)] * 3,
        ("aa", pytest.approx(1 / 3)),
    ]
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[4:]


def test_model_trained_without_labels_rejects_only_texts_without_letters(
    spark, labelled
):
    model = fit_language_identifier(labelled.where("lang IS NULL"))
    docs_df = create_documents_df(spark, {1: "ba", 2: "12"})
    assert identify_languages(docs_df, model).collect() == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = fit_language_identifier(labelled, settings=FtrlConfig(l1=2.0))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id._fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.05
    )
