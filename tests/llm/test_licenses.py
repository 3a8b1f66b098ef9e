from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.license_texts import NAMES, TEMPLATES
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    replace_words,
    generate_text,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, stream):
    def find_end_positions(pattern):
        return {
            (sequence_id, end - 1)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        }

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(stream), 1):
        lengths = [
            n for n in range(1, stop + 1) if find_end_positions(stream[stop - n : stop])
        ]
        assert length == max(lengths, default=0)
        assert not length or set(automaton.places[state]) == find_end_positions(
            stream[stop - length : stop]
        )


def test_mentions_match_brute_force(spark):
    texts = [
        "MIT-License, mit\nLICENSE; the GNU Lesser General Public License",
        "submit license, mit licenses, general general public license, mité license",
        "ends in apache",
        "license comes first here",
        f"{generate_text(1, 50_000)} apache_license",
        *EDGE_CASE_TEXTS,
    ]
    actual = index_by_id(scan_licenses(create_documents_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        mentions = sorted((m.word, m.label) for m in actual[doc_id].mentions)
        assert (actual[doc_id].n_words, mentions) == brute_force.find_license_mentions(
            text, NAMES
        )
        assert actual[doc_id].score == (0.5 if mentions else 0)


def test_distinguishes_similar_license_templates(spark):
    actual = index_by_id(
        scan_licenses(create_documents_df(spark, enumerate(TEMPLATES.values())))
    )
    for doc_id, label in enumerate(TEMPLATES):
        assert [(span.label, span.coverage) for span in actual[doc_id].spans] == [
            (label, 1.0)
        ]


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order(
    spark,
):
    words = generate_text(2, 100).split()
    head = " ".join(words[:40])
    tail = " ".join(words[60:])
    edited_text = replace_words(" ".join(words), 10, 50, 51)
    texts = [f"a b {edited_text}", f"{head} {'x ' * 30} {tail}", f"{tail} {head}"]
    docs_df = create_documents_df(spark, [*enumerate(texts), (None, texts[0])])
    actual = index_by_id(
        scan_licenses(docs_df, names={}, templates={"own": " ".join(words)})
    )
    assert actual[0][1:] == actual[None][1:]
    assert (actual[0].spans, actual[0].labels) == (
        [("own", 2, 101, 0, 99, 0.97)],
        ["own"],
    )
    for doc_id in (1, 2):
        assert [span.coverage for span in actual[doc_id].spans] == [0.4, 0.4]
        assert (actual[doc_id].labels, actual[doc_id].score) == ([], 0.4)
