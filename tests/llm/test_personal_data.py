"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random

from holdfast.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, create_documents_df
from tests.support import get_physical_plan

CARD = "4111 1111 1111 1111"
BASE_KINDS = ("email", "ip", "card", "phone")


def detect_pii_spans(spark, texts):
    rows_by_id = index_by_id(
        find_personal_data(create_documents_df(spark, enumerate(texts)))
    )
    return [rows_by_id[i].spans for i in range(len(texts))]


def test_spans_match_brute_force(spark):
    fragments = [CARD, " ", *"a@b.co + 1.2 . 255 256 007 - (55) @ 😀 5555".split()]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += ["a@b.co+c@d.eu", "1.2.3.4.5.6.7.8", "version 1.2.3.4", f"order {CARD}"]
    actual = [
        [s[:3] for s in spans if s.kind in BASE_KINDS]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert actual == [brute_force.find_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(BASE_KINDS)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        CARD: [("card", 0.7)],
        f"Visa: {CARD}": [("card", 1.0)],
        f"{CARD} is the tracking number": [("card", 0.5)],
        f"visa {'far ' * 12}{CARD}": [("card", 0.7)],
        "4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 000-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "api_key=0123456789abcdef01": [("secret", 0.5)],
        "commit: 0123456789abcdef01": [],
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in detect_pii_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_detects_secret_without_colon_or_equals_sign(spark):
    secret = "Xk29fj48dk20sl38aa"
    texts = [f"my password is {secret}", f"Bearer {secret}", f"commit {secret}"]
    assert detect_pii_spans(spark, texts) == [
        [("secret", 15, 33, 0.5)],
        [("secret", 7, 25, 0.5)],
        [],
    ]
    masked_df = mask_personal_data(create_documents_df(spark, {1: texts[0]}))
    assert masked_df.first().text == "my password is <SECRET>"


def test_context_window_spans_adjacent_matches_up_to_its_limit(spark):
    phones = "555-123-4567 or 555-987-6543"
    tag = "<LOCAL_PHONE>"
    cases = {
        f"call {phones}": f"call {tag} or {tag}",
        f"{phones} by phone": f"{tag} or {tag} by phone",
        "SSN 123-45-6789, 234-56-7890": "SSN <SSN>, <SSN>",
        f"call{'😀' * 20}{phones}": f"call{'😀' * 20}{tag} or {tag}",
        f"call{'😀' * 21}{phones}": f"call{'😀' * 21}{tag} or 555-987-6543",
        f"{phones}{'😀' * 20}call": f"{tag} or {tag}{'😀' * 20}call",
        f"{phones}{'😀' * 21}call": f"555-123-4567 or {tag}{'😀' * 21}call",
    }
    masked_df = mask_personal_data(create_documents_df(spark, enumerate(cases)))
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    long_run_spans, email_spans = detect_pii_spans(
        spark, ["1" * 300_000 + " @ " + "a." * 100_000, "é a@b.co " * 20_000]
    )
    assert long_run_spans == []
    assert [span.start for span in email_spans] == list(range(2, 180_000, 9))


def test_masks_each_span_once_and_preserves_other_text(spark):
    cases = {
        f"😀 a@b.co,\ufeff {CARD}.": "😀 <EMAIL>,\ufeff <CARD>.",
        "call +1 (212) 555-0100 now": "call <PHONE> now",
        "x@10.0.0.1 " * 300: "<EMAIL> " * 300,
    }
    rows = [*enumerate([*cases, *EDGE_CASE_TEXTS]), (None, "a@b.co"), (None, "a@b.co")]
    docs_df = create_documents_df(spark, rows)
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [*cases.values(), *EDGE_CASE_TEXTS, "<EMAIL>", "<EMAIL>"]
    assert [row.text for row in masked_df.collect()] == expected


def test_physical_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(mask_personal_data(create_documents_df(spark, {1: "a"})))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
