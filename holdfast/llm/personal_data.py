"""Detect and mask personal data (PII) using only column expressions, without a shuffle.

Each PII type has a recognizer: a regex finds candidate spans, a validator (a checksum or range
check) filters them, and context keywords raise or lower the score of each valid span.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import bind, prefix_scan

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.4

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: PII type assigned to the detected spans.
        pattern: Java regex whose leftmost non-overlapping matches are the candidate spans.
        needs: Prefilter regex for content that every match contains. Texts without it are skipped.
        score: Base score of a valid match, before context adjustments.
        confirm: Optional validator. Invalid matches are dropped without retrying a shorter match.
        support: Context keywords, separated by ``|``, that raise the score of a nearby match.
        doubt: Context keywords that lower the score.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    support: str = ""
    doubt: str = ""


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(13, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    compact = F.translate(match, " ", "")
    return F.when(F.length(compact).between(15, 34), passes_mod_97(compact))


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


# Lookbehinds and possessive quantifiers keep matching linear and stack depth bounded on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        score=0.8,
        support="email|mail|contact|write",
        doubt="example|sample",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        score=0.6,
        confirm=_is_ip,
        support="ip|address|host|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        score=0.7,
        confirm=_is_card,
        support="card|credit|debit|visa|mastercard|amex|payment",
        doubt="order|tracking|serial|isbn",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+",
        score=0.6,
        confirm=_is_phone,
        support="phone|telephone|tel|call|mobile|fax",
        doubt="sum|total|offset",
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs="[0-9]",
        score=0.8,
        confirm=_is_iban,
        support="iban|account|bank|transfer",
    ),
    Recognizer(
        "access_key",
        r"A[KS]IA[A-Z0-9]{16}\b",
        needs="IA",
        score=0.7,
        support="key|secret|credentials",
    ),
    # These patterns are prone to false positives, so they need a context keyword to reach MIN_SCORE.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="-",
        score=0.3,
        confirm=_is_issued_ssn,
        support="ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        needs="-",
        score=0.3,
        support="phone|telephone|tel|call|mobile|fax",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
        needs="[0-9]",
        score=0.2,
        support="token|secret|password|passwd|key|apikey|bearer",
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions with
    an exclusive end. Spans of different types may overlap. A null or empty text has no spans.
    """
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(hits: Column) -> Column:
        span_arrays = [
            F.when(
                hits[prefilters.index(recognizer.needs)],
                _find_validated_spans(text, recognizer),
            )
            for recognizer in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    spans = bind(
        F.array(*[text.rlike(pattern) for pattern in prefilters]), run_recognizers
    )
    return F.filter(spans, lambda span: span["score"] >= min_score).cast(_SPANS_SCHEMA)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see :func:`find_pii_spans`) for each document."""
    spans = find_pii_spans(F.col("text"), recognizers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in the ``text`` column with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls,
    and all other columns are left unchanged.
    """
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        sortable = F.transform(
            spans, lambda s: F.struct(s["start"], s["end"], s["kind"])
        )
        ordered = F.sort_array(sortable).cast(
            "array<struct<start:int,end:int,kind:string>>"
        )
        return F.when(
            F.size(spans) > 0, bind(ordered, lambda s: _replace(text, s))
        ).otherwise(text)

    return docs.withColumn(
        "text", bind(find_pii_spans(text, recognizers, min_score), mask_spans)
    )


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated spans for one recognizer, or null if its pattern does not match.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, utf32_text: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            is_valid = (
                recognizer.confirm(matches[i]) if recognizer.confirm else F.lit(True)
            )
            start = end - F.length(matches[i])
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": start,
                "end": end,
                "score": _score(recognizer, _extract_context(utf32_text, start, end)),
            }
            return F.when(
                is_valid, F.struct(*[c.alias(name) for name, c in fields.items()])
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(
            F.transform(prefix_scan(offset_deltas, operator.add), build_span)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        inputs = F.struct(
            F.split(text, recognizer.pattern).alias("gaps"),
            _encode_utf32(text).alias("wide"),
        )
        spans = bind(
            inputs, lambda bound: build_spans(matches, bound["gaps"], bound["wide"])
        )
        return F.when(F.size(matches) > 0, spans)

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that it can be sliced without scanning from the start."""
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` from UTF-32 encoded text."""
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
    byte_slice = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(byte_order_mark, byte_slice), "UTF-32")


def _extract_context(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return ``CONTEXT_CHARS`` characters on each side of a span, including any other matches."""
    before = _substring_utf32(
        utf32_text, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
    )
    return F.concat_ws(
        " ", before, _substring_utf32(utf32_text, end, end + CONTEXT_CHARS)
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for keywords, delta in (
        (recognizer.support, POSITIVE_CONTEXT_BONUS),
        (recognizer.doubt, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if keywords:
            has_keyword = context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            score += F.when(has_keyword, delta).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans in the text with their tags. Spans must be sorted by start offset."""

    def rewrite(utf32_text: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            is_first = span["start"] >= max_ends[i]
            return F.when(
                is_first,
                F.concat(_substring_utf32(utf32_text, max_ends[i], span["start"]), tag),
            )

        suffix = _substring_utf32(
            utf32_text, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    inputs = F.struct(_encode_utf32(text).alias("wide"), max_ends.alias("covered"))
    return bind(inputs, lambda bound: rewrite(bound["wide"], bound["covered"]))
