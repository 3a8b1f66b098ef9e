"""Brute-force reference implementations of the operators, for small test datasets."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def remove_duplicate_spans(
    texts: Texts, min_bytes: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], remaining
    return results


def shingles(text: str | None, size: int) -> frozenset:
    words = split_on_whitespace(text)
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def links(texts: Texts, size: int, threshold: str) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that shares a shingle and meets the threshold."""
    sets = {doc_id: shingles(texts[doc_id], size) for doc_id in sorted(texts)}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    scores = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    }


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {doc_id: doc_id for doc_id in ids}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {doc_id: find_root(doc_id) for doc_id in parents}


def unigram_scores(texts: Texts, train_texts: Iterable[str | None]) -> dict[int, tuple]:
    """Return the total, known and training token counts and add-0.1 log probability per document."""
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )
    total, results = counts.total(), {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in frequencies
        )
        results[doc_id] = (
            len(frequencies),
            sum(c > 0 for c in frequencies),
            total,
            score,
        )
    return results


def find_license_mentions(
    text: str | None, phrases: Mapping[str, str]
) -> tuple[int, list[tuple]]:
    """Return the word count, and the word offset and label of each phrase match."""
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    tokenized_phrases = [
        (phrase.encode().split(), label) for phrase, label in phrases.items()
    ]
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in tokenized_phrases
        if words[start : start + len(phrase)] == phrase
    ]


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_card_number(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_digits(match)) <= 15),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of email addresses, IP addresses, card numbers and phone numbers."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
