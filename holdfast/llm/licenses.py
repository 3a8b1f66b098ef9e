"""License detection: find license name mentions and license template matches in text.

All names and templates are indexed in a single word-level generalized suffix automaton, which is
used to compute matching statistics for each text. Long matches that appear in the same order in the
text and a template are then chained, so detection tolerates filled-in names and omitted clauses.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import split_words
from holdfast.llm.corpus import map_texts
from holdfast.llm.license_texts import NAMES, TEMPLATES
from holdfast.llm.suffix_automaton import SuffixAutomaton

# Minimum score for a text that mentions a license by name.
MENTION_SCORE = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNKNOWN = -1
_FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label:string,phrase:string,word:long>>, "
    "spans array<struct<label:string,first_word:long,last_word:long,"
    "template_first:int,template_last:int,coverage:double>>"
)


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    templates: Mapping[str, str] = TEMPLATES,
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Scan each document for license mentions and template matches, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. A null or empty text has no words, no findings and a score of 0.

    Args:
        docs: Documents to scan.
        names: Mapping from license name phrase to label.
        templates: Mapping from label to license text.
        min_match: Minimum number of consecutive matching words for a template match.
        max_gap: Maximum number of words in the text between two chained matches.
        min_coverage: Minimum fraction of a template that must match to assign its label.

    Returns:
        A DataFrame with ``doc_id``, ``n_words``, ``mentions`` (every occurrence of a name),
        ``spans`` (template matches, keeping the best when they overlap), ``labels`` (sorted labels
        of mentions and qualifying spans) and ``score`` (the highest coverage, and at least
        ``MENTION_SCORE`` if there is a mention).
    """
    findings_df = map_texts(
        docs, _Scanner(names, templates, min_match, max_gap).scan, _FINDINGS_SCHEMA
    )
    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    mention_score = F.when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return findings_df.withColumns(
        {
            "labels": F.sort_array(
                F.array_union("mentions.label", qualifying_spans["label"])
            ),
            "score": F.greatest(F.array_max("spans.coverage"), mention_score),
        }
    )


class _MatchChain(NamedTuple):
    """An ordered chain of one or more matches against a single template."""

    covered: int
    first: int
    last: int
    template_first: int
    template_last: int


class _Scanner:
    """Scanner for a compiled license catalog. Names are indexed first, followed by templates."""

    def __init__(
        self,
        names: Mapping[str, str],
        templates: Mapping[str, str],
        min_match: int,
        max_gap: int,
    ) -> None:
        if min_match < 2:
            raise ValueError("min_match must be at least 2")
        self.min_match, self.max_gap = min_match, max_gap
        self.phrases = list(names)
        self.labels = [*names.values(), *templates]
        words = split_words(
            pa.array([*names, *templates.values()], pa.string()), _SEPARATORS
        )
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        sequences = [
            encoded.indices[a:b].to_pylist() for a, b in pairwise(words.offsets)
        ]
        self.sizes = [len(sequence) for sequence in sequences]
        self.automaton = SuffixAutomaton(sequences)
        self.pairs = [
            self._pair(a, b) for sequence in sequences for a, b in pairwise(sequence)
        ]
        self.single_words = [
            sequence[0] for sequence in sequences if len(sequence) == 1
        ]

    def scan(self, texts: pa.Array) -> tuple:
        words = split_words(texts, _SEPARATORS)
        tokens = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        positions = self._worth_streaming(tokens)
        findings = [
            self._scan_text(
                tokens[doc_positions].tolist(), (doc_positions - doc_start).tolist()
            )
            for doc_positions, doc_start in zip(
                np.split(positions, np.searchsorted(positions, words.offsets[1:-1])),
                words.offsets,
            )
        ]
        return np.diff(words.offsets), *zip(*findings)

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * len(self.vocabulary) + second

    def _worth_streaming(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions of known bigrams and single-word names. No others can match."""
        known_starts = np.flatnonzero(
            (tokens[:-1] != _UNKNOWN) & (tokens[1:] != _UNKNOWN)
        )
        bigrams = self._pair(
            tokens[known_starts].astype(np.int64), tokens[known_starts + 1]
        )
        match_starts = known_starts[np.isin(bigrams, self.pairs)]
        is_candidate = np.isin(tokens, self.single_words)
        is_candidate[match_starts] = is_candidate[match_starts + 1] = True
        return np.flatnonzero(is_candidate)

    def _scan_text(self, tokens: list[int], positions: list[int]) -> tuple[list, list]:
        mentions, longest_by_start = [], {}
        for position, state, length in self._statistics(tokens, positions):
            for name_id in self.automaton.wholes[state]:
                if name_id < len(self.phrases) and self.sizes[name_id] <= length:
                    start = position - self.sizes[name_id] + 1
                    mentions.append(
                        (self.labels[name_id], self.phrases[name_id], start)
                    )
            if length >= self.min_match:
                longest_by_start[position - length + 1] = state, length

        matches = defaultdict(list)
        for start, (state, length) in longest_by_start.items():
            for template_id, end in self.automaton.places[state]:
                if template_id >= len(self.phrases):
                    match = _MatchChain(
                        length, start, start + length - 1, end - length + 1, end
                    )
                    matches[template_id].append(match)
        return mentions, self._best_spans(matches, positions[-1] + 1) if matches else []

    def _statistics(
        self, tokens: list[int], positions: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield (position, state, match length), restarting at each gap in the positions."""
        breaks = [
            i for i in range(1, len(positions)) if positions[i] != positions[i - 1] + 1
        ]
        for start, stop in pairwise([0, *breaks, len(positions)]):
            statistics = self.automaton.matching_statistics(tokens[start:stop])
            for position, (state, length) in zip(positions[start:stop], statistics):
                yield position, state, length

    def _best_spans(
        self, matches: Mapping[int, list[_MatchChain]], n_words: int
    ) -> list[tuple]:
        """Greedily select non-overlapping chains by words covered. Shorter templates win ties."""
        chains = [
            (c, t)
            for t, group in matches.items()
            for c in _build_match_chains(group, self.max_gap)
        ]
        chains.sort(key=lambda item: (-item[0].covered, self.sizes[item[1]], item))
        is_covered, spans = np.zeros(n_words, bool), []
        for chain, template_id in chains:
            if not is_covered[chain.first : chain.last + 1].any():
                is_covered[chain.first : chain.last + 1] = True
                coverage = chain.covered / self.sizes[template_id]
                spans.append((self.labels[template_id], *chain[1:], coverage))
        return sorted(spans, key=lambda span: span[1])


def _build_match_chains(matches: list[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. Matches must be in text order."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.first - previous.last - 1 > max_gap:
                break
            gain = min(
                match.covered,
                match.last - previous.last,
                match.template_last - previous.template_last,
            )
            if gain > 0 and previous.covered + gain > best.covered:
                best = previous._replace(
                    covered=previous.covered + gain,
                    last=match.last,
                    template_last=match.template_last,
                )
        chains.append(best)
    return chains
