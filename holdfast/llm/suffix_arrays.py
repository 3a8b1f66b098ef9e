"""NumPy suffix arrays and LCP arrays for text shards, and merging of sorted substring runs."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    sliding_uint64,
    offsets_to_segment_ids,
    find_run_boundaries,
)

_INITIAL_SORT_DEPTH = 7
_KASAI_LANE = 64


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of ``data`` sorted by suffix, where each suffix ends at the next offset.

    Uses prefix doubling: after an initial sort on the leading bytes, each round sorts only the tied
    groups by the rank of the suffix ``depth`` bytes ahead, then doubles the depth (Larsson and
    Sadakane, "Faster Suffix Sorting", 2007). Equal suffixes are ordered by position.
    """
    size = len(data)
    ends = offsets[1:][offsets_to_segment_ids(offsets)]
    lengths = np.minimum(ends - np.arange(size), _INITIAL_SORT_DEPTH).astype(np.uint64)
    unused_bits = 64 - 8 * lengths
    keys = (sliding_uint64(data).byteswap() >> unused_bits << unused_bits) | lengths

    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    suffixes = np.arange(size)
    depth = _INITIAL_SORT_DEPTH
    while len(tied):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bounds = find_run_boundaries(keys[order])
        sizes = np.diff(bounds)
        suffix_array[tied] = suffixes
        rank[suffixes] = groups = np.repeat(tied[bounds[:-1]], sizes)

        is_tied = np.repeat(sizes > 1, sizes)
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        shifted = suffixes + depth
        in_bounds = shifted < ends[suffixes]
        secondary_keys = np.where(
            in_bounds, size + rank.take(shifted, mode="clip"), suffixes
        )
        keys = groups[is_tied] * 2 * size + secondary_keys
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, offsets: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in sorted order.

    Lengths are capped at ``limit``. In text order, the LCP drops by at most one per position (Kasai
    et al., 2001). The text is split into lanes that advance in lockstep to vectorise the scan.
    """
    size = len(data)
    max_lcp = np.minimum(
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(size), limit
    )
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    max_lcp = np.minimum(max_lcp, max_lcp[predecessors])
    max_lcp[suffix_array[:1]] = 0

    words = sliding_uint64(np.append(data, np.uint8(0)))
    lcp = np.zeros(size + 1, np.int64)
    for step in range(min(_KASAI_LANE, size)):
        active = np.arange(step, size, _KASAI_LANE)
        lcp[active] = np.maximum(lcp[active - 1] - 1, 0)
        while len(active):
            lengths = lcp[active]
            diff_bits = words[active + lengths] ^ words[predecessors[active] + lengths]
            matched_bytes = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            lcp[active] = lengths = np.minimum(lengths + matched_bytes, max_lcp[active])
            active = active[(matched_bytes == 8) & (lengths < max_lcp[active])]
    return lcp[suffix_array]


class SortedRun(NamedTuple):
    """Sorted, distinct, equal-length strings, with all occurrences of each in its first document.

    Attributes:
        strings: The distinct strings in sorted order.
        firsts: For each string, the smallest id of a document that contains it.
        owners: For each occurrence, its index into ``strings``.
        positions: For each occurrence, its byte offset in that document.
    """

    strings: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    positions: np.ndarray

    def places(self, string_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and positions of the strings selected by ``string_mask``."""
        occurrence_mask = string_mask[self.owners]
        return (
            self.firsts[self.owners[occurrence_mask]],
            self.positions[occurrence_mask],
        )


def merge_runs(
    a: SortedRun, b: SortedRun
) -> tuple[SortedRun, list[tuple[np.ndarray, np.ndarray]]]:
    """Merge two runs by binary search, keeping the smallest document id for each string.

    Returns:
        The merged run and the occurrences dropped as duplicates.
    """
    insertion_points = np.searchsorted(a.strings, b.strings)
    is_new = a.strings.take(insertion_points, mode="clip") != b.strings
    insert_at = insertion_points[is_new]
    a_to_merged = np.arange(len(a.strings))
    a_to_merged += np.searchsorted(insert_at, a_to_merged, "right")
    b_to_merged = insertion_points + np.cumsum(is_new) - is_new

    min_doc_ids = np.insert(a.firsts, insert_at, b.firsts[is_new])
    min_doc_ids[b_to_merged] = np.minimum(min_doc_ids[b_to_merged], b.firsts)
    string_ids, positions, duplicates = [], [], []
    for run, to_merged in ((a, a_to_merged), (b, b_to_merged)):
        is_original = run.firsts == min_doc_ids[to_merged]
        duplicates.append(run.places(~is_original))
        string_ids.append(to_merged[run.owners[is_original[run.owners]]])
        positions.append(run.positions[is_original[run.owners]])
    strings = np.insert(a.strings, insert_at, b.strings[is_new])
    return (
        SortedRun(
            strings, min_doc_ids, np.concatenate(string_ids), np.concatenate(positions)
        ),
        duplicates,
    )


class RunMerger:
    """Merges a stream of runs by size, like a binary counter, to limit how often strings are copied."""

    def __init__(self) -> None:
        self._stack: list[SortedRun] = []

    def __len__(self) -> int:
        return sum(len(run.owners) for run in self._stack)

    def add(self, run: SortedRun) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add a run and yield the duplicate occurrences found by any merges it triggers."""
        if len(run.strings):
            self._stack.append(run)
        stack = self._stack
        while len(stack) > 1 and len(stack[-2].strings) <= 2 * len(stack[-1].strings):
            yield from self._merge_last()

    def settle(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all buffered runs into one and yield the duplicate occurrences."""
        while len(self._stack) > 1:
            yield from self._merge_last()

    def take(self) -> Iterable[SortedRun]:
        """Return the buffered runs and clear the buffer."""
        runs, self._stack = self._stack, []
        return runs

    def _merge_last(self) -> list[tuple[np.ndarray, np.ndarray]]:
        later = self._stack.pop()
        earlier = self._stack.pop()
        merged, duplicates = merge_runs(earlier, later)
        self._stack.append(merged)
        return duplicates
