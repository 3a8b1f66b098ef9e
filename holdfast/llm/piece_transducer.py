"""SentencePiece tokenization as a weighted finite-state transducer from characters to piece IDs.

The transducer is a cascade of a normalizer, which rewrites spaces, and a lexicon. The lexicon is a
trie that loops back to its root, mapping each piece to its ID and any other character to its byte
IDs. Composing them with a text produces a lattice whose shortest path in the tropical semiring is
the encoding.

For unigram models, an arc's weight is the negated piece score. BPE scores only define a merge
order, but a piece sequence is the BPE encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
2024). For BPE, the state is therefore the previous piece, and an arc's weight is 0 if its piece can
follow that piece and infinity otherwise.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    to_binary_array,
    flatten_code_points,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from holdfast.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_NUM_CODE_POINTS = 0x110000
# Unigram score penalty for a byte fallback character, relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_000_003
_SEGMENT_BATCH_SIZE = 8192
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class _Lattice(NamedTuple):
    """Lattice arcs. Each consumes characters ``first`` through ``last`` and emits a piece ID."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


class PieceTransducer:
    """A compiled SentencePiece model that encodes and decodes texts in batches."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        ids = {piece: piece_id for piece_id, piece in enumerate(model.pieces)}
        self._byte_ids = np.array(
            [ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        ids = {
            piece: piece_id
            for piece, piece_id in ids.items()
            if model.kinds[piece_id] == PieceType.NORMAL
        }

        self._merges = _MergeOrder(ids, model.scores) if model.is_bpe else None
        self._weights = -np.array(model.scores)
        self._weights[self._unknown] = (
            self._weights[list(ids.values())].max() + _FALLBACK_PENALTY
        )

        transitions = {}
        self._joinable = np.zeros(1 << 16, bool)
        outputs = {}
        for piece in self._merges.reachable if self._merges else ids:
            state = 0
            for char in piece:
                state = transitions.setdefault(
                    state * _NUM_CODE_POINTS + ord(char), len(transitions) + 1
                )
            outputs[state] = ids[piece]
            self._joinable[[a << 8 | b for a, b in pairwise(piece.encode())]] = True
        self._joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        self._moves = pd.Index(list(transitions))
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions) + 1)]
        )

        surfaces = [piece.encode() * (piece in ids) for piece in model.pieces]
        self._opens_word = np.array([surface.startswith(b" ") for surface in surfaces])
        surfaces[self._unknown] = model.unknown_surface.encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(
            surfaces + [surface[1:] for surface in surfaces], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece IDs.

        Texts are split at boundaries that no piece can span, since every lattice path passes
        through them. The segments are deduplicated so that each is encoded only once.
        """
        data, offsets = flatten_bytes(self._normalise(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.view(pa.string())
        batch_starts = range(0, len(distinct) + 1, _SEGMENT_BATCH_SIZE)
        encoded = [
            self._encode_segments(distinct.slice(i, _SEGMENT_BATCH_SIZE))
            for i in batch_starts
        ]
        ids = pa.concat_arrays(encoded).take(segments.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece IDs to text using the deterministic inverse transducer."""
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._opens_word)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_control = (pc.binary_length(self._surfaces).to_numpy() == 0)[ids]
        if self._adds_prefix or self._squeezes_spaces:
            non_control = np.flatnonzero(~is_control)
            first_indices = np.searchsorted(non_control, offsets)
            first_indices = non_control[first_indices[:-1][np.diff(first_indices) > 0]]
            ids[first_indices] += vocab_size * self._opens_word[ids[first_indices]]
        data, starts = flatten_bytes(self._surfaces.take(ids))
        # Split at control pieces so that bytes on either side never decode as one character.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        parts = pa.array(
            map(_decode_utf8, to_binary_array(data, starts[boundaries]).to_pylist()),
            pa.string(),
        )
        return pc.binary_join(
            to_list_array(parts, np.searchsorted(boundaries, offsets)), ""
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        if self._adds_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        code_points, offsets = flatten_code_points(segments)
        path = self._shortest_paths(self._compose(code_points, offsets), offsets)
        data, _ = flatten_bytes(segments)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_fallback = path.piece == self._unknown
        sizes = np.where(
            is_fallback, byte_offsets[path.last + 1] - byte_offsets[path.first], 1
        )
        ids = np.repeat(path.piece, sizes).astype(np.int32)
        fallback_bytes = data[
            concat_ranges(byte_offsets[path.first[is_fallback]], sizes[is_fallback])
        ]
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return to_list_array(
            ids, sizes_to_offsets(sizes)[np.searchsorted(path.first, offsets)]
        )

    def _compose(self, code_points: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Build the lattice by traversing the trie from all character positions at once.

        Characters that are not in the vocabulary get a byte fallback arc.
        """
        first = np.arange(len(code_points))
        ends = offsets[1:][offsets_to_segment_ids(offsets)]
        states = self._moves.get_indexer(code_points.astype(np.int64)) + 1
        char_piece_ids = np.where(
            self._outputs[states] < 0, self._unknown, self._outputs[states]
        )
        arcs = [_Lattice(first, first, char_piece_ids)]
        last = first
        while len(first):
            can_advance = (states > 0) & (last + 1 < ends[first])
            first = first[can_advance]
            last = last[can_advance] + 1
            states = (
                self._moves.get_indexer(
                    states[can_advance] * _NUM_CODE_POINTS + code_points[last]
                )
                + 1
            )
            is_final = self._outputs[states] >= 0
            arcs.append(
                _Lattice(
                    first[is_final], last[is_final], self._outputs[states[is_final]]
                )
            )
        return _Lattice(*map(np.concatenate, zip(*arcs)))

    def _shortest_paths(self, arcs: _Lattice, offsets: np.ndarray) -> _Lattice:
        """Run Viterbi on all segments at once: relax arcs in topological order, then backtrack."""
        segment_ids = offsets_to_segment_ids(offsets)[arcs.first]
        depths = arcs.last - offsets[segment_ids]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(depths, kind="stable")
        sources = (arcs.first + segment_ids)[order]
        targets = (arcs.last + segment_ids + 1)[order]
        pieces = arcs.piece[order]
        starts = offsets + np.arange(len(offsets))

        distances = np.full(starts[-1], np.inf)
        backpointers = np.full(starts[-1], -1)
        distances[starts[:-1]] = 0
        output_ids = np.append(pieces, self._unknown)
        for a, b in pairwise(find_run_boundaries(depths[order]).tolist()):
            source, target = sources[a:b], targets[a:b]
            if self._merges:
                weights = self._merges.weights(
                    output_ids[backpointers[source]], pieces[a:b]
                )
            else:
                weights = self._weights[pieces[a:b]]
            candidate_distances = distances[source] + weights
            np.minimum.at(distances, target, candidate_distances)
            best = np.flatnonzero(candidate_distances == distances[target])
            np.maximum.at(backpointers, target[best], a + best)

        path_arcs = np.full(starts[-1], -1)
        current_arcs = backpointers[starts[1:] - 1]
        while len(current_arcs := current_arcs[current_arcs >= 0]):
            path_arcs[sources[current_arcs]] = current_arcs
            current_arcs = backpointers[sources[current_arcs]]
        path = order[path_arcs[path_arcs >= 0]]
        return _Lattice(*(column[path] for column in arcs))


class _MergeOrder:
    """Adjacency constraints between BPE pieces, computed lazily and cached.

    Attributes:
        reachable: Pieces that BPE produces from their own characters. No others are ever emitted.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]) -> None:
        if any(char not in ids for piece in ids for char in piece):
            raise ValueError(
                "Unsupported SentencePiece model: a character is no piece by itself"
            )
        self._size = len(scores)
        splits = {
            ids[piece[:i]] * self._size + ids[piece[i:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
            if piece[:i] in ids and piece[i:] in ids
        }
        self._splits = pd.Index(list(splits), np.int64)
        self._split_scores = np.array([*splits.values(), -np.inf], np.float32)

        # Next merge score and leftmost/rightmost symbols, indexed by (piece ID, merge step).
        shape = self._size, max(map(len, ids))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._leftmost = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], shape[1], axis=1
        )
        self._rightmost = self._leftmost.copy()
        self.reachable = [piece for piece in ids if self._trace(piece, ids, scores)]
        self._memo: tuple[np.ndarray, np.ndarray] | None = None

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return 0 for pairs where the right piece can follow the left, and infinity otherwise."""
        if self._memo is None:
            self._memo = np.full(_PAIR_CACHE_SIZE, -1), np.zeros(
                _PAIR_CACHE_SIZE, np.float32
            )
        cached_pairs, cached_weights = self._memo
        pairs = left_ids * self._size + right_ids
        slots = pairs % _PAIR_CACHE_SIZE
        weights = cached_weights[slots]
        is_cache_miss = cached_pairs[slots] != pairs
        if is_cache_miss.any():
            codes, new_pairs = pd.factorize(pairs[is_cache_miss])
            new_weights = np.where(
                self._merge_across(*np.divmod(new_pairs, self._size)), np.inf, 0
            )
            weights[is_cache_miss] = new_weights[codes]
            slots, indices = np.unique(new_pairs % _PAIR_CACHE_SIZE, return_index=True)
            cached_pairs[slots], cached_weights[slots] = (
                new_pairs[indices],
                new_weights[indices],
            )
        return weights

    def _trace(self, piece: str, ids: dict[str, int], scores: list[float]) -> bool:
        """Record the merge steps for a piece's characters and return whether they produce it."""
        symbols, piece_id = list(piece), ids[piece]
        for step in range(len(piece) - 1):
            pairs = [a + b for a, b in pairwise(symbols)]
            candidates = [
                (-scores[ids[pair]], i) for i, pair in enumerate(pairs) if pair in ids
            ]
            if not candidates:
                return False
            negated_score, i = min(candidates)
            self._next_score[piece_id, step] = -negated_score
            self._leftmost[piece_id, step] = ids[symbols[0]]
            self._rightmost[piece_id, step] = ids[symbols[-1]]
            symbols[i : i + 2] = [pairs[i]]
        return True

    def _merge_across(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return whether a cross-boundary merge takes priority."""
        crosses = np.zeros(len(left_ids), bool)
        active = np.arange(len(left_ids))
        i = j = np.zeros(len(left_ids), np.int64)
        while len(active):
            left, right = left_ids[active], right_ids[active]
            boundary_pair = (
                self._rightmost[left, i] * np.int64(self._size)
                + self._leftmost[right, j]
            )
            boundary_score = self._split_scores[self._splits.get_indexer(boundary_pair)]
            left_score = self._next_score[left, i]
            right_score = self._next_score[right, j]
            crosses[active] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            can_advance = ~crosses[active] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            i = (i + (left_score >= right_score))[can_advance]
            j = (j + (left_score < right_score))[can_advance]
            active = active[can_advance]
        return crosses


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
