"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using
String Kernels", 2002).

Similarity is based on shared subsequences, with a decay factor applied for each skipped character.
A word with an inserted character therefore remains similar to the original.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    flatten_code_points,
    mix64,
    concat_ranges,
    find_run_boundaries,
)

_SUBSEQUENCE_BATCH_SIZE = 1 << 16


class SubsequenceKernel:
    """The normalised kernel between input words and a fixed set of landmark words.

    Each word is prefixed with a space to mark its start. A word that is still shorter than
    ``length`` after padding has a kernel value of 0 with every word.
    """

    def __init__(
        self, landmarks: Sequence[str], length: int = 4, decay: float = 0.6
    ) -> None:
        self.landmarks = list(landmarks)
        self.length = length
        self.decay = decay
        frames = [pd.DataFrame({"key": [0], "landmark": [0], "weight": [0.0]})[:0]]
        for landmark_ids, keys, weights, norms in self._subsequences(
            pa.array(landmarks, pa.string())
        ):
            columns = {
                "key": keys.ravel(),
                "landmark": np.tile(landmark_ids, len(weights)),
                "weight": (weights[:, None] / norms).ravel(),
            }
            frames.append(pd.DataFrame(columns))

        # Build an inverted index from each subsequence to its landmarks and their weights.
        postings = pd.concat(frames).groupby(["key", "landmark"], as_index=False).sum()
        self._bounds = find_run_boundaries(postings["key"].to_numpy())
        self._keys = postings["key"].to_numpy()[self._bounds[:-1]]
        self._holders = postings["landmark"].to_numpy()
        self._strengths = postings["weight"].to_numpy()

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        n_landmarks = len(self.landmarks)
        values = np.zeros((len(words), n_landmarks), np.float32)
        for word_ids, rows, key_ids, weights in self._shared(words):
            sizes = self._bounds[key_ids + 1] - self._bounds[key_ids]
            postings = concat_ranges(self._bounds[key_ids], sizes)
            flat_indices = (
                np.repeat(rows * n_landmarks, sizes) + self._holders[postings]
            )
            products = np.repeat(weights, sizes) * self._strengths[postings]
            sums = np.bincount(flat_indices, products, len(word_ids) * n_landmarks)
            values[word_ids] = sums.reshape(len(word_ids), n_landmarks)
        return values

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` at a per-word cost independent of landmark count."""
        key_weights = np.add.reduceat(
            self._strengths * weights[self._holders], self._bounds[:-1]
        )
        sums = np.zeros(len(words))
        for word_ids, rows, key_ids, match_weights in self._shared(words):
            sums[word_ids] = np.bincount(
                rows, match_weights * key_weights[key_ids], len(word_ids)
            )
        return sums

    def _shared(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Look up the words' subsequences in the inverted index.

        For each batch, yield the word indices and each match's batch row, key index and weight.
        """
        key_index = pd.Index(self._keys)
        for word_ids, keys, weights, norms in self._subsequences(words):
            key_ids = key_index.get_indexer(keys.ravel()).reshape(keys.shape)
            subseq_ids, rows = np.nonzero(key_ids >= 0)
            yield word_ids, rows, key_ids[subseq_ids, rows], weights[
                subseq_ids
            ] / norms[rows]

    def _subsequences(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices, subsequence hashes, weights and norms per batch of equal-length words."""
        code_points, offsets = flatten_code_points(
            pc.binary_join_element_wise("", words, " ")
        )
        lengths = np.diff(offsets)
        order = np.flatnonzero(lengths >= self.length)
        order = order[np.argsort(lengths[order], kind="stable")]
        for group_start, group_end in pairwise(find_run_boundaries(lengths[order])):
            positions = np.arange(lengths[order[group_start]])
            subseq_positions = np.array(
                list(combinations(range(len(positions)), self.length))
            ).T
            weights = self.decay ** (
                subseq_positions[-1] - subseq_positions[0] + 1 - self.length
            )
            batch_size = max(1, _SUBSEQUENCE_BATCH_SIZE // len(weights))
            for start in range(group_start, group_end, batch_size):
                word_ids = order[start : min(start + batch_size, group_end)]
                chars = code_points[offsets[word_ids] + positions[:, None]].astype(
                    np.int64
                )
                keys = sum(
                    mix64(chars * self.length + i)[pos]
                    for i, pos in enumerate(subseq_positions)
                )
                yield word_ids, keys.view(np.int64), weights, self._norms(chars.T)

    def _norms(self, chars: np.ndarray) -> np.ndarray:
        """Compute ``sqrt(K(w, w))`` for each word using the recurrence on subsequence length."""
        positions = np.arange(chars.shape[1])
        gap_weights = np.tril(self.decay ** (positions[:, None] - positions - 1.0), -1)
        partial_sums = matches = (chars[:, :, None] == chars[:, None, :]).astype(
            float, order="C"
        )
        for _ in range(self.length - 1):
            partial_sums = matches * (gap_weights @ partial_sums @ gap_weights.T.copy())
        return np.sqrt(partial_sums.sum(axis=(1, 2)))
