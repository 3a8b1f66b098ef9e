"""Executor-side helpers for processing text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
# Per-row overhead added to the text size. It bounds the row count in a chunk of empty texts.
_ROW_BYTES = 64


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with up to ``chunk_size`` bytes or list items in ``column``.

    A slice may exceed the limit by one row.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // chunk_size)
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


class Words(NamedTuple):
    """A batch of texts split into words, with ASCII letters lowercased.

    Attributes:
        data: Concatenated text bytes, with every separator replaced by a space.
        starts: Start offset of each word in ``data``.
        sizes: Length of each word in bytes.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != _SPACE], sizes_to_offsets(self.sizes)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word, of any length, to 64 bits by summing the hashes of its 8-byte blocks."""
        windows = sliding_uint64(self.data)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            remaining = remaining_bytes.astype(np.uint64)
            return mix64(
                mix64(windows[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_blocks(self.starts, self.sizes)
        long_word_indices = np.flatnonzero(self.sizes > 8)
        extra_blocks = (self.sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            self.sizes[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and split on spaces and the given ASCII separators."""
    byte_map = bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(byte_map), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
