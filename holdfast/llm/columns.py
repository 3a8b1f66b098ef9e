"""Helpers for operators built entirely from native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters, marks and digits, or one character of a script written without spaces.
# Listing the Latin-1 characters individually lets the regex engine skip them with a table lookup.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_LATIN1_ALNUM = "".join(filter(str.isalnum, map(chr, range(256))))
_WORD_BREAK_PATTERN = (
    rf"(?![{_LATIN1_ALNUM} ])(?:([{_UNSPACED_SCRIPTS}])|[^\p{{L}}\p{{M}}\p{{N}}])"
)
_SCAN_BLOCK = 128


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def range_array(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty unless ``stop`` is positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        empty_array
    )


def accumulate(
    values: Column, initial: Column, combine: Callable[..., Column]
) -> Column:
    """Return ``initial`` followed by each intermediate result of a fold.

    Runs in quadratic time, so use it only for short arrays.
    """

    def append_next(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    return F.aggregate(values, F.array(initial), append_next)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, in blocks to handle long arrays."""

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        carries = accumulate(F.transform(blocks, reduce_block), F.lit(0), combine)
        return F.zip_with(
            blocks,
            F.slice(carries, 1, F.size(blocks)),
            lambda block, carry: F.slice(
                accumulate(block, carry, combine), 2, _SCAN_BLOCK
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = range_array(F.size(array), _SCAN_BLOCK)
        return F.transform(starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK))

    return F.flatten(bind(bind(values, split_into_blocks), scan_blocks))


def word_hashes(text: Column) -> Column:
    """Return a 64-bit hash of each word in the text, ignoring case, punctuation and spacing."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _WORD_BREAK_PATTERN, " $1 "
    )
    words = F.array_remove(F.split(normalized, " "), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingle_hashes(words: Column, size: Column | int) -> Column:
    """Return the distinct hashes of all ``size``-word shingles.

    A non-empty array with fewer than ``size`` words is treated as a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        count = F.greatest(F.size(tokens) - size + 1, F.least(F.size(tokens), F.lit(1)))
        return F.transform(
            range_array(count),
            lambda start: F.xxhash64(F.slice(tokens, start + 1, size)),
        )

    return F.array_distinct(bind(words, hash_shingles))
