"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, LongType, StringType

from holdfast.functions.numeric import sum_or_zero
from holdfast.operators.skew import find_heavy_keys
from holdfast.settings import broadcast_limit
from holdfast.sources.scratch import materialize

# Per-row hash table overhead, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64
_MAX_PUSHDOWN_KEYS = 200
# Maximum number of 64-bit words (one per row) in a Bloom filter, so it is always safe to broadcast.
_FILTER_WORDS = 1 << 20
# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = (IntegerType(), LongType(), StringType())


def estimate_broadcast_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the columns' broadcast size in bytes."""
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in columns])
    return sum_or_zero(F.octet_length(row_text) + _ROW_OVERHEAD_BYTES)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per key.

    The table is broadcast if its estimated size is within the broadcast limit. Otherwise both sides
    are shuffled and skewed keys, including null, are salted: their rows are distributed across
    several tasks, and the matching lookup row is replicated for each salt.

    Args:
        rows: The many side of the join.
        table: The lookup table, unique on ``key``.
        key: The join key, present on both sides.
        spread_by: A high-cardinality column of ``rows``, such as its ID, used to derive the salt.
        how: The join type: ``left``, ``inner``, ``semi`` or ``anti``.
        table_bytes: The table's size from :func:`estimate_broadcast_bytes`, if already known.
    """
    if table_bytes is None:
        [(table_bytes,)] = table.agg(estimate_broadcast_bytes(*table.columns)).collect()
    if table_bytes <= broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(table), key, how)

    heavy_keys_df = find_heavy_keys(rows, key)
    if heavy_keys_df is None:
        return rows.join(table, key, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(heavy_keys_df),
            F.col(key).eqNullSafe(F.col("_heavy_key")),
            "left",
        )
        return joined_df.withColumn("_salt", salt).drop(*heavy_keys_df.columns)

    n_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def can_apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether every key column has the same hash-safe type in both DataFrames."""
    return all(
        field.dataType in _HASHED_TYPES
        and field.dataType == rows.schema[field.name].dataType
        for field in keys_df.schema
    )


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a bounded-size table for :func:`apply_bloom_filter`; each key sets two bits in a word."""
    word, mask = _bloom_word_and_mask(keys_df.columns)
    return keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep possible key matches (``semi``) or definite non-matches (``anti``), without a shuffle."""
    word, mask = _bloom_word_and_mask(keys)
    join_condition = [word == F.col("_word"), mask.bitwiseAND(F.col("_bits")) == mask]
    return rows.join(F.broadcast(bloom_df), join_condition, how)


def make_semi_join_filter(
    wanted: DataFrame, key: str, spread_by: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose ``key`` is in ``wanted``, using :func:`lookup`.

    A small key set is pushed down to the scan as an IN predicate, and integer keys as a range
    predicate, which skips most of a file sorted by the key. If the keys are too large to broadcast,
    :func:`apply_bloom_filter` prefilters the rows so that few non-matching rows are shuffled.
    """
    keys_df = wanted.select(key).distinct()
    is_integer = isinstance(keys_df.schema[key].dataType, IntegralType)
    bound_exprs = [F.min(key), F.max(key)] if is_integer else []
    [(size_bytes, n_keys, *bounds)] = keys_df.agg(
        estimate_broadcast_bytes(key), F.count(key), *bound_exprs
    ).collect()
    pushdown_keys = (
        [value for (value,) in keys_df.dropna().collect()]
        if n_keys <= _MAX_PUSHDOWN_KEYS
        else None
    )
    needs_bloom_filter = pushdown_keys is None and size_bytes > broadcast_limit(
        wanted.sparkSession
    )
    bloom_df = (
        materialize(build_bloom_filter(wanted.select(key)))
        if needs_bloom_filter
        else None
    )

    def filter_rows(rows: DataFrame) -> DataFrame:
        candidates_df = rows.where(F.col(key).between(*bounds)) if bounds else rows
        if pushdown_keys is not None:
            return candidates_df.where(F.col(key).isin(pushdown_keys))
        if bloom_df is not None and can_apply_bloom_filter(rows, keys_df):
            candidates_df = apply_bloom_filter(candidates_df, [key], bloom_df)
        return lookup(
            candidates_df,
            keys_df,
            key,
            spread_by=spread_by or key,
            how="semi",
            table_bytes=size_bytes,
        )

    return filter_rows


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (40, 50)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(key_hash, _FILTER_WORDS), first_bit.bitwiseOR(second_bit)
