"""Fingerprint documents with bottom-k sketches of shingle hashes, using only column expressions.

A sketch is the sorted array of the ``k`` smallest 64-bit hashes of a text's word shingles (Broder,
"On the resemblance and containment of documents", 1997). A sketch with fewer than ``k`` values
contains the whole set, so estimates from such sketches are exact. Otherwise the standard error of
a Jaccard estimate is at most ``0.5 / sqrt(k)``. Compared or merged sketches must use the same ``k``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import bind, shingle_hashes, word_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_LARGEST_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's bottom-k sketch, which is empty if the text is null or has no words."""
    return F.slice(F.sort_array(shingle_hashes(word_hashes(text), shingle_words)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketched sets, returning 1 if both are empty."""
    union_size = _count_within_threshold(F.array_union(a, b), a, b, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(a, b)), union_size), F.lit(1.0)
    )


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of set ``a`` contained in set ``b``, returning 1 if ``a`` is empty.

    The result is null if set ``b`` is so much larger that its sketch covers no hashes of ``a``.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(a, b)), _count_within_threshold(a, a, b, k)
    )
    return F.when(F.size(a) == 0, 1.0).otherwise(containment)


def estimate_cardinality(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of a sketched set from its k-th smallest hash."""
    hash_space_fraction = _sketch_threshold(a, k) / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a)).otherwise((k - 1) / hash_space_fraction)


def sketch_to_hex(a: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(a, lambda value: F.lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and estimated ``n_shingles`` per row, without a shuffle."""
    sketches = docs.select(
        "doc_id", sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketches.withColumn("n_shingles", estimate_cardinality(F.col("sketch"), k))


def merge_sketches_by_group(
    sketches: DataFrame, group_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per value of ``group_col``, including null.

    A group might be a book's chapters or all documents from a source. Regardless of group size,
    each task emits only its ``k`` smallest hashes per group.
    """
    hashes = sketches.select(
        F.col(group_col).alias("whole"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("whole").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("place", rank).where(F.col("place") <= k)
    merged = bottom_k.groupBy("whole").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.withColumnRenamed("whole", group_col)


def _sketch_threshold(a: Column, k: int) -> Column:
    """Return the hash value up to which a sketch contains every member of its set."""
    return F.coalesce(F.get(a, k - 1), F.lit(_LARGEST_HASH))


def _count_within_threshold(hashes: Column, a: Column, b: Column, k: int) -> Column:
    threshold = F.least(_sketch_threshold(a, k), _sketch_threshold(b, k))
    return bind(
        threshold, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
    )
