"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

Shingles are globally ordered by ascending frequency, so two similar sets must share a prefix token.
Documents are grouped by size and prefix. Group pairs are pruned by size and positional filters,
then expanded to document pairs and verified against the texts (Bouros, Ge and Mamoulis,
"Spatio-Textual Similarity Joins", 2012).

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as
one shingle. Null texts and texts without words have no shingles and match nothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    iter_chunks,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
    split_words,
)
from holdfast.llm.blocks import (
    BLOCK_SCHEMA,
    HotKeys,
    choose_bucket_count,
    to_bucket_keys,
    assign_buckets,
    deliver,
    pack_records,
    pack_records_to_table,
    build_records,
    unpack_records,
)
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    deduplicate_by_id,
    settle,
    count_text_bytes,
)
from holdfast.operators.lookup import lookup

_TEXT_BYTES_PER_BUCKET = 5 << 20
# Shingles above this document frequency are not counted exactly and always sort last.
_HOT_COPIES = 2000
_OCCURRENCE_DTYPE = np.dtype([("token", "<i8"), ("doc_id", "<i8")])
_FREQUENCY_DTYPE = np.dtype([("token", "<i8"), ("doc_id", "<i8"), ("frequency", "<u2")])


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join over documents. Create instances with :meth:`of`.

    Attributes:
        profiles: Each document's ``size``, ``prefix`` (excluding tokens unique to the document)
            and ``rarity`` (the mean of 1 / frequency over the full prefix).
        copies: The ``doc_id`` of each exact duplicate and its text's smallest id, ``original``.
        members: The first document for each distinct candidate text, with its ``group``.
        postings: One row per ``token`` in each group's prefix, with the group's ``size``,
            ``rarity``, smallest id (``leader``) and token count from this position on (``left``).
    """

    shingle_words: int
    threshold: Fraction
    profiles: DataFrame
    copies: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> "JaccardJoin":
        """Prepare a join of documents whose Jaccard similarity is at least ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(10**6)
        limit_arrow_batch_size(docs.sparkSession)
        docs = deduplicate_by_id(docs)
        profiles = settle(_build_prefix_profiles(docs, shingle_words, ratio))

        candidates = profiles.where(F.size("prefix") > 0)
        doc_groups = candidates.select(
            "doc_id", F.xxhash64("size", "prefix").alias("group")
        )
        texts = lookup(docs, doc_groups, "doc_id", spread_by="doc_id", how="inner")
        texts = settle(texts.withColumn("digest", F.unhex(F.sha2("text", 256))))
        originals = settle(
            texts.groupBy("digest").agg(F.min("doc_id").alias("original"))
        )
        duplicates = texts.join(originals, "digest").where("doc_id > original")
        members = texts.join(originals, F.col("doc_id") == F.col("original"), "semi")

        groups = candidates.groupBy("size", "prefix").agg(
            F.min("doc_id").alias("leader"), F.min("rarity").alias("rarity")
        )
        suffix_length = F.expr(
            f"(size * {ratio.numerator} - 1) div {ratio.denominator}"
        )
        postings = groups.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).select(
            "token",
            F.xxhash64("size", "prefix").alias("group"),
            "size",
            "leader",
            "rarity",
            (suffix_length + F.size("prefix") - F.col("place")).alias("left"),
        )
        return cls(
            shingle_words,
            ratio,
            profiles,
            duplicates.select("doc_id", "original"),
            settle(members.drop("digest")),
            settle(postings),
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        The first pass compares each text with one other per token, which connects most of a large
        near-duplicate cluster in linear time. The second checks every remaining candidate pair
        that could merge two connected components, so the result is exact.
        """
        initial_components = connected_components(
            settle(self._verified(self._star_pairs()).select("a", "b"))
        )
        assignments = _with_component(
            self.members.select("doc_id", "group"), initial_components
        )
        cross_edges = self._verified(self._pairs_across(settle(assignments)))
        edges = settle(
            cross_edges.select("component_a", "component_b")
            .union(initial_components)
            .union(self.copies)
        )
        sizes = self.profiles.select("doc_id", F.col("size").alias("n_shingles"))
        return _with_component(sizes, connected_components(edges))

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ids ``a`` < ``b`` and ``similarity``.

        Exact duplicates of each text are listed in :attr:`copies`. The number of pairs is quadratic
        in the size of a near-duplicate cluster, so prefer :meth:`classes` for deduplication.
        """
        singletons = self.members.select(
            "doc_id", "group", F.col("doc_id").alias("component_id")
        )
        return self._verified(self._pairs_across(singletons)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
        )

    def _star_pairs(self) -> DataFrame:
        """Pair each member with the leaders of its own group and each token's lowest-rarity group.

        Among near duplicates, the lowest-rarity group has the fewest edits and the most matches.
        """
        center = F.min(F.struct("rarity", "leader", "size", "left")).alias("centre")
        centers = self.postings.groupBy("token").agg(center)
        joined = self.postings.join(settle(centers), "token")
        candidates = joined.where(
            self._may_link("size", "left", "centre.size", "centre.left")
        )
        group_leaders = self.postings.select("group", "leader")
        center_leaders = candidates["group", "centre.leader"]
        pairs = self.members.join(
            settle(group_leaders.union(center_leaders).distinct()), "group"
        )
        return pairs.selectExpr("doc_id AS a", "leader AS b").where("a != b")

    def _pairs_across(self, assignments: DataFrame) -> DataFrame:
        """Return all candidate pairs whose members differ in ``component_id`` in ``assignments``.

        Each token's groups are first aggregated into cells by component and size. Only cell pairs
        that pass the filter are expanded, so no group pairs are generated within a component.
        """
        entries = self.postings.join(
            assignments.select("group", "component_id").distinct(), "group"
        )
        entries = settle(entries.drop("leader", "rarity"))
        cells = entries.groupBy("token", "component_id", "size").agg(
            F.max("left").alias("most")
        )
        can_be_smaller_side = self._may_link("size", "most", "size", "most")
        cells = settle(cells)
        cell_pairs = (
            _suffix_columns(cells.where(can_be_smaller_side), "a")
            .join(_suffix_columns(cells, "b"), "token")
            .where("component_id_a != component_id_b")
            .where(
                "size_a < size_b OR size_a = size_b AND component_id_a < component_id_b"
            )
            .where(self._may_link("size_a", "most_a", "size_b", "most_b"))
        )
        group_pairs = (
            cell_pairs.join(
                _suffix_columns(entries, "a"), ["token", "component_id_a", "size_a"]
            )
            .where(self._may_link("size_a", "left_a", "size_b", "most_b"))
            .join(_suffix_columns(entries, "b"), ["token", "component_id_b", "size_b"])
            .where(self._may_link("size_a", "left_a", "size_b", "left_b"))
            .select("group_a", "component_id_a", "group_b", "component_id_b")
            .distinct()
        )
        return (
            group_pairs.join(
                _suffix_columns(assignments, "a"), ["group_a", "component_id_a"]
            )
            .join(_suffix_columns(assignments, "b"), ["group_b", "component_id_b"])
            .select("doc_id_a", "doc_id_b", "component_id_a", "component_id_b")
            .toDF("a", "b", "component_a", "component_b")
        )

    def _may_link(
        self, size_a: str, remaining_a: str, size_b: str, remaining_b: str
    ) -> Column:
        """Check that enough tokens remain if this is the first shared one (positional filter)."""
        num, denom = self.threshold.as_integer_ratio()
        return (
            F.least(remaining_a, remaining_b) * (num + denom)
            >= (F.col(size_a) + F.col(size_b)) * num
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that meet the threshold, with their ``similarity``."""
        shingle_words = self.shingle_words

        def compute_overlap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(4)(lambda text: _shingle_set(text, shingle_words))
            for batch in batches:
                sizes = np.empty((2, len(batch)), np.int64)
                for row, texts in enumerate(zip(batch["text_a"], batch["text_b"])):
                    a, b = (get_shingles(text.as_py()) for text in texts)
                    sizes[:, row] = len(a & b), len(a) + len(b)
                pair_batch = batch.drop_columns(["text_a", "text_b"])
                columns = [*pair_batch.columns, sizes[0], sizes[1] - sizes[0]]
                yield pa.record_batch(
                    columns, [*pair_batch.column_names, "both", "either"]
                )

        texts = self.members.select("doc_id", F.col("text").cast("binary"))
        joined = pairs.join(texts.toDF("a", "text_a"), "a").join(
            texts.toDF("b", "text_b"), "b"
        )
        schema = ", ".join(
            f"`{name}` long" for name in [*pairs.columns, "both", "either"]
        )
        overlaps = joined.select(*pairs.columns, "text_a", "text_b").mapInArrow(
            compute_overlap, schema
        )
        intersection_size = F.col("both")
        union_size = F.col("either")
        is_similar = (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return overlaps.where(is_similar).select(
            *pairs.columns, (intersection_size / union_size).alias("similarity")
        )


def _suffix_columns(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(
        *[name if name == "token" else f"{name}_{suffix}" for name in rows.columns]
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))])
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles and the text index of each hash."""
    words = split_words(texts)
    word_hashes = np.concatenate([words.hashes(), np.zeros(shingle_words, np.uint64)])
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    text_indices = offsets_to_segment_ids(sizes_to_offsets(counts))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(
            hashes + word_hashes[starts + offset] * np.repeat(n_words > offset, counts)
        )
    is_first = ~pd.Index(hashes + mix64(text_indices)).duplicated()
    return hashes[is_first], text_indices[is_first]


def _build_prefix_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Order shingles by document frequency and extract each document's prefix.

    Only shingles found in multiple documents are shuffled back by document id. Each document's size
    is encoded as the negative token ``-1 - size``. Token collisions only add extra candidates.
    """
    n_buckets = choose_bucket_count(
        docs.sparkSession, count_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, text_indices = _shingle_hashes(texts, shingle_words)
        return to_bucket_keys(hashes, n_buckets), text_indices

    hot_keys = HotKeys.find(docs, tokenize, _HOT_COPIES)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            ids = chunk["doc_id"].to_numpy()
            tokens, text_indices = tokenize(chunk["text"])
            sizes = np.bincount(text_indices, minlength=len(ids))
            records = np.r_[tokens, -1 - sizes], np.r_[ids[text_indices], ids]
            bucket_ids = np.r_[
                hot_keys.buckets(tokens, ids[text_indices], n_buckets),
                assign_buckets(ids, n_buckets),
            ]
            yield pack_records(build_records(_OCCURRENCE_DTYPE, *records), bucket_ids)

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        occurrences = unpack_records(bucket, _OCCURRENCE_DTYPE)
        tokens, inverse, counts = np.unique(
            occurrences["token"], return_inverse=True, return_counts=True
        )
        counts[hot_keys.holds(tokens)] = max_frequency = np.iinfo(
            _FREQUENCY_DTYPE["frequency"]
        ).max
        counts[tokens < 0] = 0
        frequencies = np.minimum(counts, max_frequency)[inverse]
        occurrences = occurrences[frequencies != 1]
        frequencies = frequencies[frequencies != 1]
        records = build_records(
            _FREQUENCY_DTYPE, occurrences["token"], occurrences["doc_id"], frequencies
        )
        return pack_records_to_table(
            records, assign_buckets(occurrences["doc_id"], n_buckets)
        )

    def extract_prefixes(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, _FREQUENCY_DTYPE)
        records = records[
            np.lexsort((records["token"], records["frequency"], records["doc_id"]))
        ]
        bounds = find_run_boundaries(records["doc_id"])
        size_records = records[bounds[:-1]]
        sizes = -1 - size_records["token"]
        suffix_lengths = (
            np.maximum(sizes * threshold.numerator - 1, 0) // threshold.denominator
        )
        lengths = np.maximum(np.diff(bounds) - 1 - suffix_lengths, 0)
        shared = records[concat_ranges(bounds[:-1] + 1, lengths)]
        offsets = sizes_to_offsets(lengths)
        commonness = np.bincount(
            offsets_to_segment_ids(offsets),
            1 - 1 / shared["frequency"],
            len(size_records),
        )
        rarities = 1 - commonness / np.maximum(sizes - suffix_lengths, 1)
        prefixes = to_list_array(shared["token"].copy(), offsets)
        ids = size_records["doc_id"].copy()
        return pa.table(
            {"doc_id": ids, "size": sizes, "prefix": prefixes, "rarity": rarities}
        )

    return (
        docs.mapInArrow(emit_occurrences, BLOCK_SCHEMA)
        .transform(deliver, n_buckets)
        .groupBy("bucket")
        .applyInArrow(count_frequencies, BLOCK_SCHEMA)
        .transform(deliver, n_buckets)
        .groupBy("bucket")
        .applyInArrow(
            extract_prefixes,
            "doc_id long, size long, prefix array<long>, rarity double",
        )
    )
