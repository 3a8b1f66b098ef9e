"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

The model uses the Chinese restaurant process (CRP) representation. Each context word has a
restaurant whose customers are the tokens that follow it. Their tables are the customers of one
shared parent (unigram) restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word. Nothing is pruned: every training unigram and bigram is in the model.

Each Gibbs iteration resamples the context table counts given the parent, then the parent given
those counts. Token probabilities are averaged over the samples drawn after burn-in.

Bigrams are bucketed by context, and frequent contexts are salted by the following word to reduce
skew. A fixed number of the most frequent words (the *head*) is sent to every task. Each bucket
requests any other (*rare*) word from the bucket that stores it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. That
token is also the context of a text's first word. Words are identified by a 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import iter_chunks, offsets_to_segment_ids, split_words
from holdfast.llm.blocks import (
    BLOCK_SCHEMA,
    TAGGED_BLOCK_SCHEMA,
    combine_tagged_outputs,
    choose_bucket_count,
    assign_buckets,
    apply_by_bucket,
    deliver,
    pack_records,
    pack_records_to_table,
    build_records,
    materialize_tagged_outputs,
    unpack_records,
)
from holdfast.llm.corpus import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    deduplicate_by_id,
    settle,
    count_text_bytes,
)
from holdfast.llm.seating import PitmanYorPrior
from holdfast.sources.scratch import checkpoint, short_lived

HEAD_WORDS = 1 << 18
BUCKET_TOKENS = 600_000
# Score the buckets in this many passes to limit how much shuffle data is on disk at once.
SCORING_PASSES = 2

_BYTES_PER_TOKEN = 6
# Process text in slices of this size to keep temporary arrays small.
_SLICE_BYTES = 512 << 10
# Score each bucket in this many sub-buckets, for the same reason. Must be a power of two.
_NUM_SUB_BUCKETS = 4
_END_HASH = 0
_PAIR_DTYPE = np.dtype([("context", "<i8"), ("word", "<i8"), ("count", "<i8")])
_COUNT_DTYPE = np.dtype([("word", "<i8"), ("count", "<i8")])
_LOAD_DTYPE = np.dtype("<i8")
_REQUEST_DTYPE = np.dtype([("word", "<i8"), ("asker", "<i8")])
# Customers minus tables, with the word as the target ("eating") and as the context ("visiting").
_SEATING_COUNTS_DTYPE = np.dtype(
    [("word", "<i8"), ("eating", "<i8"), ("visiting", "<i8")]
)
_TOKEN_DTYPE = np.dtype([("context", "<i8"), ("word", "<i8"), ("doc_id", "<i8")])
_PARTIAL_SCORE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("n_tokens", "<i4"),
        ("n_known", "<i4"),
        ("base_score", "<f8"),
        ("score", "<f4"),
    ]
)


@dataclass(frozen=True)
class GibbsConfig:
    """Gibbs sampler settings.

    Attributes:
        burn_in: Number of initial iterations to discard.
        samples: Number of iterations after burn-in whose predictions are averaged.
        sweeps: Number of times each table count is resampled per iteration.
    """

    prior: PitmanYorPrior = PitmanYorPrior()
    burn_in: int = 1
    samples: int = 3
    sweeps: int = 4
    seed: int = 42

    @property
    def dish(self) -> np.dtype:
        """Record dtype for a repeated bigram.

        ``visitors`` is the context's customer count in this bucket, and ``tables`` is the bigram's
        table count per sample.
        """
        return np.dtype(
            [
                *_PAIR_DTYPE.descr,
                ("visitors", "<i8"),
                ("tables", "<i8", (self.samples,)),
            ]
        )

    @property
    def word(self) -> np.dtype:
        """Record dtype for a word, its sampled weight and its per-sample counts.

        ``customers`` and ``tables`` are its counts in the parent restaurant, and ``hosted`` is the
        table count of its own context restaurant.
        """
        sample_fields = [
            (name, "<i8", (self.samples,)) for name in ("customers", "tables", "hosted")
        ]
        return np.dtype([*_COUNT_DTYPE.descr, ("weight", "<f4"), *sample_fields])


@dataclass(frozen=True)
class _BucketLayout:
    """Bucket assignment for words and bigrams.

    Head words are encoded as their frequency rank, and all other words as their negative hash.

    Attributes:
        head: Hashes of the most frequent words.
        spreads: Number of buckets each head context is salted across, plus a trailing 1 for all
            other contexts.
    """

    buckets: int
    head: pd.Index
    spreads: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.head.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context code, word code and document index of each token."""
        hashes, doc_idx = _hash_tokens(texts)
        words = self.codes(hashes)
        return np.roll(words, 1), words, doc_idx

    def pair_buckets(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        salt = assign_buckets(words, self.spreads[np.maximum(contexts, -1)])
        return (assign_buckets(contexts, self.buckets) + salt) % self.buckets

    def by_word(self, records: np.ndarray) -> pa.Table:
        return pack_records_to_table(
            records, assign_buckets(records["word"], self.buckets)
        )

    def by_document(self, records: np.ndarray) -> pa.Table:
        return pack_records_to_table(
            records, assign_buckets(records["doc_id"], self.buckets)
        )

    def requests(self, words: np.ndarray, requesters: np.ndarray) -> pa.Table:
        """Build lookup requests for rare words, deduplicated per requesting bucket."""
        unique_requests = _count_pairs(requesters[words < 0], words[words < 0])
        return self.by_word(
            build_records(
                _REQUEST_DTYPE, unique_requests["word"], unique_requests["context"]
            )
        )


@dataclass(frozen=True)
class _Head:
    """Records of the most frequent words, ordered by rank. Each task unpacks fields lazily."""

    dtype: np.dtype
    packed: dict[str, pa.Table]
    unpacked: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, words: np.ndarray) -> "_Head":
        order, packed = np.argsort(words["word"]), {}
        for name in words.dtype.names:
            field_dtype = np.dtype([(name, words.dtype[name])])
            packed[name] = pack_records_to_table(
                build_records(field_dtype, words[name][order]), 0
            )
        return cls(words.dtype, packed)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.unpacked:
            field_dtype = np.dtype([(name, self.dtype[name])])
            self.unpacked[name] = unpack_records(self.packed[name], field_dtype)[name]
        return self.unpacked[name]


@dataclass(frozen=True)
class _SharedModel:
    """Model state sent to every task, and the per-bucket operations that use it.

    Attributes:
        customers: Total customer count of the parent restaurant, per sample.
        tables: Total table count of the parent restaurant, per sample.
    """

    gibbs: GibbsConfig
    layout: _BucketLayout
    n_tokens: int
    n_words: int
    head: _Head
    customers: np.ndarray
    tables: np.ndarray
    round: int = 0

    def look_up(
        self, codes: np.ndarray, rare_words: np.ndarray, *field_names: str
    ) -> dict[str, np.ndarray]:
        """Look up fields by word code in the head or ``rare_words``. Unknown words get zeros."""
        head_idx = np.flatnonzero(codes >= 0)
        rare_idx = np.flatnonzero(codes < 0)
        positions = pd.Index(rare_words["word"]).get_indexer(codes[rare_idx])
        known_idx = rare_idx[positions >= 0]
        positions = positions[positions >= 0]
        fields = {
            name: np.zeros(len(codes), rare_words.dtype[name]) for name in field_names
        }
        for name, values in fields.items():
            values[head_idx] = self.head[name].take(codes[head_idx], axis=0)
            values[known_idx] = rare_words[name][positions]
        return fields

    def unigram_log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1)))

    def reseat_contexts(
        self, bucket: int, repeated_pairs: pa.Table, rare_words: pa.Table
    ) -> pa.Table:
        """Resample table counts for repeated bigrams; return them with per-word count updates."""
        repeated_pairs = unpack_records(repeated_pairs, self.gibbs.dish)
        rare_words = unpack_records(rare_words, self.gibbs.word)
        contexts, context_idx = _unique_with_inverse(repeated_pairs["context"])
        prev_tables = repeated_pairs["tables"][:, -1]
        in_head = contexts >= 0
        context_tables = np.zeros(len(contexts), np.int64)
        context_tables[context_idx] = repeated_pairs["visitors"]
        context_tables -= _sum_by_group(
            context_idx, repeated_pairs["count"] - prev_tables, len(contexts)
        )
        context_tables[in_head] = self.head["hosted"][contexts[in_head], -1]

        word_codes, word_idx = _unique_with_inverse(repeated_pairs["word"])
        parent_probs = (
            self.look_up(word_codes, rare_words, "weight")["weight"][word_idx]
            / self.customers[-1]
        )
        tables = self.gibbs.prior.reseat(
            context_idx,
            repeated_pairs["count"],
            prev_tables,
            context_tables,
            parent_probs,
            *self._draws(bucket, level=1),
        )
        _append_sample(repeated_pairs["tables"], tables)

        table_reuses = repeated_pairs["count"] - tables
        word_updates = build_records(
            _SEATING_COUNTS_DTYPE,
            word_codes,
            _sum_by_group(word_idx, table_reuses, len(word_codes)),
            0,
        )
        context_updates = build_records(
            _SEATING_COUNTS_DTYPE,
            contexts,
            0,
            _sum_by_group(context_idx, table_reuses, len(contexts)),
        )
        updates = self.layout.by_word(
            np.concatenate([word_updates, context_updates[in_head]])
        )
        return combine_tagged_outputs(
            pack_records_to_table(repeated_pairs, bucket), updates
        )

    def reseat_parent(
        self, bucket: int, words: pa.Table, updates: pa.Table
    ) -> pa.Table:
        """Resample parent table counts; return all words, the head subset and the bucket totals."""
        words = unpack_records(words, self.gibbs.word)
        updates = unpack_records(updates, _SEATING_COUNTS_DTYPE)
        words = words.take(np.argsort(words["word"]))
        word_idx = np.searchsorted(words["word"], updates["word"])
        customers = words["count"] - _sum_by_group(
            word_idx, updates["eating"], len(words)
        )
        sweeps, rng = self._draws(bucket, level=0)
        tables = self.gibbs.prior.reseat(
            np.zeros(len(words), int),
            customers,
            words["tables"][:, -1],
            self.tables[-1:],
            1 / (self.n_words + 1),
            sweeps,
            rng,
        )
        _append_sample(words["customers"], customers)
        _append_sample(words["tables"], tables)
        context_tables = words["count"] - _sum_by_group(
            word_idx, updates["visiting"], len(words)
        )
        _append_sample(words["hosted"], context_tables)
        expected_counts = self._parent_chances(words, -1) * self.customers[-1]
        words["weight"] = rng.gamma(expected_counts)

        totals = np.zeros(1, words.dtype)
        totals["customers"], totals["tables"] = words["customers"].sum(0), words[
            "tables"
        ].sum(0)
        results = words, words[words["word"] >= 0], totals
        return combine_tagged_outputs(
            *[pack_records_to_table(records, bucket) for records in results]
        )

    def answer(self, _: int, words: pa.Table, requests: pa.Table) -> pa.Table:
        """Route word records to the buckets that requested them, skipping unknown words."""
        words = unpack_records(words, self.gibbs.word)
        requests = unpack_records(requests, _REQUEST_DTYPE)
        unique_requests = _count_pairs(requests["asker"], requests["word"])
        word_idx = pd.Index(words["word"]).get_indexer(unique_requests["word"])
        return pack_records_to_table(
            words.take(word_idx[word_idx >= 0]),
            unique_requests["context"][word_idx >= 0],
        )

    def score(
        self,
        _: int,
        tokens: pa.Table,
        singletons: pa.Table,
        repeated_pairs: pa.Table,
        rare_words: pa.Table,
    ) -> pa.Table:
        """Compute this bucket's partial scores for each document.

        Unigram sums cover rare words only, because ``_prescan_tokens`` already sums the head words.
        """
        tokens = unpack_records(tokens, _TOKEN_DTYPE)
        singletons = unpack_records(singletons, _PAIR_DTYPE)
        repeated_pairs = unpack_records(repeated_pairs, self.gibbs.dish)
        rare_words = unpack_records(rare_words, self.gibbs.word)
        probs = np.empty(len(tokens))
        counts = np.empty(len(tokens), np.int64)
        for token_idx, singleton_idx, repeated_idx in zip(
            *map(_iter_sub_buckets, (tokens, singletons, repeated_pairs))
        ):
            sub_bucket = (
                tokens.take(token_idx),
                singletons.take(singleton_idx),
                repeated_pairs.take(repeated_idx),
            )
            probs[token_idx], counts[token_idx] = self._predict(*sub_bucket, rare_words)

        doc_ids, doc_idx = np.unique(tokens["doc_id"], return_inverse=True)
        scores = np.bincount(doc_idx, np.log10(probs, out=probs))
        rare_idx = np.flatnonzero(tokens["word"] < 0)
        unigram_sums = self.unigram_sums(
            doc_idx[rare_idx], counts[rare_idx], len(doc_ids)
        )
        return self.layout.by_document(
            build_records(_PARTIAL_SCORE_DTYPE, doc_ids, *unigram_sums, scores)
        )

    def unigram_sums(
        self, doc_idx: np.ndarray, counts: np.ndarray, n_docs: int
    ) -> list[np.ndarray]:
        """Sum tokens, known tokens and base score per document, given each token's training count."""
        terms = None, counts > 0, self.unigram_log10(counts)
        return [np.bincount(doc_idx, weights, n_docs) for weights in terms]

    def _predict(
        self,
        tokens: np.ndarray,
        singletons: np.ndarray,
        repeated_pairs: np.ndarray,
        rare_words: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability and training count.

        The input must include all of this bucket's bigrams for the tokens' contexts.
        """
        n_repeated = len(repeated_pairs)
        n_pairs = len(repeated_pairs) + len(singletons)
        (contexts, context_idx), (word_codes, word_idx) = (
            _unique_with_inverse(
                np.concatenate([repeated_pairs[name], singletons[name], tokens[name]])
            )
            for name in ("context", "word")
        )
        words = self.look_up(word_codes, rare_words, "count", "customers", "tables")
        keys = context_idx * len(word_codes) + word_idx
        pair_idx = pd.Index(keys[:n_pairs]).get_indexer(keys[n_pairs:])

        # Probabilities are computed per bigram. Append the unseen bigrams with a count of zero.
        unseen_idx = np.flatnonzero(pair_idx < 0)
        pair_idx[unseen_idx] = n_pairs + np.arange(len(unseen_idx))
        context_idx = np.append(
            context_idx[:n_pairs], context_idx[n_pairs + unseen_idx]
        )
        word_idx = np.append(word_idx[:n_pairs], word_idx[n_pairs + unseen_idx])
        counts = np.concatenate(
            [repeated_pairs["count"], singletons["count"], np.zeros_like(unseen_idx)]
        )

        context_counts = _sum_by_group(context_idx, counts, len(contexts))
        in_head = contexts >= 0
        context_counts[in_head] = self.head["count"][contexts[in_head]]
        probs = np.zeros(len(counts))
        tables = counts.copy()
        for sample in range(self.gibbs.samples):
            tables[:n_repeated] = repeated_pairs["tables"][:, sample]
            table_reuses = counts[:n_repeated] - tables[:n_repeated]
            context_tables = context_counts - _sum_by_group(
                context_idx[:n_repeated], table_reuses, len(contexts)
            )
            context_tables[in_head] = self.head["hosted"][contexts[in_head], sample]
            parent_probs = self._parent_chances(words, sample)[word_idx]
            probs += self.gibbs.prior.predictive(
                counts,
                tables,
                context_counts[context_idx],
                context_tables[context_idx],
                parent_probs,
            )
        return (probs / self.gibbs.samples)[pair_idx], words["count"][
            word_idx[pair_idx]
        ]

    def _parent_chances(self, words: np.ndarray | dict, sample: int) -> np.ndarray:
        word_counts = words["customers"][:, sample], words["tables"][:, sample]
        totals = self.customers[sample], self.tables[sample]
        return self.gibbs.prior.predictive(
            *word_counts, *totals, 1 / (self.n_words + 1)
        )

    def _draws(self, bucket: int, level: int) -> tuple[int, np.random.Generator]:
        """Return the sweep count and an RNG seeded so that task retries are deterministic."""
        seed = [self.gibbs.seed, self.round, level, bucket]
        return self.gibbs.sweeps, np.random.default_rng(seed)


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: three DataFrames of packed record blocks, plus shared state of bounded size.

    Attributes:
        words: Word records of the parent (unigram) restaurant.
        singles: Singleton bigrams, which occur once and so always have one table.
        dishes: Repeated bigrams with their sampled table counts.
    """

    shared: _SharedModel
    words: DataFrame
    singles: DataFrame
    dishes: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        gibbs: GibbsConfig = GibbsConfig(),
        head_words: int = HEAD_WORDS,
        bucket_tokens: int = BUCKET_TOKENS,
    ) -> "PitmanYorModel":
        """Count n-grams and run the Gibbs sampler. An empty corpus gives every token probability 1.

        ``head_words`` and ``bucket_tokens`` control how work is partitioned, not what is learned.
        """
        limit_arrow_batch_size(docs.sparkSession)
        with short_lived(docs.sparkSession):
            docs = deduplicate_by_id(docs).select("text")
            shared, words = _count_words(docs, gibbs, head_words, bucket_tokens)
            singletons, repeated_pairs, requests = _count_all_pairs(docs, shared)
            for iteration in range(gibbs.burn_in + gibbs.samples):
                rare_words = _lookup_rare_words(shared, words, requests)
                resampled = apply_by_bucket(
                    shared.reseat_contexts,
                    TAGGED_BLOCK_SCHEMA,
                    repeated_pairs,
                    rare_words,
                )
                repeated_pairs, updates = materialize_tagged_outputs(resampled, 2)
                updates = deliver(updates, shared.layout.buckets)
                resampled = apply_by_bucket(
                    shared.reseat_parent, TAGGED_BLOCK_SCHEMA, words, updates
                )
                words, head, totals = materialize_tagged_outputs(resampled, 3)
                totals = unpack_records(totals.toArrow(), gibbs.word)
                shared = replace(
                    shared,
                    head=_Head.of(unpack_records(head.toArrow(), gibbs.word)),
                    customers=totals["customers"].sum(axis=0),
                    tables=totals["tables"].sum(axis=0),
                    round=iteration + 1,
                )
            return cls(
                shared,
                checkpoint(words),
                checkpoint(singletons),
                checkpoint(repeated_pairs),
            )

    def score(self, docs: DataFrame, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
        """Score documents. A null or empty text counts as a single end-of-text token.

        Returns:
            A DataFrame with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
            ``base_score`` (unigram log10 probability with add-0.1 smoothing), ``score`` (log10
            probability under the model) and ``perplexity``.
        """
        docs = deduplicate_by_id(docs)
        shared = self.shared
        n_buckets = self.shared.layout.buckets
        requests, partial_scores, bucket_sizes = _prescan_tokens(docs, shared)
        rare_words = settle(_lookup_rare_words(shared, self.words, requests))

        def compute_replica_count(bucket: int, token_counts: pa.Table) -> pa.Table:
            n_tokens = unpack_records(token_counts, _LOAD_DTYPE).sum()
            return pa.table(
                {"bucket": [bucket], "copies": [round(n_tokens / bucket_tokens)]}
            )

        # A very frequent bigram can skew a bucket, so split its tokens across several replicas.
        replica_counts = apply_by_bucket(
            compute_replica_count, "bucket long, copies long", bucket_sizes
        )
        skewed_buckets = settle(replica_counts.where("copies > 1"))

        def replicate_for_pass(df: DataFrame, pass_idx: int) -> DataFrame:
            pass_df = df.where(F.col("bucket") % SCORING_PASSES == pass_idx)
            joined_df = pass_df.join(skewed_buckets, "bucket", "left")
            last_replica_id = (
                F.col("bucket") + (F.coalesce("copies", F.lit(1)) - 1) * n_buckets
            )
            replica_ids = F.sequence("bucket", last_replica_id, F.lit(n_buckets))
            return joined_df.withColumn("bucket", F.explode(replica_ids)).drop("copies")

        for pass_idx in range(SCORING_PASSES):
            tokens = _partition_tokens(
                docs, shared.layout, skewed_buckets.toArrow(), pass_idx
            )
            model_dfs = [
                replicate_for_pass(df, pass_idx)
                for df in (self.singles, self.dishes, rare_words)
            ]
            pass_scores = deliver(
                apply_by_bucket(shared.score, BLOCK_SCHEMA, tokens, *model_dfs),
                n_buckets,
            )
            partial_scores = partial_scores.unionByName(settle(pass_scores))
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        doc_scores = apply_by_bucket(_sum_partial_scores, schema, partial_scores)
        return doc_scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash (always negative) and document index."""
    words = split_words(texts)
    hashes = np.insert(words.hashes(), words.offsets[1:], _END_HASH) | np.uint64(
        1 << 63
    )
    return hashes.view(np.int64), offsets_to_segment_ids(
        words.offsets + np.arange(len(words.offsets))
    )


def _map_slices(func: Callable[[pa.RecordBatch], tuple], chunk: pa.RecordBatch) -> list:
    """Apply ``func`` to each slice of a chunk and concatenate the corresponding output arrays."""
    results = [func(batch) for batch in iter_chunks([chunk], _SLICE_BYTES)]
    return [np.concatenate(parts) for parts in zip(*results)]


def _iter_sub_buckets(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the record indices of each sub-bucket, partitioning by context."""
    sub_buckets = records["context"].astype(np.uint8) & (_NUM_SUB_BUCKETS - 1)
    return (
        np.flatnonzero(sub_buckets == sub_bucket)
        for sub_bucket in range(_NUM_SUB_BUCKETS)
    )


def _sum_by_group(
    group_idx: np.ndarray, values: np.ndarray | int, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_idx, values)
    return totals


def _unique_with_inverse(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique codes and their inverse indices.

    Only hashes need sorting. Ranks and bucket IDs are small enough to index a boolean lookup array.
    """
    rare_idx = np.flatnonzero(codes < 0)
    hashes, rare_slots = np.unique(codes[rare_idx], return_inverse=True)
    slots = codes + len(hashes)
    slots[rare_idx] = rare_slots
    is_used = np.zeros(slots.max(initial=0) + 1, bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    slot_to_idx = np.empty(len(is_used), np.int64)
    slot_to_idx[used_slots] = np.arange(len(used_slots))
    return (
        np.append(hashes, used_slots[len(hashes) :] - len(hashes)),
        slot_to_idx[slots],
    )


def _append_sample(samples: np.ndarray, new_sample: np.ndarray) -> None:
    samples[:] = np.column_stack([samples[:, 1:], new_sample])


def _count_pairs(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the sorted distinct pairs with their total counts. ``counts`` defaults to 1 per row."""
    contexts, keys = _unique_with_inverse(contexts)
    words, word_idx = _unique_with_inverse(words)
    keys <<= 32
    keys |= word_idx
    unique_keys, totals = np.unique(keys, return_counts=True)
    if counts is not None:
        weighted_idx = np.flatnonzero(counts != 1)
        np.add.at(
            totals,
            np.searchsorted(unique_keys, keys[weighted_idx]),
            counts[weighted_idx] - 1,
        )
    return build_records(
        _PAIR_DTYPE,
        contexts[unique_keys >> 32],
        words[unique_keys & 0xFFFFFFFF],
        totals,
    )


def _count_words(
    docs: DataFrame, gibbs: GibbsConfig, head_words: int, bucket_tokens: int
) -> tuple[_SharedModel, DataFrame]:
    """Build the vocabulary, starting with a context table per token and a parent table per word."""
    estimated_tokens = count_text_bytes(docs) / _BYTES_PER_TOKEN
    n_initial_buckets = choose_bucket_count(
        docs.sparkSession, estimated_tokens, bucket_tokens
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            [hashes] = _map_slices(lambda batch: _hash_tokens(batch["text"])[:1], chunk)
            hashes, counts = np.unique(hashes, return_counts=True)
            yield pack_records(
                build_records(_COUNT_DTYPE, hashes, counts),
                assign_buckets(hashes, n_initial_buckets),
            )

    def merge_counts(_: int, partial_counts: pa.Table) -> pa.Table:
        partial_counts = unpack_records(partial_counts, _COUNT_DTYPE)
        word_idx, hashes = pd.factorize(partial_counts["word"])
        return pa.table(
            {
                "hash": hashes,
                "count": _sum_by_group(word_idx, partial_counts["count"], len(hashes)),
            }
        )

    partial_counts = deliver(
        docs.mapInArrow(count_partition, BLOCK_SCHEMA), n_initial_buckets
    )
    word_counts = settle(
        apply_by_bucket(merge_counts, "hash long, count long", partial_counts)
    )
    [(n_words, n_tokens)] = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).collect()
    top_words = word_counts.orderBy(F.desc("count"), "hash").limit(head_words).toArrow()
    salt_counts = np.append(
        np.ceil(8 * top_words["count"].to_numpy() / bucket_tokens), 1
    ).astype(np.int64)
    n_buckets = max(n_initial_buckets, math.ceil(n_tokens / bucket_tokens))
    layout = _BucketLayout(
        n_buckets, pd.Index(top_words["hash"].to_numpy()), salt_counts
    )

    def init_word_records(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        codes = layout.codes(batch["hash"].to_numpy())
        counts = batch["count"].to_numpy()
        return build_records(
            gibbs.word, codes, counts, counts, counts[:, None], 1, counts[:, None]
        )

    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from layout.by_word(init_word_records(batch)).to_batches()

    totals = np.full(gibbs.samples, n_tokens), np.full(gibbs.samples, n_words)
    shared = _SharedModel(
        gibbs,
        layout,
        n_tokens,
        n_words,
        _Head.of(init_word_records(top_words)),
        *totals,
    )
    return shared, settle(
        deliver(word_counts.mapInArrow(init_partition, BLOCK_SCHEMA), layout.buckets)
    )


def _count_all_pairs(docs: DataFrame, shared: _SharedModel) -> list[DataFrame]:
    """Return singleton bigrams, repeated bigrams and rare-word lookup requests for the latter."""
    layout = shared.layout
    repeated_dtype = shared.gibbs.dish

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            pairs = _count_pairs(
                *_map_slices(lambda batch: layout.pairs(batch["text"])[:2], chunk)
            )
            yield pack_records(
                pairs, layout.pair_buckets(pairs["context"], pairs["word"])
            )

    def merge_counts(bucket: int, partial_counts: pa.Table) -> pa.Table:
        partial_counts = unpack_records(partial_counts, _PAIR_DTYPE)
        pairs = _count_pairs(
            partial_counts["context"], partial_counts["word"], partial_counts["count"]
        )
        contexts, context_idx = _unique_with_inverse(pairs["context"])
        context_counts = _sum_by_group(context_idx, pairs["count"], len(contexts))[
            context_idx
        ]
        is_repeated = pairs["count"] > 1
        context, word, count = (pairs[name][is_repeated] for name in _PAIR_DTYPE.names)
        repeated_pairs = build_records(
            repeated_dtype,
            context,
            word,
            count,
            context_counts[is_repeated],
            count[:, None],
        )
        return combine_tagged_outputs(
            pack_records_to_table(pairs[~is_repeated], bucket),
            pack_records_to_table(repeated_pairs, bucket),
            layout.requests(word, np.full(len(word), bucket)),
        )

    partial_counts = deliver(
        docs.mapInArrow(count_partition, BLOCK_SCHEMA), layout.buckets
    )
    singletons, repeated_pairs, requests = materialize_tagged_outputs(
        apply_by_bucket(merge_counts, TAGGED_BLOCK_SCHEMA, partial_counts), 3
    )
    return [singletons, repeated_pairs, deliver(requests, layout.buckets)]


def _lookup_rare_words(
    shared: _SharedModel, words: DataFrame, requests: DataFrame
) -> DataFrame:
    return deliver(
        apply_by_bucket(shared.answer, BLOCK_SCHEMA, words, requests),
        shared.layout.buckets,
    )


def _prescan_tokens(docs: DataFrame, shared: _SharedModel) -> list[DataFrame]:
    """Return rare-word lookup requests, unigram sums for head words and token counts per bucket."""
    layout = shared.layout

    def summarize_slice(batch: pa.RecordBatch) -> tuple:
        contexts, words, doc_idx = layout.pairs(batch["text"])
        buckets = layout.pair_buckets(contexts, words)
        in_head = words >= 0
        sums = shared.unigram_sums(
            doc_idx[in_head], shared.head["count"][words[in_head]], len(batch)
        )
        return (
            words[~in_head],
            buckets[~in_head],
            *np.unique(buckets, return_counts=True),
            *sums,
        )

    def prescan_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            rare_codes, requesters, buckets, token_counts, *sums = _map_slices(
                summarize_slice, chunk
            )
            yield from combine_tagged_outputs(
                layout.requests(rare_codes, requesters),
                layout.by_document(
                    build_records(
                        _PARTIAL_SCORE_DTYPE, chunk["doc_id"].to_numpy(), *sums, 0
                    )
                ),
                pack_records_to_table(token_counts, buckets),
            ).to_batches()

    outputs = materialize_tagged_outputs(
        docs.mapInArrow(prescan_partition, TAGGED_BLOCK_SCHEMA), 3
    )
    return [deliver(df, layout.buckets) for df in outputs]


def _partition_tokens(
    docs: DataFrame, layout: _BucketLayout, skewed_buckets: pa.Table, pass_idx: int
) -> DataFrame:
    skewed_ids = pd.Index(skewed_buckets["bucket"].to_numpy())
    replica_counts = np.append(skewed_buckets["copies"].to_numpy(), 1)

    def select_pass_tokens(batch: pa.RecordBatch) -> tuple:
        contexts, words, doc_idx = layout.pairs(batch["text"])
        buckets = layout.pair_buckets(contexts, words)
        token_idx = np.flatnonzero(buckets % SCORING_PASSES == pass_idx)
        doc_ids = batch["doc_id"].to_numpy()[doc_idx[token_idx]]
        buckets = buckets[token_idx]
        buckets += layout.buckets * assign_buckets(
            doc_ids, replica_counts[skewed_ids.get_indexer(buckets)]
        )
        return contexts[token_idx], words[token_idx], doc_ids, buckets

    def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            contexts, words, doc_ids, buckets = _map_slices(select_pass_tokens, chunk)
            # Group the 64-bit hash codes together for better compression.
            order = np.argsort(
                (contexts < 0) * np.uint8(2) + (words < 0), kind="stable"
            )
            tokens = build_records(
                _TOKEN_DTYPE, contexts[order], words[order], doc_ids[order]
            )
            yield pack_records(tokens, buckets[order])

    return deliver(
        docs.mapInArrow(pack_tokens, BLOCK_SCHEMA),
        layout.buckets * int(replica_counts.max()),
    )


def _sum_partial_scores(_: int, shares: pa.Table) -> pa.Table:
    shares = unpack_records(shares, _PARTIAL_SCORE_DTYPE)
    doc_idx, doc_ids = pd.factorize(shares["doc_id"])
    counts = {
        name: _sum_by_group(doc_idx, shares[name], len(doc_ids))
        for name in ("n_tokens", "n_known")
    }
    scores = {
        name: np.bincount(doc_idx, shares[name]) for name in ("base_score", "score")
    }
    return pa.table({"doc_id": doc_ids, **counts, **scores})
