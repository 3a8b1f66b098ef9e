"""Exact substring deduplication across documents, using sharded suffix arrays.

A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a document
with a smaller id. Matching uses the original input and ignores repeats within a single document.

1. **Sharding.** Each substring has an anchor (its minimizer: the n-gram with the smallest hash), so
   equal substrings have equal anchors. Text is partitioned by ``home``, the document section where
   its anchor first occurs, which co-locates copies of a passage with the original without
   fragmenting them. Text whose anchors occur in no other document cannot repeat and is skipped.
2. **Suffix arrays.** In each shard, a suffix array and its LCP array group equal substrings.
3. **Merging.** A skewed ``home`` key is salted across several shards. Each shard's deduplicated
   substrings form a sorted run, and the runs are merged by binary search, first within a task and
   then across tasks. This keeps task load independent of how often a passage is duplicated.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    iter_chunks,
    flatten_bytes,
    mix64,
    sliding_uint64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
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
from holdfast.llm.corpus import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    deduplicate_by_id,
    settle,
    count_text_bytes,
)
from holdfast.llm.suffix_arrays import (
    SortedRun,
    RunMerger,
    build_lcp_array,
    build_suffix_array,
)

MIN_BYTES = 50
SHARD_BYTES = 256 << 10

_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASHING_WINDOW = 1 << 16
_HOT_COPIES = 2000
# Home sections and candidate spans end at multiples of this, bounding their size in long documents.
_SECTION_BYTES = 1 << 14
_MAX_BUFFERED_STRINGS = 1 << 18

_ANCHOR_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("count", "<i4")]
)
_START_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("count", "<i4")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept binary"

_Occurrences = tuple[np.ndarray, np.ndarray]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove passages from each document that also occur in a document with a smaller id.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (byte offsets, end
        exclusive) and the ``kept`` bytes. A span may split a multi-byte character. Null text is
        treated as empty, and text shorter than ``min_bytes`` is always left unchanged.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    limit_arrow_batch_size(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    buckets = choose_bucket_count(
        docs.sparkSession, count_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )
    candidate_spans = _assign_shards(
        settle(_find_candidate_spans(docs, min_bytes, buckets)), shard_bytes
    )

    spans_by_doc = candidate_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size", "home", "shard", "is_split")).alias(
            "stretches"
        )
    )
    span_text = F.substring("text", F.col("start") + 1, F.col("size"))
    sharded = (
        docs.join(settle(spans_by_doc), "doc_id")
        .select("doc_id", F.col("text").cast("binary"), F.inline("stretches"))
        .select("doc_id", "start", "home", "shard", "is_split", span_text.alias("text"))
        .repartition("home", "shard")
        .sortWithinPartitions("is_split", "home", "shard")
    )
    finder = _RepeatFinder(min_bytes, shard_bytes, buckets)
    duplicates = (
        sharded.mapInArrow(finder.within_shards, BLOCK_SCHEMA)
        .transform(deliver, buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(finder.across_shards, "doc_id long, start int, count int")
    )
    end = (F.col("start") + F.col("count") + min_bytes - 1).alias("end")
    cuts = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", end)).alias("cuts")
    )
    return docs.join(settle(cuts), "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _find_anchors(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return the hash, text index, start and count of each run of substrings sharing an anchor."""
    data, offsets = flatten_bytes(texts)
    anchor_bytes = max(8, min_bytes * 9 // 16)
    n_candidates = min_bytes - anchor_bytes + 1
    n_starts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    n_sections = -(-n_starts // _SECTION_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.repeat(offsets[:-1], n_sections)
        + _SECTION_BYTES * concat_ranges(0, n_sections)
    ] = True
    is_boundary[offsets[:-1] + n_starts] = True

    anchors = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - min_bytes + 1, _HASHING_WINDOW):
        word_hashes = mix64(
            sliding_uint64(data[start : start + _HASHING_WINDOW + min_bytes - 1])
        )
        hashes = word_hashes[anchor_bytes - 8 : len(word_hashes) - 7].copy()
        for offset in range(0, anchor_bytes - 8, 8):
            hashes *= 0x9E3779B97F4A7C15
            hashes += word_hashes[offset : offset + len(hashes)]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + len(hashes)] = hashes

    is_boundary[1:] |= anchors[1:] != anchors[:-1]
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    starts = bounds[:-1] - offsets[rows]
    in_bounds = starts < n_starts[rows]
    return (
        mix64(anchors[bounds[:-1][in_bounds]]),
        rows[in_bounds],
        starts[in_bounds],
        np.diff(bounds)[in_bounds],
    )


def _find_candidate_spans(docs: DataFrame, min_bytes: int, buckets: int) -> DataFrame:
    """Return the spans whose anchors occur in multiple documents, each with its ``home`` key."""

    def extract_anchors(texts: pa.Array) -> tuple[np.ndarray, ...]:
        hashes, *rest = _find_anchors(texts, min_bytes)
        return to_bucket_keys(hashes, buckets), *rest

    hot_keys = HotKeys.find(docs, extract_anchors, _HOT_COPIES)

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            keys, rows, starts, counts = extract_anchors(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            records = build_records(_ANCHOR_DTYPE, keys, doc_ids, starts, counts)
            yield pack_records(records, hot_keys.buckets(keys, doc_ids, buckets))

    def assign_home_keys(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, _ANCHOR_DTYPE)
        keys, anchor_ids = np.unique(records["key"], return_inverse=True)
        doc_ids = records["doc_id"].copy()
        section_keys = doc_ids + (records["start"] // _SECTION_BYTES).astype(
            np.int64
        ) * (1 << 44)
        is_shared = np.zeros(len(keys), bool)
        is_shared[
            anchor_ids[doc_ids != _min_by_group(doc_ids, anchor_ids)[anchor_ids]]
        ] = True
        # Hot anchors are salted across buckets, so use the sampled home key to stay consistent.
        home_keys = _min_by_group(section_keys, anchor_ids)
        is_hot = hot_keys.holds(keys)
        home_keys[is_hot] = hot_keys.holders[hot_keys.keys.get_indexer(keys[is_hot])]
        records["key"] = home_keys[anchor_ids]
        records = records[(is_shared | is_hot)[anchor_ids]]
        return pack_records_to_table(
            records, assign_buckets(records["doc_id"], buckets)
        )

    def merge_adjacent_spans(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, _ANCHOR_DTYPE)
        records = records[np.lexsort((records["start"], records["doc_id"]))]
        cumulative_gaps = (
            records["start"] + records["count"] - np.cumsum(records["count"])
        )
        sections = records["start"] // _SECTION_BYTES
        run_starts = find_run_boundaries(
            records["doc_id"], records["key"], cumulative_gaps, sections
        )[:-1]
        sizes = np.add.reduceat(records["count"], run_starts, dtype=np.int32) + (
            min_bytes - 1
        )
        columns = [records[name][run_starts] for name in ("doc_id", "key", "start")]
        return pa.table([*columns, sizes], ["doc_id", "home", "start", "size"])

    return (
        docs.mapInArrow(pack_anchors, BLOCK_SCHEMA)
        .transform(deliver, buckets)
        .groupBy("bucket")
        .applyInArrow(assign_home_keys, BLOCK_SCHEMA)
        .transform(deliver, buckets)
        .groupBy("bucket")
        .applyInArrow(
            merge_adjacent_spans, "doc_id long, home long, start int, size int"
        )
    )


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _assign_shards(spans: DataFrame, shard_bytes: int) -> DataFrame:
    shard_counts = spans.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("shards")
    )
    joined = spans.join(settle(shard_counts.where("shards > 1")), "home", "left")
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("shards", F.lit(1)))
    return joined.withColumns({"shard": shard, "is_split": F.col("shards").isNotNull()})


class _RepeatFinder:
    """Finds duplicate substrings in two stages: within shards, then across shards.

    The blocks shuffled between the stages hold either sorted runs, keyed by bucket id, or the start
    offsets of confirmed duplicates, keyed by a negative bucket id.
    """

    def __init__(self, min_bytes: int, shard_bytes: int, buckets: int) -> None:
        self.min_bytes = min_bytes
        self.shard_bytes = shard_bytes
        self.buckets = buckets
        self.entry = np.dtype(
            [("string", f"S{min_bytes}"), ("doc_id", "<i8"), ("start", "<i4")]
        )

    def within_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merger = RunMerger()
        for shard in self._shards(batches):
            duplicates, run = self._search(shard)
            yield self._pack_starts([duplicates, *merger.add(run)])
            if len(merger) > _MAX_BUFFERED_STRINGS:
                yield from self._hand_over(merger)
        yield from self._hand_over(merger)

    def across_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merger, current_bucket = RunMerger(), None
        for batch in batches:
            is_confirmed = pc.less(batch["bucket"], 0)
            runs = batch.filter(pc.invert(is_confirmed))
            duplicates = []
            for row, bucket in enumerate(runs["bucket"].to_pylist()):
                if bucket != current_bucket:
                    duplicates += merger.settle()
                    merger, current_bucket = RunMerger(), bucket
                block_duplicates, run = self._unpack_run(runs.slice(row, 1))
                duplicates += [block_duplicates, *merger.add(run)]
            yield _to_record_batch(
                unpack_records(batch.filter(is_confirmed), _START_RUN_DTYPE)
            )
            yield _to_record_batch(_run_length_encode(duplicates))
        yield _to_record_batch(_run_length_encode(merger.settle()))

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebatch sorted rows on shard boundaries, combining small shards into one batch."""
        buffered: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches, self.shard_bytes):
            last_start = find_run_boundaries(
                chunk["home"].to_numpy(), chunk["shard"].to_numpy()
            )[-2]
            if last_start or (
                buffered
                and any(buffered[-1][c][-1] != chunk[c][0] for c in ("home", "shard"))
            ):
                yield pa.concat_batches([*buffered, chunk.slice(0, last_start)])
                buffered = []
            buffered.append(chunk.slice(last_start))
        if buffered:
            yield pa.concat_batches(buffered)

    def _search(self, shard: pa.RecordBatch) -> tuple[_Occurrences, SortedRun]:
        """Return a shard's duplicates and a sorted run of the substrings to check across shards."""
        data, offsets = flatten_bytes(shard["text"])
        suffixes = build_suffix_array(data, offsets)
        is_first = (
            build_lcp_array(data, offsets, suffixes, self.min_bytes) < self.min_bytes
        )
        rows = offsets_to_segment_ids(offsets)[suffixes]
        in_bounds = suffixes + self.min_bytes <= offsets[rows + 1]
        suffixes = suffixes[in_bounds]
        rows = rows[in_bounds]
        is_first = is_first[in_bounds]

        doc_ids = shard["doc_id"].to_numpy()[rows]
        positions = (shard["start"].to_numpy() - offsets[:-1])[rows] + suffixes
        groups = np.cumsum(is_first) - 1
        is_duplicate = (
            doc_ids > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[groups]
        )

        needs_merge = (
            ~is_duplicate & shard["is_split"].to_numpy(zero_copy_only=False)[rows]
        )
        bounds = find_run_boundaries(groups[needs_merge])
        strings = sliding_window_view(data, self.min_bytes)[
            suffixes[needs_merge][bounds[:-1]]
        ]
        run = SortedRun(
            strings.reshape(-1).view(self.entry["string"]),
            doc_ids[needs_merge][bounds[:-1]],
            offsets_to_segment_ids(bounds),
            positions[needs_merge],
        )
        return (doc_ids[is_duplicate], positions[is_duplicate]), run

    def _hand_over(self, merger: RunMerger) -> Iterator[pa.RecordBatch]:
        """Flush the merger and hash-partition its run into buckets, preserving sort order."""
        yield self._pack_starts(merger.settle())
        for run in merger.take():
            words = sliding_uint64(run.strings.view(np.uint8))
            hashes = words[self.min_bytes - 8 :: self.min_bytes]
            for offset in range(0, self.min_bytes - 8, 8):
                hashes = mix64(hashes) + words[offset :: self.min_bytes]
            order = np.argsort(run.owners)
            string_ids = run.owners[order]
            columns = (
                run.strings[string_ids],
                run.firsts[string_ids],
                run.positions[order],
            )
            buckets = assign_buckets(hashes, self.buckets)[string_ids]
            yield pack_records(build_records(self.entry, *columns), buckets)

    def _unpack_run(self, block: pa.RecordBatch) -> tuple[_Occurrences, SortedRun]:
        """Return a block's duplicates and sorted run. Relayed blocks hold parts of several runs."""
        entries = unpack_records(block, self.entry)
        entries = entries[np.argsort(entries["string"], kind="stable")]
        bounds = find_run_boundaries(entries["string"])
        string_ids = offsets_to_segment_ids(bounds)
        min_doc_ids = np.minimum.reduceat(entries["doc_id"], bounds[:-1])
        is_original = entries["doc_id"] == min_doc_ids[string_ids]
        run = SortedRun(
            entries["string"][bounds[:-1]],
            min_doc_ids,
            string_ids[is_original],
            entries["start"][is_original],
        )
        return (entries["doc_id"][~is_original], entries["start"][~is_original]), run

    def _pack_starts(self, occurrences: Iterable[_Occurrences]) -> pa.RecordBatch:
        start_runs = _run_length_encode(occurrences)
        arbitrary_bucket = assign_buckets(
            start_runs["doc_id"].sum(keepdims=True), self.buckets
        )
        packed = pack_records(start_runs, arbitrary_bucket[0])
        return packed.set_column(0, "bucket", pc.bit_wise_not(packed["bucket"]))


def _run_length_encode(occurrences: Iterable[_Occurrences]) -> np.ndarray:
    """Encode occurrences as runs of consecutive start offsets within each document."""
    empty = np.empty(0, np.int64)
    doc_ids, positions = map(np.concatenate, zip((empty, empty), *occurrences))
    order = np.lexsort((positions, doc_ids))
    doc_ids = doc_ids[order]
    positions = positions[order]
    bounds = find_run_boundaries(doc_ids, positions - np.arange(len(doc_ids)))
    return build_records(
        _START_RUN_DTYPE, doc_ids[bounds[:-1]], positions[bounds[:-1]], np.diff(bounds)
    )


def _to_record_batch(start_runs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: start_runs[name].copy() for name in _START_RUN_DTYPE.names}
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        texts = chunk["text"].cast(pa.binary()).fill_null(b"")
        spans, deduped = zip(
            *map(_remove_spans, texts.to_pylist(), chunk["cuts"].to_pylist())
        )
        deduped = pa.array(deduped, pa.binary())
        n_bytes, n_kept = (
            pc.binary_length(column).cast(pa.int64()) for column in (texts, deduped)
        )
        columns = [
            chunk["doc_id"],
            n_bytes,
            pc.subtract(n_bytes, n_kept),
            pa.array(spans, span_type),
        ]
        yield pa.record_batch(
            [*columns, deduped], ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
        )


def _remove_spans(
    text: bytes, cuts: list[dict[str, int]] | None
) -> tuple[list[dict[str, int]], bytes]:
    """Merge overlapping or adjacent ``cuts`` and return the merged spans and the remaining text."""
    spans: list[dict[str, int]] = []
    for cut in sorted(cuts or [], key=lambda cut: cut["start"]):
        if spans and cut["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], cut["end"])
        else:
            spans.append(cut)
    padded_spans = [{"end": 0}, *spans, {"start": len(text)}]
    return spans, b"".join(
        text[a["end"] : b["start"]] for a, b in pairwise(padded_spans)
    )
