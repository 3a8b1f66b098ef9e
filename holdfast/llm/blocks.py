"""Shuffle large numbers of small records by packing them into compressed blocks.

Some operators shuffle roughly one record per word. Using a Spark row for each would cost several
times the corpus size. Instead, all records from one text chunk to one bucket are packed into a
single row, stored as byte planes so that they compress to nearly their entropy.

Each chunk emits at most ``MAX_FAN_OUT`` rows; otherwise blocks would shrink to single records as
the corpus grows. With more buckets, a row targets a ``span`` (range) of buckets, and
:func:`deliver` reshuffles its records to their final buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.hashing import SEED
from holdfast.llm.arrays import iter_chunks, mix64, find_run_boundaries
from holdfast.llm.corpus import CHUNK_BYTES, settle

BLOCK_SCHEMA = "bucket long, span long, size long, width long, block binary"
TAGGED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, part int"
MAX_FAN_OUT = 512
MAX_HOT_KEYS = 1 << 19

_ARROW_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "span", "size", "width"], pa.int64())
    | {"block": pa.binary()}
)
# A key is considered hot if it occurs at least this many times in the sample.
_SAMPLED_COPIES = 8
# Records are transposed into byte planes in tiles of this size, which fit in the CPU cache.
_TILE_BYTES = 128 << 10


def choose_bucket_count(
    spark: SparkSession, load: float, load_per_bucket: float
) -> int:
    """Choose a bucket count that bounds the load per bucket and keeps every core busy."""
    return max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(load / load_per_bucket)
    )


def assign_buckets(keys: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Hash-partition integer keys, returning a bucket id for each."""
    return (mix64(keys) >> 1).view(np.int64) % buckets


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first column must be an array."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_records(records: np.ndarray, buckets: np.ndarray | int) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per bucket, preserving their order."""
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    return _pack_matrix(matrix, np.broadcast_to(buckets, len(records)))


def pack_records_to_table(records: np.ndarray, buckets: np.ndarray | int) -> pa.Table:
    """Return the result of :func:`pack_records` as an Arrow table, for grouped map functions."""
    return pa.Table.from_batches([pack_records(records, buckets)])


def unpack_records(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack ``BLOCK_SCHEMA`` rows into a single array of records."""
    return _unpack_matrix(rows, dtype.itemsize).reshape(-1).view(dtype)


def deliver(rows: DataFrame, buckets: int) -> DataFrame:
    """Reshuffle ``BLOCK_SCHEMA`` rows until each targets a single bucket.

    This is a no-op for up to ``MAX_FAN_OUT`` buckets. The rows of a span are salted into as many
    groups (``lot``) as the span has buckets, so each group is about the size of one bucket.
    """

    def repack_group(group: pa.Table) -> pa.Table:
        first_bucket, span, width = (
            group[name][0].as_py() for name in ("bucket", "span", "width")
        )
        if span == 1:
            return group.drop_columns("lot")
        matrix = _unpack_matrix(group, width)
        bucket_offsets = matrix[:, -4:].copy().view("<u4").ravel().astype(np.int64)
        return pa.Table.from_batches(
            [_pack_matrix(matrix[:, :-4], first_bucket + bucket_offsets)]
        )

    total_fan_out = MAX_FAN_OUT
    while total_fan_out < buckets:
        salted = rows.withColumn("lot", F.pmod(F.xxhash64("block"), "span"))
        rows = salted.groupBy("bucket", "span", "lot").applyInArrow(
            repack_group, BLOCK_SCHEMA
        )
        total_fan_out *= MAX_FAN_OUT
    return rows


def combine_tagged_outputs(*tables: pa.Table) -> pa.Table:
    """Combine a multi-output step's ``BLOCK_SCHEMA`` tables into one ``TAGGED_BLOCK_SCHEMA`` table."""
    tags = [
        pa.array(np.full(len(table), part, np.int32))
        for part, table in enumerate(tables)
    ]
    return pa.concat_tables(
        table.append_column("part", tag) for table, tag in zip(tables, tags)
    )


def materialize_tagged_outputs(rows: DataFrame, num_outputs: int) -> list[DataFrame]:
    """Materialize ``TAGGED_BLOCK_SCHEMA`` rows once and return one DataFrame per ``part``."""
    materialized = settle(rows)
    return [
        materialized.where(F.col("part") == part).drop("part")
        for part in range(num_outputs)
    ]


def apply_by_bucket(
    func: Callable[..., pa.Table], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Cogroup ``BLOCK_SCHEMA`` DataFrames by bucket and apply ``func`` to each group.

    ``func`` receives the bucket id, followed by that bucket's rows from each input.
    """
    num_inputs = len(dfs)

    def process_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [
            rows.filter(pc.equal(rows["part"], part)) for part in range(num_inputs)
        ]
        return func(key[0].as_py(), *parts)

    tagged = [df.withColumn("part", F.lit(part)) for part, df in enumerate(dfs)]
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` skewed keys that are too frequent to send to a single bucket.

    Hot keys are detected by sampling. This affects only partitioning, never the results.

    Attributes:
        keys: The hot keys.
        holders: For each key, the smallest id of a sampled document that contains it.
    """

    keys: pd.Index
    holders: np.ndarray

    @classmethod
    def find(
        cls, docs: DataFrame, extract_keys: Callable[[pa.Array], tuple], min_count: int
    ) -> "HotKeys":
        """Find the keys estimated to occur at least ``min_count`` times across all texts.

        ``extract_keys`` takes a batch of texts and returns their keys, followed by the index of
        the text each key came from.
        """

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, CHUNK_BYTES):
                chunk = chunk.sort_by("doc_id")
                keys, doc_indices, *_ = extract_keys(chunk["text"])
                keys, first_indices, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                min_doc_ids = chunk["doc_id"].take(doc_indices[first_indices])
                yield pa.record_batch({"key": keys, "n": counts, "holder": min_doc_ids})

        sample = docs.sample(min(1.0, _SAMPLED_COPIES / min_count), SEED)
        counts = sample.mapInArrow(count_keys, "key long, n long, holder long").groupBy(
            "key"
        )
        totals = counts.agg(F.sum("n").alias("n"), F.min("holder").alias("holder"))
        hot_keys = totals.where(F.col("n") >= _SAMPLED_COPIES)
        top_keys = hot_keys.orderBy(F.desc("n"), "key").limit(MAX_HOT_KEYS).toArrow()
        return cls(pd.Index(top_keys["key"].to_numpy()), top_keys["holder"].to_numpy())

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which keys are hot."""
        return self.keys.get_indexer(keys) >= 0

    def buckets(
        self, keys: np.ndarray, doc_ids: np.ndarray, buckets: int
    ) -> np.ndarray:
        """Return a bucket id for each key produced by :func:`to_bucket_keys`.

        Regular keys use their encoded bucket. Hot keys are partitioned by document to avoid skew.
        """
        bucket_ids, is_hot = keys >> 32, self.holds(keys)
        bucket_ids[is_hot] = assign_buckets(doc_ids[is_hot], buckets)
        return bucket_ids


def to_bucket_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Reduce each hash to a bucket id plus its low 32 bits, which is all that a block stores."""
    return (((hashes >> 32) * buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)).view(
        np.int64
    )


def _pack_matrix(matrix: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack a byte matrix with one record per row into compressed blocks.

    When a block spans several buckets, a 4-byte bucket offset is appended to each record.
    """
    span = 1
    while (
        buckets.max(initial=0) >= MAX_FAN_OUT
        and len(pd.unique(buckets // span)) > MAX_FAN_OUT
    ):
        span *= MAX_FAN_OUT
    if span > 1:
        buckets, bucket_offsets = np.divmod(buckets, span)
        matrix = np.hstack(
            [matrix, bucket_offsets.astype("<u4")[:, None].view(np.uint8)]
        )
    # Calling take() on a non-contiguous matrix would copy the whole matrix for every tile.
    matrix = np.ascontiguousarray(matrix)
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = find_run_boundaries(buckets[order])
    codec = pa.Codec("zstd", 1)
    planes = (
        _to_byte_planes(matrix, order[start:stop]) for start, stop in pairwise(bounds)
    )
    blocks = [codec.compress(block_planes, asbytes=True) for block_planes in planes]
    spans = np.full(len(blocks), span)
    widths = np.full(len(blocks), matrix.shape[1])
    first_buckets = buckets[order[bounds[:-1]]] * span
    return pa.record_batch(
        [first_buckets, spans, np.diff(bounds), widths, blocks], _ARROW_BLOCK_SCHEMA
    )


def _to_byte_planes(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Transpose the selected rows into byte planes: all first bytes, all second bytes, etc."""
    planes = np.empty((matrix.shape[1], len(indices)), np.uint8)
    step = math.ceil(_TILE_BYTES / len(planes))
    for start in range(0, len(indices), step):
        planes[:, start : start + step] = matrix.take(
            indices[start : start + step], axis=0
        ).T
    return planes.ravel()


def _unpack_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    sizes = rows["size"].to_pylist()
    matrix = np.empty((sum(sizes), width), np.uint8)
    offset = 0
    for size, block in zip(sizes, rows["block"].to_pylist()):
        planes = np.frombuffer(codec.decompress(block, size * width), np.uint8)
        matrix[offset : offset + size] = planes.reshape(width, size).T
        offset += size
    return matrix
