"""Shared helpers for reading, transforming and sampling document DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from holdfast.functions.numeric import named
from holdfast.llm.arrays import iter_chunks
from holdfast.operators.lookup import lookup
from holdfast.sources.files import resolve_path
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table, create_local_table, table_path

CHUNK_BYTES = 4 << 20
MAX_CLASSES = 1000

_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20
# Just under two chunks, so splitting a batch does not leave a tiny trailing chunk.
_BATCH_BYTES = 2 * CHUNK_BYTES - (256 << 10)
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small single file that would otherwise use one task."""
    docs = read_table(spark, tables_dir, "documents")
    filesystem, path = resolve_path(spark, table_path(tables_dir, "documents"))
    status = filesystem.getFileStatus(path)
    if not status.isFile() or not _BYTES_PER_TASK < status.getLen() <= _ROW_GROUP_BYTES:
        return docs
    num_partitions = min(
        spark.sparkContext.defaultParallelism, status.getLen() // _BYTES_PER_TASK + 1
    )
    return docs.repartition(num_partitions, "doc_id")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured for the session.

    Spark's default suits short rows. Each batch of documents has several copies in memory outside
    the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
    source_col: str = "text",
) -> DataFrame:
    """Compute columns from each row's text, without a shuffle and in chunks of bounded size.

    Args:
        docs: Input documents.
        func: Maps an array of non-null texts to the columns in ``schema``.
        schema: DDL schema of the new columns.
        keep_cols: Columns of ``docs`` to pass through, placed before the new columns. A new column
            replaces one with the same name.
        chunk_bytes: Approximate amount of text passed to ``func`` per call.
        source_col: Name of the input column, containing either text or lists of token ids.
    """
    limit_arrow_batch_size(docs.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_fields = [
        docs.schema[name] for name in keep_cols if name not in added_schema.names
    ]
    input_cols = list(
        dict.fromkeys([source_col, *[field.name for field in passthrough_fields]])
    )
    passthrough_indices = [input_cols.index(field.name) for field in passthrough_fields]
    output_schema = StructType(passthrough_fields + added_schema.fields)
    is_text = isinstance(docs.schema[source_col].dataType, StringType)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes, "column_0"):
            results = func(
                chunk[0].cast(pa.string()).fill_null("") if is_text else chunk[0]
            )
            columns = [
                pa.array(result, dtype)
                for result, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [chunk[i] for i in passthrough_indices] + columns, output_schema.names
            )

    df = docs.select(*map(named, input_cols)).toDF(
        *[f"column_{i}" for i in range(len(input_cols))]
    )
    if is_text:
        df = df.withColumn("column_0", F.make_valid_utf8("column_0"))
    return df.mapInArrow(process_batches, output_schema)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_by_id(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per id, with columns ``doc_id``, ``text`` and ``extra_cols``.

    Rows with a null id are dropped. Rows that share an id are treated as one document, and the row
    with the lexicographically greatest text is kept. Text is shuffled only for duplicate ids.
    """
    extra_cols = [named(name) for name in extra_cols]
    df = docs.select(F.col("doc_id").cast("long"), "text", *extra_cols).dropna(
        subset="doc_id"
    )
    duplicate_ids = df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    unique_docs, duplicate_docs = (
        lookup(df, duplicate_ids, "doc_id", spread_by="text", how=how)
        for how in ("anti", "semi")
    )
    deduped = duplicate_docs.groupBy("doc_id").agg(
        F.max(F.struct("text", *extra_cols)).alias("row")
    )
    return unique_docs.unionByName(deduped.select("doc_id", "row.*"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row."""
    [(total,)] = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).collect()
    return total or 0


def balanced_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents (``doc_id``, ``text``, ``label``) to train a classifier.

    Each class in ``labels`` (``doc_id``, ``label``) gets an equal quota, and documents are selected
    by a hash of their id. Null ids and labels are dropped. If several labels are sampled for one
    id, the greatest is kept.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
    rates = create_local_table(
        docs.sparkSession,
        f"label {labels.schema['label'].dataType.simpleString()}, rate double",
        [
            (label, max_rows / len(class_counts) / count)
            for label, count in class_counts
        ],
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    candidates = labels.join(F.broadcast(rates), "label").where(
        uniform_hash < F.col("rate")
    )
    sampled_labels = candidates.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(uniform_hash).limit(max_rows)
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    return deduplicate_by_id(sample, ["label"])
