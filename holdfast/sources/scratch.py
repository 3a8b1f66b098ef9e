"""Store intermediate results on shared cluster storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders created by create_staging_folder within the current short_lived block.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="holdfast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/holdfast/{prefix}-{uuid.uuid4().hex}"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, overwriting any existing data, and return the written table."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_col: str, days: Iterable[date]
) -> DataFrame:
    """Overwrite the partitions for ``days``, even those with no rows, and return the full table."""
    rows = materialize(rows)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    for day in set(days) - {
        day for (day,) in rows.select(partition_col).distinct().collect()
    }:
        rows.drop(partition_col).limit(0).write.parquet(
            f"{path}/{partition_col}={day}", mode="overwrite"
        )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a staging table so they can be reused without recomputation.

    Unlike caching, this truncates the lineage, lets each reader prune columns, and gives the
    optimizer an accurate size for choosing a join strategy. Each call uses a new folder, which is
    deleted when the application or the enclosing :func:`short_lived` block exits.
    """
    return save_table(rows, create_staging_folder(rows.sparkSession))


def create_staging_folder(spark: SparkSession) -> str:
    """Create a temporary staging folder and return its path.

    It is deleted when the application or the enclosing :func:`short_lived` block exits.
    """
    staging_folder = new_scratch_path(spark, "stage")
    filesystem, hadoop_path = resolve_path(spark, staging_folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(staging_folder)
    return staging_folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete this block's staging folders on exit so long-running streams don't accumulate them."""
    staging_folders: list[str] = []
    token = _scoped_folders.set(staging_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for staging_folder in staging_folders:
            filesystem, hadoop_path = resolve_path(spark, staging_folder)
            filesystem.cancelDeleteOnExit(hadoop_path)
            filesystem.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, preserving partitioning and ordering, for iterative algorithms."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
