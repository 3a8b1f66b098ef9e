"""Utilities for backfilling a streaming job from a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import is_complete, write_with_marker

DEFAULT_BATCHES = 3


def files_per_batch(n_files: int, n_batches: int = DEFAULT_BATCHES) -> int:
    """Return the most even batch size giving at least ``n_batches`` batches, given enough files."""
    return max(
        1, min(math.ceil(n_files / n_batches), (n_files - 1) // max(1, n_batches - 1))
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    staging_dir: str,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the rows of a Parquet table, unchanged, in about ``n_batches`` micro-batches.

    A table with enough files is read in place. A file stream cannot split a file, so other tables
    are rewritten as smaller files in ``staging_dir``. This happens once, so a backfill can resume.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        if not is_complete(spark, staging_dir):
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / n_batches)
            )
            write_with_marker(writer, staging_dir)
        path = staging_dir
        df = spark.read.schema(schema).parquet(staging_dir)
    batch_size = files_per_batch(len(df.inputFiles()), n_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", batch_size)
        .parquet(path)
    )
