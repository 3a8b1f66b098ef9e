"""Small-file utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        filesystem, hadoop_path = resolve_path(spark, raw_path)
        return filesystem.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def write_with_marker(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet, overwriting any partial output, with a ``_SUCCESS`` marker on completion."""
    marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    marker_writer.parquet(folder, mode="overwrite")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker from :func:`write_with_marker`."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Atomically create the same ``_SUCCESS`` marker as :func:`write_with_marker`."""
    filesystem, marker = resolve_path(spark, f"{folder}/_SUCCESS")
    filesystem.create(marker, True).close()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a table's partition folders."""
    filesystem, pattern = resolve_path(spark, f"{folder}/*=*")
    return [
        status.getPath().getName() for status in filesystem.globStatus(pattern) or []
    ]


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders that have a ``_SUCCESS`` marker."""
    filesystem, pattern = resolve_path(spark, f"{folder}/*/_SUCCESS")
    markers = filesystem.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a single file, overwriting it if it exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=4).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
