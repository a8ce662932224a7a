"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Matches part files, success markers, their checksums, staging folders and partition folders.
SPARK_OUTPUT_NAME = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+=")


class UnsafePathError(ValueError):
    """Raised when a write would overwrite something other than previous output."""


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def is_folder_without_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder with no committed output, as after an aborted write."""
    if not is_folder(spark, path) or is_write_complete(spark, path):
        return False
    return all(name.startswith(("_", ".")) for name in list_folder(spark, path))


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether the path does not exist or contains complete or partial Spark output."""
    if not is_folder(spark, path):
        return not exists(spark, path)
    return is_write_complete(spark, path) or all(
        map(SPARK_OUTPUT_NAME.match, list_folder(spark, path))
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths are equal or nested, since overwriting one would destroy the other."""
    for parent, child in pairwise(
        sorted(f"{qualify_path(spark, path)}/" for path in paths)
    ):
        if child.startswith(parent):
            raise UnsafePathError(
                f"Inputs and outputs must lie apart, but {parent} holds {child}"
            )


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children in any order, or nothing if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when files at the path are added, removed or replaced."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getPath().toString()}: {summary.getFileCount()} files, "
        f"{summary.getLength()} bytes, modified {status.getModificationTime()}"
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file by renaming a temp file, so readers never see a partial write."""
    fs, target = _locate(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        target.getParent(), f".{target.getName()}.{uuid4().hex}"
    )
    write_bytes(spark, temp_path.toString(), text.encode())
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(fs.makeQualified(temp_path), fs.makeQualified(target), options)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders the caller wrote in the current run."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)
