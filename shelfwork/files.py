"""Helpers for small metadata files on any Hadoop-compatible filesystem."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A rename overwrites on the local filesystem, so serialize check-then-rename across threads.
_publish_lock = threading.Lock()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Read the native Parquet schema string from a file's footer without running a Spark job."""
    _, hadoop_path = get_filesystem_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return footer.getFileMetaData().getSchema().toString()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file atomically. An existing file is never overwritten."""
    fs, target = get_filesystem_and_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        publish(spark, temp_path.toString(), path)
    except OSError:
        fs.delete(temp_path, False)
        raise


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory `draft` to `path`, failing if `path` already exists."""
    fs, target = get_filesystem_and_path(spark, path)
    with _publish_lock:
        if not fs.exists(target) and fs.rename(
            get_filesystem_and_path(spark, draft)[1], target
        ):
            return
    if fs.exists(target):
        raise FileExistsError(f"{path} was written by someone else")
    raise OSError(f"could not publish {path}")
