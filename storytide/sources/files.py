"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI for `location`, including its scheme and authority."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write `content` to a new file, failing if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def list_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """List the names in `directory` that start with `prefix`; empty if the directory is missing."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/{prefix}*")
    return [
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    ]


def list_committed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent_dir` with a `_SUCCESS` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent_dir}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)
