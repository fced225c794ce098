"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    file_system, path = _get_filesystem_and_path(spark, f"{directory}/{pattern}")
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path so that the catalog does not resolve it against its own directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent}/temporary-{uuid4().hex}"
    file_system, temp_path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(temp_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(temp_path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
