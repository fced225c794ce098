"""A commit protocol in which versioned directories are written, then published by a marker file.

Each attempt writes to its own directory, and creating an empty file is atomic on every file system
and object store. Nothing is renamed, overwritten or deleted, and the output of a failed attempt is
never read. Markers are sharded into directories of 100 versions, so finding the latest takes four
small listings regardless of how many versions exist.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrameWriter, SparkSession

from tillboard.files import create_empty_file, matching_names

MARKER_DIR = "_published"

_VERSION_PREFIX = "version="
_MAX_VERSION = 10**10 - 1


class VersionFolders:
    """Manages the ``<path>/version=<number>-<attempt>`` directories of a single-writer table."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path)

    def new_folder(self, version: int) -> str:
        """Return a unique path that sorts after every published attempt of the same version."""
        stem = f"{_VERSION_PREFIX}{version:010d}"
        attempt = len(
            matching_names(self.spark, self._marker_folder(stem), f"{stem}-*")
        )
        return f"{self.path}/{stem}-{attempt:06d}-{uuid.uuid4().hex[:12]}"

    def write(self, writer: DataFrameWriter, version: int) -> str:
        """Write to a new, unpublished version directory and return its path."""
        version_dir = self.new_folder(version)
        writer.save(version_dir)
        return version_dir

    def publish(self, version_dir: str) -> None:
        """Create the commit marker that makes a version directory visible to readers."""
        name = version_dir.rpartition("/")[2]
        create_empty_file(self.spark, f"{self._marker_folder(name)}/{name}")

    def newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Lazily yield each version and its latest published directory, newest first."""
        max_version = _MAX_VERSION if before is None else before - 1
        for name in self._markers(
            f"{self.path}/{MARKER_DIR}", "", f"{max_version:010d}"
        ):
            version = int(name.removeprefix(_VERSION_PREFIX).partition("-")[0])
            if version <= max_version:
                yield version, f"{self.path}/{name}"
                max_version = version - 1

    def latest(self, before: int | None = None) -> tuple[int, str | None]:
        """Return the latest version and its directory, or ``(-1, None)`` if there is none."""
        return next(self.newest_first(before), (-1, None))

    def published(self, before: int | None = None, since: int = 0) -> list[str]:
        """List the published directories for versions in ``[since, before)``, oldest first."""
        versions = takewhile(lambda entry: entry[0] >= since, self.newest_first(before))
        return [version_dir for _, version_dir in versions][::-1]

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return self.latest()[0] + 1

    def attempts(self, before: int) -> list[str]:
        """List the directories of all versions prior to ``before``, published or not."""
        names = matching_names(self.spark, self.path, f"{_VERSION_PREFIX}*")
        return [
            f"{self.path}/{name}"
            for name in names
            if name < f"{_VERSION_PREFIX}{before:010d}"
        ]

    def _marker_folder(self, name: str) -> str:
        digits = name.removeprefix(_VERSION_PREFIX)
        return f"{self.path}/{MARKER_DIR}/{digits[:4]}/{digits[4:6]}/{digits[6:8]}"

    def _markers(self, marker_dir: str, prefix: str, max_version: str) -> Iterator[str]:
        for name in reversed(matching_names(self.spark, marker_dir, "*")):
            if name.startswith(_VERSION_PREFIX):
                yield name
            elif name.isdigit() and prefix + name <= max_version:
                yield from self._markers(
                    f"{marker_dir}/{name}", prefix + name, max_version
                )
