"""File listing and I/O for small control files on any Hadoop-compatible file system.

PySpark has no API for these operations. This is the only module that calls the Hadoop FileSystem API
through the JVM gateway.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def strip_scheme_and_host(location: str) -> str:
    """Strip the URI scheme and host, which Spark and Hadoop may format differently."""
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", location)


def file_sizes(spark: SparkSession, patterns: Sequence[str]) -> dict[str, int]:
    """Return the size of each data file Spark would read for the globs, keyed by path without scheme or host.

    File contents are not read. The result is as large as the listing Spark keeps to plan a scan of those files.
    """
    if not patterns:
        return {}
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return {
        strip_scheme_and_host(unquote(uri)): size
        for uri, size in files_df.select("_metadata.file_path", "length").collect()
    }


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(location))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.location: str = self._system.makeQualified(hadoop_path).toString()
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        """Return the fully qualified path of `name` within the folder."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether `name` (default: the folder itself) exists."""
        return self._system.exists(self._resolve(name))

    def make(self, name: str = "") -> str:
        """Create subfolder `name` (default: the folder itself) if it is missing, and return its path."""
        self._system.mkdirs(self._resolve(name))
        return self.path(name)

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique subfolder name. `remove` only deletes reserved subfolders and their files."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove(self, name: str) -> bool:
        """Delete a subfolder reserved by this instance, or a file in one. Otherwise do nothing and return False."""
        is_owned = name in self._own or name.rpartition("/")[0] in self._own
        return is_owned and self._system.delete(self._resolve(name), name in self._own)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = self.claim("temporary-")
        try:
            yield self.make(name)
        finally:
            self.remove(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the target already exists."""
        target = self._resolve(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._resolve(name), target
        ):
            raise FileExistsError(self.path(new_name))

    def last_match(self, pattern: str) -> str | None:
        """Return the relative path of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(
            self._new_path(f"{escape_glob(self.location)}/{pattern}")
        )
        if not matches:
            return None
        return matches[-1].getPath().toString().removeprefix(f"{self.location}/")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Fails if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _resolve(self, name: str) -> Any:
        return self._new_path(self.path(name))
