"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Files with these extensions are decompressed on read.
COMPRESSED_EXTENSIONS = (".gz", ".bz2")


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self.hadoop = self.path(location).getFileSystem(self._settings)

    def path(self, location: str) -> JavaObject:
        return self._path_class(location)

    def exists(self, location: str) -> bool:
        return self.hadoop.exists(self.path(location))

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self.hadoop.makeQualified(self.path(location)).toString()

    def make_folder(self, location: str) -> None:
        self.hadoop.mkdirs(self.path(location))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self.hadoop.listStatus(self.path(directory))
        )
        return sorted(name for name in names if _is_visible(name))

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under `directory` that match the glob `pattern`."""
        statuses = (
            self.hadoop.globStatus(self.path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def data_files(self, location: str) -> Iterator[str]:
        """Iterate over the non-hidden files in a directory in name order, or just `location` if it is a file."""
        if self.hadoop.getFileStatus(self.path(location)).isFile():
            return iter([location])
        paths = (f"{location}/{name}" for name in self.names(location))
        return (
            path
            for path in paths
            if self.hadoop.getFileStatus(self.path(path)).isFile()
        )

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self.hadoop.getContentSummary(self.path(location)).getLength()

    def largest(self, directory: str, pattern: str) -> int:
        """Return the size in bytes of the largest file under `directory` matching the glob `pattern`, or 0 if none."""
        statuses = (
            self.hadoop.globStatus(self.path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return max((status.getLen() for status in statuses), default=0)

    def modified_at(self, location: str) -> float:
        return (
            self.hadoop.getFileStatus(self.path(location)).getModificationTime() / 1000
        )

    def signature(self, location: str) -> str:
        """Return a fingerprint for change detection: URI, modification time, file count and total size."""
        summary = self.hadoop.getContentSummary(self.path(location))
        return f"{self.qualified(location)} {self.modified_at(location)} {summary.getFileCount()} {summary.getLength()}"

    def read_bytes(self, location: str, max_bytes: int = 1 << 30) -> bytes:
        """Read up to `max_bytes` from the start of a file, decompressing files with `COMPRESSED_EXTENSIONS`."""
        stream = self.hadoop.open(self.path(location))
        try:
            if location.endswith(COMPRESSED_EXTENSIONS):
                codec_factory = getattr(
                    self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
                )(self._settings)
                stream = codec_factory.getCodec(self.path(location)).createInputStream(
                    stream
                )
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def last_bytes(self, location: str, max_bytes: int) -> bytes:
        """Read up to `max_bytes` from the end of a file, without decompressing it."""
        stream = self.hadoop.open(self.path(location))
        try:
            stream.seek(
                max(
                    self.hadoop.getFileStatus(self.path(location)).getLen() - max_bytes,
                    0,
                )
            )
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_text(self, location: str, content: str) -> None:
        stream = self.hadoop.create(self.path(location), True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename `source` to `target` unless `target` exists, and return whether it was renamed."""
        return not self.exists(target) and self.hadoop.rename(
            self.path(source), self.path(target)
        )

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, raising `OSError` if `target` exists or the move fails."""
        if not self.rename_if_absent(source, target):
            raise OSError(f"Could not move {source} to {target}")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", location)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
