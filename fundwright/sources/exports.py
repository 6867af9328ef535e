"""Atomically replace the CSV or Parquet tables in a directory, never leaving a partially written table.

An export writes its tables to a hidden staging directory next to their destinations, where they can be validated.
A single rename of that directory commits all of them, and two more renames swap each table into place. A run
that fails before the commit changes nothing. If it fails after the commit, `current_tables` resolves the new
tables at their pending paths, and the next export of a table completes its swap.

Replaced tables are not deleted: they stay in the hidden directory, and `replaced_tables` lists them. Each table
must have a single writer at a time, and the file system must support atomic directory renames.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fundwright.sources.filesystem import FileSystem

_EXPORT_DIR_PREFIX = "_export-"

# A job exports tables to one directory concurrently, and no thread may list an export directory as it is removed.
_swap_lock = threading.Lock()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory and commit all its tables to `folder` on exit, or none if the block raises."""
    fs = FileSystem(spark, folder)
    export_dir = f"{folder}/{_EXPORT_DIR_PREFIX}{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
    fs.make_folder(f"{export_dir}/staged")
    try:
        yield f"{export_dir}/staged"
    except BaseException:
        with _swap_lock:
            fs.hadoop.delete(fs.path(export_dir), True)
        raise

    staged_names = fs.names(f"{export_dir}/staged")
    with _swap_lock:
        for name, pending_export_dir in _pending_tables(fs, folder).items():
            if name in staged_names:
                _swap_in_table(fs, folder, pending_export_dir, name)
        fs.rename(f"{export_dir}/staged", f"{export_dir}/ready")
        for name in staged_names:
            _swap_in_table(fs, folder, export_dir, name)
        if not fs.exists(f"{export_dir}/replaced"):
            fs.hadoop.delete(fs.path(export_dir), True)


def current_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of the latest committed version of each table in `folder`, keyed by file name."""
    fs = FileSystem(spark, folder)
    with _swap_lock:
        pending_paths = {
            name: f"{export_dir}/ready/{name}"
            for name, export_dir in _pending_tables(fs, folder).items()
        }
        return dict(
            sorted(
                (
                    {name: f"{folder}/{name}" for name in fs.names(folder)}
                    | pending_paths
                ).items()
            )
        )


def has_any_table(spark: SparkSession, folder: str, names: Collection[str]) -> bool:
    """Return whether any of `names` is among the `current_tables`."""
    fs = FileSystem(spark, folder)
    with _swap_lock:
        pending = _pending_tables(fs, folder)
        return any(name in pending or fs.exists(f"{folder}/{name}") for name in names)


def replaced_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the table versions superseded by exports to `folder`, oldest first. They are no longer read."""
    return FileSystem(spark, folder).matching(
        folder, f"{_EXPORT_DIR_PREFIX}*/replaced/*"
    )


def _pending_tables(fs: FileSystem, folder: str) -> dict[str, str]:
    """Map each table that is committed but not yet swapped in to its export directory."""
    path_parts = (
        path.rsplit("/", 2)
        for path in fs.matching(folder, f"{_EXPORT_DIR_PREFIX}*/ready/*")
    )
    return {name: export_dir for export_dir, _, name in path_parts}


def _swap_in_table(fs: FileSystem, folder: str, export_dir: str, name: str) -> None:
    if fs.exists(f"{folder}/{name}"):
        fs.make_folder(f"{export_dir}/replaced")
        fs.rename(f"{folder}/{name}", f"{export_dir}/replaced/{name}")
    fs.rename(f"{export_dir}/ready/{name}", f"{folder}/{name}")
