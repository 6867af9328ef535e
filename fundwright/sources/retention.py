"""Retention for versioned stores: find and remove data that no reader or writer can still need."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import timedelta

from fundwright.sources.versions import Versions


@dataclass(frozen=True)
class CleanupResult:
    """Expired directories that were `removed`, or `left` in place because another run owns them."""

    removed: list[str]
    left: list[str]


@dataclass(frozen=True)
class Retention:
    """Retains a version if it is among the latest `versions`, was superseded less than `grace` ago, or is leased.

    `grace` must exceed the longest query of any reader that does not hold a lease.
    """

    versions: int = 2
    grace: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.versions < 1 or self.grace < timedelta():
            raise ValueError(f"At least the current version must be kept, got {self}")

    def expired(self, store: Versions) -> list[str]:
        """Return the data directories that no retained version references and no writer can still commit.

        Paths are relative to the store root. Each directory is named after its target version. Until that
        version number is committed, its writer may still be active, however old the files are. After that,
        an unreferenced directory can never be committed.
        """
        if (latest := store.latest()) is None:
            return []
        min_version, cutoff_time = (
            max(latest["number"] - self.versions + 1, 1),
            time.time() - self.grace.total_seconds(),
        )
        while min_version > 1 and store.committed_at(min_version) > cutoff_time:
            min_version -= 1
        retained_versions = {*range(min_version, latest["number"] + 1), *store.leased()}
        referenced_folders = {
            folder
            for version in retained_versions
            for folder in store.version(version)["folders"]
        }
        return [
            folder
            for folder, version in store.data_folders().items()
            if version <= min_version and folder not in referenced_folders
        ]

    def clear(self, store: Versions) -> CleanupResult:
        """Delete the expired directories created by this run. Those of other runs are reported but never deleted."""
        removed, skipped = [], []
        for folder in self.expired(store):
            (removed if store.remove_own(folder) else skipped).append(
                f"{store.root}/{folder}"
            )
        return CleanupResult(removed, skipped)
