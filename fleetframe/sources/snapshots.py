"""Compressed full snapshots of datasets, stored together in a backup directory."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetframe.functions.paths import BACKUP_STAMP_FORMAT, BACKUP_SUFFIX
from fleetframe.functions.wildcards import wildcard_regex
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.filesystem import HadoopFileSystem


def build_snapshot_prefix(source: str, dataset: str) -> str:
    return re.sub(r"[\\/]", "_", f"{source}.{dataset}")


def snapshot_name(
    source: str,
    dataset: str,
    unique_at: datetime | None = None,
    suffix: str = BACKUP_SUFFIX,
) -> str:
    """Return ``source.dataset.FORCOPY.bak``, with ``unique_at`` before the suffix if given."""
    timestamp_parts = [unique_at.strftime(BACKUP_STAMP_FORMAT)] if unique_at else []
    return ".".join([build_snapshot_prefix(source, dataset), *timestamp_parts, suffix])


class BackupFolder:
    """A directory of snapshots. A snapshot is visible only once all its tables are written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def locate(self, name: str) -> Dataset:
        return Dataset(self._spark, f"{self._folder}/{name}")

    def write(
        self,
        name: str,
        tables: Mapping[str, DataFrame],
        taken_at: datetime | None = None,
    ) -> Dataset:
        """Write a snapshot, atomically replacing any existing one with the same name."""
        snapshot = self.locate(name)
        snapshot.write(tables, taken_at)
        return snapshot

    def complete(
        self, name_filter: Callable[[str], object] = bool
    ) -> dict[str, Dataset]:
        """Return the committed snapshots whose names pass ``name_filter``, sorted by name."""
        names = filter(
            name_filter, HadoopFileSystem(self._spark).names_in(self._folder)
        )
        snapshots = {name: self.locate(name) for name in names}
        return {
            name: snapshot for name, snapshot in snapshots.items() if snapshot.latest()
        }

    def newest(
        self,
        source: str,
        dataset: str,
        mask: str | None = None,
        since: datetime | None = None,
    ) -> Dataset | None:
        """Return the dataset's latest snapshot, or the latest matching ``mask`` if given.

        Snapshots taken before ``since`` are ignored. Returns None if there is no match.
        """
        prefix, suffix = map(
            re.escape, (build_snapshot_prefix(source, dataset), BACKUP_SUFFIX)
        )
        # The dot after the prefix keeps "shop" from being restored from a snapshot of "shop_test".
        default_pattern = rf"(?si){prefix}\.(.*\.)?{suffix}"
        candidates = self.complete(
            re.compile(wildcard_regex([mask]) if mask else default_pattern).fullmatch
        )
        taken_at = {
            name: snapshot.require_latest().written_at
            for name, snapshot in candidates.items()
        }
        recent = [
            name for name, time in taken_at.items() if since is None or time >= since
        ]
        return candidates[max(recent, key=taken_at.get)] if recent else None
