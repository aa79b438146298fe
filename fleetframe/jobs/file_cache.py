"""Maintain a persistent cache of remote files and refresh it on each run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators.cache_freshness import (
    DEFAULT_RECHECK_INTERVAL,
    ENTRY_SCHEMA,
    update_cache_entries,
)
from fleetframe.session import create_literal_df
from fleetframe.sources.datasets import Dataset, StoredTable

MAX_SEGMENTS = 16

_MANIFEST = "manifest"
_CONTENT_SCHEMA = "look_id bigint, size_bytes bigint, file_text string"


class FileCache:
    """A file cache stored as a manifest of paths plus segments of downloaded content.

    Each run rewrites the narrow manifest and appends one segment with only its new downloads. Both
    are committed atomically, so an interrupted run leaves the cache unchanged. Once ``max_pieces``
    segments exist, the next run compacts them into its own segment and drops superseded content.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recheck_interval: timedelta = DEFAULT_RECHECK_INTERVAL,
        max_pieces: int = MAX_SEGMENTS,
    ) -> None:
        self._dataset = Dataset(spark, folder)
        self._recheck = recheck_interval
        self._max_pieces = max_pieces

    def serve(self, requests: DataFrame) -> None:
        """Process one run's requests: the ``share_files`` rows that follow the previous run's."""
        tables = self._stored()
        cached_ids = self._copies(tables).select(
            "look_id", F.lit(True).alias("has_copy")
        )
        entries = self._manifest(tables).join(cached_ids, "look_id", "left")
        manifest = self._dataset.stage(
            update_cache_entries(entries, requests, self._recheck)
        )

        current_ids = self._dataset.read(manifest).select("look_id")
        missing_ids = current_ids.join(cached_ids, "look_id", "left_anti")
        incoming_content = requests.select("look_id", "size_bytes", "file_text")
        content = incoming_content.join(missing_ids, "look_id", "left_semi")
        if len(tables.keys() - {_MANIFEST}) >= self._max_pieces:
            retained_content = self._copies(tables).join(
                current_ids, "look_id", "left_semi"
            )
            content = content.unionByName(retained_content)
            tables = {}
        segment = self._dataset.stage(content)
        self._dataset.publish({**tables, _MANIFEST: manifest, segment.folder: segment})

    def contents(self) -> DataFrame:
        """Return each cached path's download count, last download and check times, and content."""
        tables = self._stored()
        return (
            self._manifest(tables)
            .join(self._copies(tables), "look_id", "left")
            .drop("look_id")
        )

    def _stored(self) -> dict[str, StoredTable]:
        version = self._dataset.latest()
        tables = version.tables if version else {}
        return {
            name: table for name, table in tables.items() if self._dataset.holds(table)
        }

    def _manifest(self, tables: dict[str, StoredTable]) -> DataFrame:
        return self._rows(
            [tables[_MANIFEST]] if _MANIFEST in tables else [], ENTRY_SCHEMA
        )

    def _copies(self, tables: dict[str, StoredTable]) -> DataFrame:
        return self._rows(
            [tables[name] for name in tables if name != _MANIFEST], _CONTENT_SCHEMA
        )

    def _rows(self, tables: list[StoredTable], schema: str) -> DataFrame:
        return (
            self._dataset.read(*tables)
            if tables
            else create_literal_df(self._dataset.spark, [], schema)
        )
