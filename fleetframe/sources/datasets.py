"""A versioned directory of Parquet tables with atomic commits.

Plain Parquet has no transactions, so a writer stages its tables in new subdirectories and then
commits a numbered manifest that references them. Readers use the highest-numbered manifest. A
failed write therefore leaves the previous version readable, and a table can be rewritten from its
own rows. Data from earlier runs is never deleted here; :meth:`Dataset.superseded_folders` lists
what a retention policy may delete. A dataset supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetframe.errors import FleetError
from fleetframe.functions.text import is_in_values
from fleetframe.session import run_concurrently
from fleetframe.sources.filesystem import HadoopFileSystem, escape_glob

COMPRESSION = "zstd"
# Metadata column holding each row's source file name. Spark generates unique file names.
FILE_NAME_COLUMN = "_metadata.file_name"

_MANIFEST_NAME_PATTERN = re.compile(r"([0-9]+)\.json")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the form used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class StoredTable:
    """A table's location, relative to the dataset root, and its schema in Spark's JSON format.

    An ``appended`` table adds its rows to those of earlier versions instead of replacing them.
    Once it exists, every version must append to it, even if the append is empty.

    ``shared`` maps older directories whose files the table reuses to the file names to exclude
    because they have been rewritten. ``notes`` is writer metadata, available without a table scan.
    """

    folder: str
    schema: dict
    appended: bool = False
    shared: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, int | str] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [*self.shared, self.folder]


@dataclass(frozen=True)
class Version:
    """A committed version of a dataset."""

    number: int
    written_at: datetime
    tables: Mapping[str, StoredTable]


class Dataset:
    """A versioned dataset stored at ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._last_published: int | None = None

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self._load(number) for number in self._numbers()]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if nothing has been published."""
        numbers = self._numbers()
        return self._load(numbers[-1]) if numbers else None

    def require_latest(self) -> Version:
        version = self.latest()
        if version is None:
            raise FleetError("DATASET_NOT_FOUND", self.root)
        return version

    def next_number(self) -> int:
        """Return the next version number. Intended for the dataset's writer."""
        numbers = (
            self._numbers() if self._last_published is None else [self._last_published]
        )
        return max(numbers, default=-1) + 1

    def tables(self) -> dict[str, DataFrame]:
        """Read all tables of the latest version."""
        latest = self.require_latest()
        return {name: self.table(name, latest) for name in latest.tables}

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        version = version or self.require_latest()
        table = version.tables[name]
        return self.read(
            *(self._additions(name, version) if table.appended else [table])
        )

    def read(self, *parts: StoredTable) -> DataFrame:
        """Read one or more stored tables with the same columns into a single DataFrame."""
        folders = [
            escape_glob(f"{self.root}/{name}")
            for part in parts
            for name in part.folders
        ]
        df = self.spark.read.schema(StructType.fromJson(parts[-1].schema)).parquet(
            *folders
        )
        rewritten = [
            name for part in parts for names in part.shared.values() for name in names
        ]
        # Spark uses this filter to prune the file listing, so excluded files are never opened.
        return df.where(~is_in_values(FILE_NAME_COLUMN, rewritten)) if rewritten else df

    def holds(self, table: StoredTable) -> bool:
        """Return whether the table's directory still exists."""
        return self._files.exists(f"{self.root}/{table.folder}")

    def stage(self, df: DataFrame, append_to: str | None = None) -> StoredTable:
        """Write a table, or rows to append to one, without exposing it until it is published."""
        if append_to is None:
            folder = self._replaceable_folder()
        else:
            folder = (
                f"appended/{append_to}/{self.next_number():010d}-{uuid.uuid4().hex}"
            )
        df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        return StoredTable(folder, df.schema.jsonValue(), append_to is not None)

    def stage_all(
        self, tables: Mapping[str, DataFrame], appended: Collection[str] = ()
    ) -> dict[str, StoredTable]:
        """:meth:`stage` several tables concurrently."""

        def stage_table(name: str) -> StoredTable:
            return self.stage(tables[name], name if name in appended else None)

        return dict(zip(tables, run_concurrently(self.spark, stage_table, tables)))

    def stage_split(
        self,
        df: DataFrame,
        column: str,
        *sort_columns: Column,
        page_rows: int | None = None,
    ) -> dict[str, StoredTable]:
        """Stage one table per value of ``column`` in a single pass, named ``column=value``.

        Filters on ``sort_columns`` can skip Parquet pages; smaller pages give finer skipping.
        """
        folder = self._replaceable_folder()
        writer = (
            df.hint("rebalance", column)
            .sortWithinPartitions(column, *sort_columns)
            .write
        )
        if page_rows:
            writer = writer.option("parquet.page.row.count.limit", page_rows)
        writer.parquet(
            f"{self.root}/{folder}", partitionBy=column, compression=COMPRESSION
        )
        schema = df.drop(column).schema.jsonValue()
        return {
            name: StoredTable(f"{folder}/{name}", schema)
            for name in self._files.names_in(f"{self.root}/{folder}")
            if name.startswith(f"{column}=")
        }

    def publish(
        self,
        tables: Mapping[str, StoredTable],
        number: int | None = None,
        written_at: datetime | None = None,
    ) -> Version:
        """Commit a new version containing exactly these staged tables."""
        if number is None:
            number = max(self._numbers(), default=-1) + 1
        version = Version(number, written_at or utc_now(), dict(tables))
        self._files.create_text(
            self._manifest(number), json.dumps(asdict(version), default=str)
        )
        self._last_published = number
        return version

    def write(
        self, tables: Mapping[str, DataFrame], written_at: datetime | None = None
    ) -> Version:
        """Replace the dataset's content with these tables."""
        return self.publish(self.stage_all(tables), written_at=written_at)

    def superseded_folders(self) -> list[str]:
        """Return the existing table directories that are referenced only by earlier versions."""
        *earlier, current = self.versions() or [self.require_latest()]
        tables = [table for version in earlier for table in version.tables.values()]
        folders = {
            table.folder for table in tables if not table.appended and self.holds(table)
        }
        folders -= {
            folder for table in current.tables.values() for folder in table.folders
        }
        return sorted(f"{self.root}/{folder}" for folder in folders)

    def superseded_files(self) -> list[str]:
        """Return the rewritten files in directories whose other files are still in use."""
        shared = (
            item
            for t in self.require_latest().tables.values()
            for item in t.shared.items()
        )
        return sorted(
            f"{self.root}/{folder}/{name}" for folder, names in shared for name in names
        )

    def discard_own_tables(self, keep: Iterable[Version]) -> None:
        """Delete the tables staged by this instance, unless appended or referenced by ``keep``."""
        tables = (table for version in keep for table in version.tables.values())
        referenced = [
            f"{self.root}/{folder}" for table in tables for folder in table.folders
        ]
        # Keep parent directories too: stage_split writes its tables under a shared parent.
        self._files.remove_own_folders(
            keep={*referenced, *map(posixpath.dirname, referenced)}
        )

    def _additions(self, name: str, latest: Version) -> Iterator[StoredTable]:
        """Yield the part that each version up to ``latest`` appended to a table.

        Directory names are prefixed with the next version number at staging time. A manifest only
        needs to be read when a failed write has left a second directory with the same number.
        """
        table = latest.tables[name]
        parent = posixpath.dirname(table.folder)
        folders = self._files.names_in(f"{self.root}/{parent}")
        for number, group in groupby(
            folders, lambda folder: int(folder.partition("-")[0])
        ):
            first, *others = group
            if number > latest.number:
                return
            if others:
                yield self._load(
                    next(n for n in self._numbers() if n >= number)
                ).tables[name]
            else:
                yield replace(table, folder=f"{parent}/{first}")

    def _replaceable_folder(self) -> str:
        return "data/" + self._files.claim_folder(f"{self.root}/data")

    def _numbers(self) -> list[int]:
        matches = map(
            _MANIFEST_NAME_PATTERN.fullmatch,
            self._files.names_in(f"{self.root}/manifests"),
        )
        return sorted(int(match[1]) for match in matches if match)

    def _manifest(self, number: int) -> str:
        return f"{self.root}/manifests/{number:010d}.json"

    def _load(self, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._manifest(number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Version(number, datetime.fromisoformat(manifest["written_at"]), tables)
