"""File access from Python executor tasks, which use Arrow's file systems instead of Hadoop's."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents. Arrow reads credentials from the environment.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
}


class DirectoryEntry(NamedTuple):
    """A file or subdirectory, with its modification time in microseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified_at: int | None


def is_reachable(path: str) -> bool:
    """Return whether a qualified path has a scheme that tasks can open through Arrow."""
    return path.partition(":")[0] in _ARROW_SCHEMES


class TaskFileSystems:
    """A per-task cache of Arrow file systems."""

    def __init__(self) -> None:
        self._systems: dict[str, fs.FileSystem] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified path to its file system and the path within that file system."""
        scheme, _, rest = path.partition(":")
        scheme = _ARROW_SCHEMES[scheme]
        if scheme == "file":
            return fs.LocalFileSystem(), rest
        host, slash, relative_path = rest.removeprefix("//").partition("/")
        base_uri = f"{scheme}://{host}"
        if base_uri not in self._systems:
            self._systems[base_uri], _ = fs.FileSystem.from_uri(base_uri)
        # Object stores expect the bucket as the first path component.
        return (
            self._systems[base_uri],
            host * (scheme in ("s3", "gs")) + slash + relative_path,
        )

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """Yield a directory's direct children, skipping any deleted during the listing."""
        filesystem, fs_path = self.locate(folder)
        if isinstance(filesystem, fs.LocalFileSystem):
            yield from _scan_local_dir(fs_path)
            return
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            modified_at = info.mtime_ns and info.mtime_ns // 1000
            yield DirectoryEntry(
                info.base_name, not info.is_file, info.size, modified_at
            )


def _scan_local_dir(folder: str) -> Iterator[DirectoryEntry]:
    """List a local directory lazily; Arrow would load all of its entries into memory."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                stat = entry.stat()
                yield DirectoryEntry(
                    entry.name, entry.is_dir(), stat.st_size, stat.st_mtime_ns // 1000
                )
