"""Hadoop file system access for directories and small text files (scripts, configs, manifests)."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from fleetframe.errors import FleetError


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would otherwise expand it as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this name (a marker, checksum or in-progress copy)."""
    is_marker = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return is_marker or name.endswith("._COPYING_")


def new_staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` for in-progress writes, which readers ignore."""
    return posixpath.join(posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}")


class HadoopFileSystem:
    """File system access using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _absolute(self, path: str) -> JavaObject:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._absolute(path).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._absolute(path).depth()

    def lies_in(self, path: str, folder: str) -> bool:
        """Return whether ``path`` is a direct child of ``folder``."""
        return self._absolute(folder).equals(self._absolute(path).getParent())

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder(folder):
            return []
        fs, hadoop_path = self._locate(folder)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def files_below(self, folder: str) -> list[str]:
        """Recursively list the paths of all files under a directory."""
        fs, hadoop_path = self._locate(folder)
        listing = fs.listFiles(hadoop_path, True)
        paths = []
        while listing.hasNext():
            paths.append(listing.next().getPath().toString())
        return paths

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.isFile(hadoop_path):
            raise FleetError("FILE_NOT_FOUND", path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        except UnicodeDecodeError as error:
            raise FleetError("FILE_NOT_UTF8", path) from error
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_path = new_staging_path(path)
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(staging_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FleetError("PATH_EXISTS", target)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise FleetError("RENAME_FAILED", f"{source} to {target}")

    def claim_folder(self, parent: str, prefix: str = "") -> str:
        """Return a unique directory name under ``parent``, tracked as owned by this instance."""
        name = prefix + uuid.uuid4().hex
        self._own_folders.add(f"{parent}/{name}")
        return name

    def remove_own_folders(self, keep: Collection[str]) -> None:
        """Delete the directories claimed by this instance, except those in ``keep``."""
        for folder in self._own_folders.difference(keep):
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(folder)
