"""Column expressions for Windows paths, database file names and backup names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, as_column, concat_text
from fleetframe.functions.times import format_timestamp

PAGE_BYTES = 8192

# Backups taken for a copy are named <source>.<database>[.<timestamp>].<suffix>.
BACKUP_SUFFIX = "FORCOPY.bak"
# Destination backups use a different suffix, so they are never selected as a recent backup.
SAVED_SUFFIX = "bak"
BACKUP_STAMP_FORMAT = "%Y-%m-%d-%H%M%S"
BACKUP_STAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}"


def to_backslashes(path: ColumnOrName) -> Column:
    return F.replace(path, F.lit("/"), F.lit("\\"))


def normalize_folder_path(path: ColumnOrName) -> Column:
    """Convert slashes to backslashes and ensure a trailing backslash."""
    folder = to_backslashes(path)
    return F.when(folder.endswith("\\"), folder).otherwise(concat_text(folder, "\\"))


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last backslash."""
    return F.substring_index(path, "\\", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including the last backslash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def sanitize_file_name(text: ColumnOrName) -> Column:
    """Replace backslashes with underscores so the text can be used in a file name."""
    return F.replace(text, F.lit("\\"), F.lit("_"))


def backup_prefix(server_name: ColumnOrName, db_name: ColumnOrName) -> Column:
    """Return the file name prefix shared by a database's backups."""
    return sanitize_file_name(
        concat_text(as_column(server_name), ".", as_column(db_name))
    )


def backup_file_name(
    server_name: ColumnOrName,
    db_name: ColumnOrName,
    timestamp: ColumnOrName | None = None,
    suffix: str = BACKUP_SUFFIX,
) -> Column:
    """Build a backup file name, optionally made unique by a timestamp before the suffix."""
    timestamp_parts = (
        []
        if timestamp is None
        else [".", F.translate(format_timestamp(timestamp), " :", "-")]
    )
    return concat_text(
        backup_prefix(server_name, db_name), *timestamp_parts, f".{suffix}"
    )


def restored_file_name(
    db_name: Column, logical_name: Column, type_desc: Column, file_no: Column
) -> Column:
    """Return ``<database>.<logical name>`` with the standard extension for the file type."""
    extension = (
        F.when(type_desc == "LOG", ".ldf")
        .when((type_desc == "ROWS") & (file_no == 1), ".mdf")
        .when(type_desc == "ROWS", ".ndf")
        .when(type_desc.isin("FILESTREAM", "FULLTEXT"), "")
        .otherwise(".unkext")
    )
    return concat_text(db_name, ".", sanitize_file_name(logical_name), extension)
